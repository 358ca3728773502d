"""Rule matching: classification by ranked rules and tagging by tag rules.

Small rule tables are folded into one projection (no shuffle, no join).  Of a
rule table larger than ``MAX_FOLDED_RULES`` each text meets, by an equi-join on
short character runs, the rules whose patterns require a run that it has; only
these are tested.  The two paths give identical results, for any number of
rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.rules import (
    Rule,
    TooManyRules,
    best_rule,
    collect_rules,
    index_keys,
    matches,
    spelled,
    tag_array,
    text_keys,
)
from hirescope.operators.ids import bounded_broadcast
from hirescope.sources.tables import RuleSet

# Rule keys that are broadcast at most; the planner joins more of them as it sees fit.
MAX_BROADCAST_KEYS = 500_000
UNKNOWN_ID = 1
UNKNOWN = "unknown"

# (rule_set, name column, id column) of the six rule tables.
RANKED_SETS = {"role": ("role_name", "role_id"), "level": ("level_name", "level_id")}
TAG_SETS = {
    "language": ("language_name", "programming_languages"),
    "framework": ("framework_name", "frameworks"),
    "database": ("db_name", "databases"),
    "skill": ("skill_name", "skills"),
}


def _rule_frames(rules: RuleSet) -> dict[str, DataFrame]:
    return {
        "role": rules.roles, "level": rules.levels, "language": rules.languages,
        "framework": rules.frameworks, "database": rules.databases, "skill": rules.skills,
    }


def rule_tables(rules: RuleSet) -> DataFrame:
    """The six rule tables as one long list: rule_set, rule_id, name, pattern."""
    frames = []
    for rule_set, df in _rule_frames(rules).items():
        if rule_set in RANKED_SETS:
            name_col, id_col = RANKED_SETS[rule_set]
            rule_id = F.col(id_col).cast("bigint")
        else:
            name_col = TAG_SETS[rule_set][0]
            rule_id = F.lit(None).cast("bigint")
        frames.append(df.select(
            F.lit(rule_set).alias("rule_set"), rule_id.alias("rule_id"),
            F.col(name_col).alias("name"), F.col("pattern"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def indexed_matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """``texts`` (text and others) with each of ``rules`` (pattern and others) that matches.

    A match may be returned more than once.
    """
    keyed = rules.filter("pattern IS NOT NULL").withColumn("_key", F.explode(index_keys(F.col("pattern"))))
    met = (texts.filter("text IS NOT NULL").withColumn("_key", F.explode(text_keys(F.col("text"))))
           .join(bounded_broadcast(keyed, MAX_BROADCAST_KEYS), "_key"))
    return met.filter(F.expr("text rlike pattern")).drop("_key", "text", "pattern")


def _field_texts(listings: DataFrame) -> DataFrame:
    """job_id, field and text: both texts of every listing."""
    return listings.select("job_id", F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).alias("text")) for field in ("title", "description")])))


# The ``spelled`` forms of both texts while rules are matched.
WORDS = {"title": "_title_words", "description": "_description_words"}


def word_columns(*rules: list[Rule]) -> list[Column]:
    """The words of both texts that ``rules`` look for, worked out once for all of them."""
    patterns = [r.pattern for group in rules for r in group if r.pattern is not None]
    return [spelled(F.col(field), patterns).alias(words) for field, words in WORDS.items()]


# ---------------------------------------------------------------- ranked rules

def classify_columns(rules: list[Rule], id_name: str, name_name: str) -> list[Column]:
    """The best rule's id and name, for rows with ``word_columns``."""
    best = F.coalesce(
        *[best_rule(F.col(field), rules, F.col(words)) for field, words in WORDS.items()],
        F.struct(F.lit(UNKNOWN_ID).cast("bigint").alias("rule_id"), F.lit(UNKNOWN).alias("rule_name")),
    )
    return [best["rule_id"].alias(id_name), best["rule_name"].alias(name_name)]


def _classify_by_join(listings: DataFrame, rules: DataFrame, name_col: str, id_col: str,
                      id_name: str, name_name: str) -> DataFrame:
    """Indexed path for rule tables too large to fold."""
    r = rules.select(F.col(id_col).cast("bigint").alias("_rid"), F.col(name_col).alias("_rname"), "pattern")
    hits = indexed_matches(_field_texts(listings), r).withColumn("field", F.col("field") != "title")
    best = (hits.groupBy("job_id").agg(F.min(F.struct("field", "_rid", "_rname")).alias("_b"))
            .withColumnRenamed("job_id", "_b_job_id"))
    return (listings.join(best, listings["job_id"].eqNullSafe(best["_b_job_id"]), "left")
            .drop("_b_job_id")
            .withColumn(id_name, F.coalesce(F.col("_b._rid"), F.lit(UNKNOWN_ID).cast("bigint")))
            .withColumn(name_name, F.coalesce(F.col("_b._rname"), F.lit(UNKNOWN)))
            .drop("_b"))


def classify(listings: DataFrame, rules: DataFrame, name_col: str, id_col: str,
             id_name: str, name_name: str) -> DataFrame:
    """Add ``id_name``/``name_name``: lowest-id rule matching the title, else
    the description, else (1, 'unknown').  Any title match beats any
    description match."""
    try:
        folded = collect_rules(rules, name_col, id_col)
    except TooManyRules:
        return _classify_by_join(listings, rules, name_col, id_col, id_name, name_name)
    return listings.select("*", *word_columns(folded)).select("*", *classify_columns(folded, id_name, name_name)).drop(*WORDS.values())


def classify_role(listings: DataFrame, roles: DataFrame) -> DataFrame:
    """job_id, role_id, role_name for each listing row."""
    return classify(listings, roles, "role_name", "role_id", "role_id", "role_name").select(
        "job_id", "role_id", "role_name")


def classify_level(listings: DataFrame, levels: DataFrame) -> DataFrame:
    """job_id, level_id, level_name for each listing row."""
    return classify(listings, levels, "level_name", "level_id", "level_id", "level_name").select(
        "job_id", "level_id", "level_name")


# ---------------------------------------------------------------- tag rules

def _tag_by_join(listings: DataFrame, rules: DataFrame, name_col: str, out: str) -> DataFrame:
    r = rules.select(F.col(name_col).alias("_tname"), "pattern")
    hits = (indexed_matches(listings.select("job_id", F.col("description").alias("text")), r)
            .groupBy("job_id").agg(F.array_sort(F.collect_set("_tname")).alias("_tags"))
            .withColumnRenamed("job_id", "_t_job_id"))
    return (listings.join(hits, listings["job_id"].eqNullSafe(hits["_t_job_id"]), "left")
            .drop("_t_job_id")
            .withColumn(out, F.coalesce(F.col("_tags"), F.array(F.lit(UNKNOWN))))
            .drop("_tags"))


def tag(listings: DataFrame, rules: DataFrame, name_col: str, out: str) -> DataFrame:
    """Add ``out``: sorted names of every rule matching the description, or
    ``['unknown']``.  The title is not used."""
    try:
        folded = collect_rules(rules, name_col)
    except TooManyRules:
        return _tag_by_join(listings, rules, name_col, out)
    tags = tag_array(F.col("description"), folded, words=F.col(WORDS["description"]))
    return listings.select("*", *word_columns(folded)).select("*", tags.alias(out)).drop(*WORDS.values())


def tag_languages(listings: DataFrame, rules: DataFrame) -> DataFrame:
    return tag(listings, rules, "language_name", "programming_languages").select("job_id", "programming_languages")


def tag_frameworks(listings: DataFrame, rules: DataFrame) -> DataFrame:
    return tag(listings, rules, "framework_name", "frameworks").select("job_id", "frameworks")


def tag_databases(listings: DataFrame, rules: DataFrame) -> DataFrame:
    return tag(listings, rules, "db_name", "databases").select("job_id", "databases")


def tag_skills(listings: DataFrame, rules: DataFrame) -> DataFrame:
    return tag(listings, rules, "skill_name", "skills").select("job_id", "skills")


# ---------------------------------------------------------------- match lists

def _fields_of(rule_set: str) -> list[str]:
    return ["title", "description"] if rule_set in RANKED_SETS else ["description"]


def match_rules(listings: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per job, rule set, field and matching rule name.

    Each rule is tested once per text; a rule matching several times gives
    one row.  Small rule tables are one projection of match structs, then
    ``explode``.
    """
    entries, large, small = [], [], []
    for rule_set, df in _rule_frames(rules).items():
        if rule_set in RANKED_SETS:
            name_col, id_col = RANKED_SETS[rule_set]
        else:
            name_col, id_col = TAG_SETS[rule_set][0], None
        try:
            folded = collect_rules(df, name_col, id_col)
        except TooManyRules:
            texts = _field_texts(listings).filter(F.col("field").isin(_fields_of(rule_set)))
            large.append(indexed_matches(texts, df.select(F.lit(rule_set).alias("rule_set"), F.col(name_col).alias("name"), "pattern"))
                         .select("job_id", "rule_set", "field", "name").distinct())
            continue
        small.append(folded)
        entries += [F.when(matches(F.col(field), r.pattern, F.col(WORDS[field])), F.struct(
            F.lit(rule_set).alias("rule_set"), F.lit(field).alias("field"), F.lit(r.name).alias("name")))
            for r in folded if r.pattern is not None for field in _fields_of(rule_set)]
    none = F.lit(None).cast("struct<rule_set:string,field:string,name:string>")
    hits = F.array_distinct(F.array_compact(F.array(none, *entries)))
    found = listings.select("*", *word_columns(*small)).select("job_id", F.explode(hits).alias("m")).select("job_id", "m.rule_set", "m.field", "m.name")
    for part in large:
        found = found.unionByName(part)
    return found


def best_rule_match(listings: DataFrame, roles: DataFrame, levels: DataFrame) -> DataFrame:
    """Lowest-id matching role and level rule per job and field (no row when none)."""
    parts, large, small = [], [], []
    for rule_set, df in (("role", roles), ("level", levels)):
        name_col, id_col = RANKED_SETS[rule_set]
        try:
            folded = collect_rules(df, name_col, id_col)
        except TooManyRules:
            rules = df.select(F.struct(F.col(id_col).cast("bigint").alias("rule_id"), F.col(name_col).alias("rule_name")).alias("_r"), "pattern")
            large.append(indexed_matches(_field_texts(listings), rules).groupBy("job_id", "field").agg(F.min("_r").alias("_r"))
                         .select("job_id", F.lit(rule_set).alias("rule_set"), "field", "_r.rule_id", "_r.rule_name"))
            continue
        small.append(folded)
        for field in ("title", "description"):
            b = best_rule(F.col(field), folded, F.col(WORDS[field]))
            parts.append(F.when(b.isNotNull(), F.struct(
                F.lit(rule_set).alias("rule_set"), F.lit(field).alias("field"),
                b["rule_id"].alias("rule_id"), b["rule_name"].alias("rule_name"))))
    none = F.lit(None).cast("struct<rule_set:string,field:string,rule_id:bigint,rule_name:string>")
    found = (listings.select("*", *word_columns(*small)).select("job_id", F.explode(F.array_compact(F.array(none, *parts))).alias("m"))
             .select("job_id", "m.rule_set", "m.field", "m.rule_id", "m.rule_name"))
    for part in large:
        found = found.unionByName(part)
    return found


# ---------------------------------------------------------------- DuckDB oracle

RULE_TABLES_SQL = """
SELECT 'role' AS rule_set, CAST(role_id AS BIGINT) AS rule_id, role_name AS name, pattern FROM role_rules
UNION ALL SELECT 'level', CAST(level_id AS BIGINT), level_name, pattern FROM level_rules
UNION ALL SELECT 'language', NULL, language_name, pattern FROM language_rules
UNION ALL SELECT 'framework', NULL, framework_name, pattern FROM framework_rules
UNION ALL SELECT 'database', NULL, db_name, pattern FROM database_rules
UNION ALL SELECT 'skill', NULL, skill_name, pattern FROM skill_rules
"""
