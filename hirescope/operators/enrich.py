"""Enrichment: one classified and tagged row per job.

The plan is: scan both raw tables with only the needed columns, conform them
(one projection each), take the newest row per job (one shuffle, combined
map-side), look up the words of their texts, then classify, flag and tag in a
single projection.  There is one exchange in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import text as tx
from hirescope.functions.rules import TooManyRules, collect_rule_sets, tag_array
from hirescope.operators import conform, matching
from hirescope.sources.tables import RuleSet

ENRICHED_COLUMNS = conform.CANONICAL_COLUMNS + [
    "role_id", "role_name", "level_id", "level_name", "remote_friendly",
    "programming_languages", "frameworks", "databases", "skills",
]
TAG_COLUMNS = ["programming_languages", "frameworks", "databases", "skills"]


def enrich_latest(latest: DataFrame, rules: RuleSet) -> DataFrame:
    """Classify, flag and tag rows that are already one per job.

    The six rule tables are read in one small Spark job and folded into a
    single projection.  Rule tables beyond the folding bound fall back to the
    per-table operators, which match them with a broadcast theta join.
    """
    try:
        words, columns = rules.folded(_enrichment_columns)
    except TooManyRules:
        return _enrich_per_table(latest, rules)
    return latest.select(*conform.CANONICAL_COLUMNS, *words).select(*conform.CANONICAL_COLUMNS, *columns)


def _enrichment_columns(rules: RuleSet) -> tuple[list, list]:
    """The words that the rules look for, and the classification, flag and tag columns, built once per rule set.

    Column expressions are unresolved, so the same list serves every
    DataFrame enriched with these rules (a daily replay builds it once).
    """
    folded = _read_rule_sets(rules)
    desc, words = F.col("description"), F.col(matching.WORDS["description"])
    return matching.word_columns(*folded.values()), [
        *matching.classify_columns(folded["role"], "role_id", "role_name"),
        *matching.classify_columns(folded["level"], "level_id", "level_name"),
        tx.remote_flag("title", "location", "description").alias("remote_friendly"),
        tag_array(desc, folded["language"], words=words).alias("programming_languages"),
        tag_array(desc, folded["framework"], words=words).alias("frameworks"),
        tag_array(desc, folded["database"], words=words).alias("databases"),
        tag_array(desc, folded["skill"], words=words).alias("skills"),
    ]


def _read_rule_sets(rules: RuleSet) -> dict:
    return collect_rule_sets({
        "role": (rules.roles, "role_name", "role_id"),
        "level": (rules.levels, "level_name", "level_id"),
        "language": (rules.languages, "language_name", None),
        "framework": (rules.frameworks, "framework_name", None),
        "database": (rules.databases, "db_name", None),
        "skill": (rules.skills, "skill_name", None),
    })


def _enrich_per_table(latest: DataFrame, rules: RuleSet) -> DataFrame:
    df = matching.classify(latest, rules.roles, "role_name", "role_id", "role_id", "role_name")
    df = matching.classify(df, rules.levels, "level_name", "level_id", "level_id", "level_name")
    df = df.withColumn("remote_friendly", tx.remote_flag("title", "location", "description"))
    df = matching.tag(df, rules.languages, "language_name", "programming_languages")
    df = matching.tag(df, rules.frameworks, "framework_name", "frameworks")
    df = matching.tag(df, rules.databases, "db_name", "databases")
    df = matching.tag(df, rules.skills, "skill_name", "skills")
    return df.select(*ENRICHED_COLUMNS)


def enrich_listings(feed: DataFrame, search: DataFrame, rules: RuleSet) -> DataFrame:
    """One enriched row per job id over both raw tables."""
    latest = conform.latest_per_job(conform.conformed_listings(feed, search))
    return enrich_latest(latest, rules)


def enrich_day(feed: DataFrame, search: DataFrame, rules: RuleSet, run_date) -> DataFrame:
    """Enriched rows of the jobs sighted on ``run_date``, from that day's rows only."""
    day = conform.daily_slice(conform.conformed_listings(feed, search), run_date)
    return enrich_latest(day, rules)
