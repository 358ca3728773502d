"""Reports over the enriched table, the star schema and the raw sightings.

Every report is a grouped aggregate; Spark combines them map-side, so a hot
key (one staffing company, the shared ``id_`` key, a busy day) arrives at the
shuffle as one partial row per map task rather than as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import text as tx
from hirescope.operators import conform, matching, star
from hirescope.operators.matching import UNKNOWN
from hirescope.sources.tables import FEED_SOURCE, SEARCH_SOURCE


def _count() -> Column:
    return F.count(F.lit(1))


def _count_keys(key: Column | str) -> Column:
    """Distinct keys with NULL counted as one key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.count_distinct(k) + F.max(k.isNull().cast("int"))


def technology_demand_by_month(enriched: DataFrame) -> DataFrame:
    """Jobs per month of scraped_at, technology type and known technology."""
    rows = enriched.select(
        F.trunc("scraped_at", "month").alias("month"), "job_id",
        F.inline(F.concat(*[
            F.transform(F.col(c), star.typed_tag("technology", "technology_type", t))
            for c, t in star.TECH_TYPES])))
    return (rows.filter(F.col("technology") != UNKNOWN)
            .groupBy("month", "technology_type", "technology").agg(_count().alias("jobs")))


def technology_cooccurrence(enriched: DataFrame) -> DataFrame:
    """Jobs naming both of two different known technologies (tech_a < tech_b).

    Pairs are formed inside each job's own sorted set (bounded by the rule
    tables), then counted with a map-side combined aggregate.
    """
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.concat(*[F.col(c) for c, _ in star.TECH_TYPES]), lambda x: F.lower(x)),
        lambda x: x != UNKNOWN)))
    jobs = enriched.select(names.alias("s"))
    pairs = jobs.select(F.explode(F.flatten(F.transform(
        "s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")),
                                      lambda b: F.struct(a.alias("tech_a"), b.alias("tech_b")))))).alias("p"))
    return pairs.groupBy("p.tech_a", "p.tech_b").agg(_count().alias("jobs"))


def company_technology_profile(exploded: DataFrame) -> DataFrame:
    """Per company and known technology: jobs, company_jobs and their share."""
    named = exploded.filter(F.col("company_name").isNotNull())
    company_jobs = named.groupBy("company_name").agg(_count_keys("job_id").alias("company_jobs"))
    per_tech = (named.filter(F.col("technology").isNotNull() & (F.col("technology") != UNKNOWN))
                .groupBy("company_name", "technology_type", "technology").agg(_count().alias("jobs")))
    return (per_tech.join(company_jobs, "company_name")
            .select("company_name", "technology_type", "technology", "jobs", "company_jobs",
                    (F.col("jobs") / F.col("company_jobs")).cast("double").alias("share")))


def remote_share_by_role(enriched: DataFrame) -> DataFrame:
    """Jobs, remote jobs and remote share per role."""
    return (enriched.groupBy("role_name")
            .agg(_count().alias("jobs"), F.count_if(F.col("remote_friendly")).alias("remote_jobs"))
            .withColumn("remote_share", (F.col("remote_jobs") / F.col("jobs")).cast("double")))


def role_level_matrix(enriched: DataFrame) -> DataFrame:
    """Jobs per role and level combination."""
    return enriched.groupBy("role_name", "level_name").agg(_count().alias("jobs"))


def unknown_tag_rates(enriched: DataFrame) -> DataFrame:
    """Share of jobs per source left 'unknown' in each of the six categories."""
    unknown_tags = F.array(F.lit(UNKNOWN))
    flags = F.array(
        F.struct(F.lit("role").alias("category"), (F.col("role_name") == UNKNOWN).alias("u")),
        F.struct(F.lit("level").alias("category"), (F.col("level_name") == UNKNOWN).alias("u")),
        *[F.struct(F.lit(t).alias("category"), (F.col(c) == unknown_tags).alias("u")) for c, t in star.TECH_TYPES],
    )
    rows = enriched.select("scraped_from", F.inline(flags))
    return (rows.groupBy("scraped_from", "category")
            .agg(_count().alias("jobs"), F.count_if(F.coalesce("u", F.lit(False))).alias("unknown_jobs"))
            .withColumn("unknown_share", (F.col("unknown_jobs") / F.col("jobs")).cast("double")))


def top_apply_hosts(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` detail-link hosts listed by the most jobs, ranked 1..k."""
    counts = star.job_hosts(enriched).groupBy("domain").agg(_count().alias("jobs"))
    top = counts.orderBy(F.desc("jobs"), F.asc("domain")).limit(k)
    # At most k rows remain, so a global window over them is one tiny task.
    rank = F.row_number().over(Window.orderBy(F.desc("jobs"), F.asc("domain"))).cast("bigint")
    return top.select(rank.alias("rank"), "domain", "jobs")


def cross_source_matches(enriched: DataFrame) -> DataFrame:
    """Title and company keys with jobs in both the feed and the search source."""
    keyed = enriched.select(
        tx.collapse_space("title").alias("title_key"),
        tx.collapse_space("company_name").alias("company_key"),
        "scraped_from",
    ).filter((F.col("title_key") != "") & (F.col("company_key") != ""))
    grouped = keyed.groupBy("title_key", "company_key").agg(
        F.count_if(F.col("scraped_from") == FEED_SOURCE).alias("feed_jobs"),
        F.count_if(F.col("scraped_from") == SEARCH_SOURCE).alias("search_jobs"),
    )
    return grouped.filter((F.col("feed_jobs") > 0) & (F.col("search_jobs") > 0))


def rule_hit_counts(matches: DataFrame) -> DataFrame:
    """Jobs matched per rule set, field and rule name (match rows are unique)."""
    return matches.groupBy("rule_set", "field", "name").agg(_count().alias("jobs"))


def rule_overlap_matrix(matches: DataFrame) -> DataFrame:
    """For ordered pairs of tag rules, the jobs whose description both match, and their share of the first rule's.

    A job's rules are paired within its own row; their number is bounded by
    the rule tables.  A rule paired with itself counts its jobs.
    """
    tags = matches.filter((F.col("field") == "description") & F.col("rule_set").isin(list(matching.TAG_SETS)))
    jobs = tags.groupBy("job_id").agg(F.collect_set(F.struct("rule_set", "name")).alias("rules"))
    pairs = (jobs.select("rules", F.explode("rules").alias("a")).select("a", F.explode("rules").alias("b"))
             .groupBy("a", "b").agg(_count().alias("jobs")))
    alone = pairs.filter("a = b").select("a", F.col("jobs").alias("jobs_a"))
    return pairs.filter("a != b").join(alone, "a").select(
        F.col("a.rule_set").alias("rule_set_a"), F.col("a.name").alias("name_a"),
        F.col("b.rule_set").alias("rule_set_b"), F.col("b.name").alias("name_b"),
        "jobs_a", "jobs", (F.col("jobs") / F.col("jobs_a")).alias("share"))


def retag_changes(enriched: DataFrame, old_skills: DataFrame, new_skills: DataFrame) -> DataFrame:
    """Jobs whose skills differ between two skill rule tables."""
    old = matching.tag(enriched.select("job_id", "description"), old_skills, "skill_name", "old_skills")
    both = matching.tag(old, new_skills, "skill_name", "new_skills")
    return both.filter(F.col("old_skills") != F.col("new_skills")).select("job_id", "old_skills", "new_skills")


# ---------------------------------------------------------------- raw sightings

def sightings(feed: DataFrame, search: DataFrame) -> DataFrame:
    """source, job_key, day of every raw row (the key is id or job_id)."""
    return (feed.select(F.lit(FEED_SOURCE).alias("source"), F.col("id").alias("job_key"),
                        F.col("scrapedAt").alias("day"))
            .unionByName(search.select(F.lit(SEARCH_SOURCE).alias("source"), F.col("job_id").alias("job_key"),
                                       F.col("scrapedAt").alias("day"))))


def daily_sighting_counts(feed: DataFrame, search: DataFrame) -> DataFrame:
    """Per source and day: sightings, distinct jobs and jobs seen for the first time."""
    per_day = sightings(feed, search).groupBy("source", "job_key", "day").agg(_count().alias("n"))
    first = F.min("day").over(Window.partitionBy("source", "job_key"))
    marked = per_day.withColumn("is_new", F.col("day") == first)
    return marked.groupBy("source", "day").agg(
        F.sum("n").cast("bigint").alias("sightings"),
        _count().alias("jobs"),
        F.count_if("is_new").alias("new_jobs"),
    )


def job_lifetimes(feed: DataFrame, search: DataFrame) -> DataFrame:
    """First and last sighting, distinct days seen and span per source and job."""
    return (sightings(feed, search).groupBy("source", "job_key")
            .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
                 F.count_distinct("day").alias("days_seen"))
            .select("source", F.col("job_key").alias("job_id"), "first_seen", "last_seen", "days_seen",
                    (F.datediff("last_seen", "first_seen") + 1).cast("bigint").alias("span_days")))


def _quality(df: DataFrame, source: str, key: str, missing) -> DataFrame:
    """One quality row for a raw table, from a chain of grouped aggregates.

    Rows are first grouped on all columns (distinct rows with their
    multiplicity), then per job and day, then per job, then once overall, so
    no step holds more than one job's days and no cross join is needed.
    """
    full = df.groupBy(*df.columns).agg(_count().alias("r"))
    per_day = full.groupBy(key, "scrapedAt").agg(F.sum("r").alias("r"), _count().alias("n"))
    per_key = per_day.groupBy(key).agg(
        F.sum("r").alias("r"), F.sum("n").alias("n"),
        F.max(F.struct("scrapedAt", "n")).alias("newest"),
        F.min("scrapedAt").alias("first_day"), F.max("scrapedAt").alias("last_day"))
    return per_key.agg(
        F.lit(source).alias("source"),
        F.sum("r").cast("bigint").alias("rows"),
        _count().alias("distinct_jobs"),
        F.coalesce(F.sum(F.when(missing(F.col(key)), F.col("r"))), F.lit(0)).cast("bigint").alias("missing_id_rows"),
        (F.sum("r") - F.sum("n")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("newest.n") >= 2).alias("tied_jobs"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def raw_quality_report(feed: DataFrame, search: DataFrame) -> DataFrame:
    """Per raw table: rows, jobs, missing ids, repeats, tied jobs and date range."""
    return (_quality(feed, FEED_SOURCE, "id", lambda k: k.isNull())
            .unionByName(_quality(search, SEARCH_SOURCE, "job_id", lambda k: k == "id_")))


def daily_change_counts(listings: DataFrame) -> DataFrame:
    """Per day: jobs sighted, of which new (inserts) and seen before (updates)."""
    pairs = listings.select("job_id", F.col("scraped_at").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("job_id"))
    marked = pairs.withColumn("is_new", F.col("day") == first)
    return (marked.groupBy("day").agg(_count().alias("jobs"), F.count_if("is_new").alias("inserts"))
            .withColumn("updates", F.col("jobs") - F.col("inserts")))


def approx_distinct_companies_by_month(search: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned company names per month."""
    key = star.clean_company("company_name")
    keyed = search.select(F.trunc("scrapedAt", "month").alias("month"), key.alias("k"))
    return (keyed.filter(F.col("k").isNotNull() & (F.col("k") != ""))
            .groupBy("month").agg(F.approx_count_distinct("k", rsd).alias("companies")))


# ---------------------------------------------------------------- DuckDB oracles
# Oracle SQL for DuckDB over the raw tables registered as views.

_KEYS = "count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END)"
_SIGHTINGS = """
SELECT 'jobfeed.example' AS source, id AS job_key, scrapedAt AS day FROM raw_feed
UNION ALL
SELECT 'searchapi.example', job_id, scrapedAt FROM raw_search
"""

DAILY_SIGHTING_COUNTS_SQL = f"""
WITH s AS ({_SIGHTINGS}),
firsts AS (SELECT source, job_key, min(day) AS first_day FROM s GROUP BY ALL)
SELECT s.source, s.day, count(*) AS sightings, {_KEYS.format(k="s.job_key")} AS jobs,
       count(DISTINCT CASE WHEN s.day = f.first_day THEN coalesce(s.job_key, '<null>') END) AS new_jobs
FROM s JOIN firsts f ON s.source = f.source AND s.job_key IS NOT DISTINCT FROM f.job_key
GROUP BY s.source, s.day
"""

JOB_LIFETIMES_SQL = f"""
SELECT source, job_key AS job_id, min(day) AS first_seen, max(day) AS last_seen,
       count(DISTINCT day) AS days_seen, CAST(max(day) - min(day) + 1 AS BIGINT) AS span_days
FROM ({_SIGHTINGS})
GROUP BY source, job_key
"""


def _quality_sql(table: str, source: str, key: str, missing: str) -> str:
    return f"""
SELECT '{source}' AS source, count(*) AS rows, {_KEYS.format(k=key)} AS distinct_jobs,
       count(*) FILTER (WHERE {missing}) AS missing_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       (SELECT count(*) FROM (
            SELECT d.{key} FROM (SELECT DISTINCT * FROM {table}) d
            JOIN (SELECT {key}, max(scrapedAt) AS m FROM {table} GROUP BY {key}) n
              ON d.{key} IS NOT DISTINCT FROM n.{key} AND d.scrapedAt = n.m
            GROUP BY d.{key} HAVING count(*) >= 2)) AS tied_jobs,
       min(scrapedAt) AS first_day, max(scrapedAt) AS last_day
FROM {table}
"""


RAW_QUALITY_REPORT_SQL = (
    _quality_sql("raw_feed", FEED_SOURCE, "id", "id IS NULL")
    + " UNION ALL "
    + _quality_sql("raw_search", SEARCH_SOURCE, "job_id", "job_id = 'id_'")
)

DAILY_CHANGE_COUNTS_SQL = f"""
WITH pairs AS (SELECT DISTINCT job_id, scraped_at AS day FROM ({conform.NORMALIZE_LISTINGS_SQL})),
firsts AS (SELECT job_id, min(day) AS first_day FROM pairs GROUP BY job_id)
SELECT p.day, count(*) AS jobs, count(*) FILTER (WHERE p.day = f.first_day) AS inserts,
       count(*) FILTER (WHERE p.day > f.first_day) AS updates
FROM pairs p JOIN firsts f ON p.job_id IS NOT DISTINCT FROM f.job_id
GROUP BY p.day
"""

TOP_APPLY_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY jobs DESC, domain) AS BIGINT) AS rank, domain, jobs
FROM (SELECT domain, count(*) AS jobs
      FROM (SELECT DISTINCT job_id, unnest(job_details_domain) AS domain FROM ({conform.LATEST_PER_JOB_SQL}))
      GROUP BY domain ORDER BY jobs DESC, domain LIMIT 20)
"""

def _collapse(x: str) -> str:
    return conform.duckdb_trim(f"regexp_replace({x}, '{conform.DUCKDB_WHITE_SPACE}+', ' ', 'g')")


CROSS_SOURCE_MATCHES_SQL = f"""
SELECT title_key, company_key,
       count(*) FILTER (WHERE scraped_from = '{FEED_SOURCE}') AS feed_jobs,
       count(*) FILTER (WHERE scraped_from = '{SEARCH_SOURCE}') AS search_jobs
FROM (SELECT {_collapse("title")} AS title_key,
             {_collapse("company_name")} AS company_key, scraped_from
      FROM ({conform.LATEST_PER_JOB_SQL}))
WHERE title_key <> '' AND company_key <> ''
GROUP BY ALL
HAVING feed_jobs > 0 AND search_jobs > 0
"""
