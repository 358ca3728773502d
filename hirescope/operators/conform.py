"""Conforming raw sightings into canonical listing rows.

Both raw tables map to the same eleven canonical columns; the rows are then
normalised (lower-cased, location defaulted) and reduced to the newest row
per job id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import text as tx
from hirescope.sources.tables import FEED_SOURCE

CANONICAL_COLUMNS = [
    "job_id", "title", "company_name", "location", "scraped_from", "scraped_at",
    "description", "job_listing_domain", "job_details_domain", "job_summary_url",
    "job_description_url",
]
# Tie-break order among rows of one job on its newest date.
TIEBREAK_COLUMNS = [
    "title", "company_name", "location", "scraped_from", "description",
    "job_listing_domain", "job_details_domain", "job_summary_url", "job_description_url",
]
FEED_LISTING_DOMAIN = "jobfeed.example"
SEARCH_LISTING_DOMAIN = "search.example"


def split_title_company(feed: DataFrame) -> DataFrame:
    """Feed headline split into title and company at its last comma."""
    return feed.select("id", tx.title_part("titel").alias("title"), tx.company_part("titel").alias("company"))


def feed_listings(feed: DataFrame) -> DataFrame:
    """Raw feed rows as canonical listing columns."""
    return feed.select(
        F.col("id").alias("job_id"),
        tx.title_part("titel").alias("title"),
        tx.company_part("titel").alias("company_name"),
        tx.html_location("shortDescriptionHtml").alias("location"),
        F.col("source").alias("scraped_from"),
        F.col("scrapedAt").cast("date").alias("scraped_at"),
        tx.html_to_text("fullDescriptionHtml", "shortDescriptionHtml").alias("description"),
        F.lit(FEED_LISTING_DOMAIN).alias("job_listing_domain"),
        tx.host_array("seeJobUrl").alias("job_details_domain"),
        F.col("summaryUrl").alias("job_summary_url"),
        F.col("seeJobUrl").alias("job_description_url"),
    )


def search_listings(search: DataFrame) -> DataFrame:
    """Raw search rows as canonical listing columns."""
    return search.select(
        F.col("job_id"),
        F.col("title"),
        F.col("company_name"),
        F.col("location"),
        F.col("source").alias("scraped_from"),
        F.col("scrapedAt").cast("date").alias("scraped_at"),
        F.col("description"),
        F.lit(SEARCH_LISTING_DOMAIN).alias("job_listing_domain"),
        tx.link_hosts("apply_options").alias("job_details_domain"),
        F.col("share_link").alias("job_summary_url"),
        tx.first_link("apply_options").alias("job_description_url"),
    )


def union_sources(feed: DataFrame, search: DataFrame) -> DataFrame:
    """Both raw tables as one canonical listing DataFrame, repeats kept."""
    return feed_listings(feed).unionByName(search_listings(search))


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Lower-case every canonical string except ``job_id``; default the location.

    A NULL or blank location becomes ``unknown``; nothing is trimmed.
    """
    def low(name: str) -> Column:
        return F.lower(F.col(name)).alias(name)

    return listings.select(
        F.col("job_id"),
        low("title"),
        low("company_name"),
        F.when(F.col("location").isNull() | tx.is_blank("location"), F.lit("unknown"))
        .otherwise(F.lower("location")).alias("location"),
        low("scraped_from"),
        F.col("scraped_at").cast("date").alias("scraped_at"),
        low("description"),
        low("job_listing_domain"),
        F.transform("job_details_domain", lambda h: F.lower(h)).alias("job_details_domain"),
        low("job_summary_url"),
        low("job_description_url"),
    )


def conformed_listings(feed: DataFrame, search: DataFrame) -> DataFrame:
    """``normalize_listings(union_sources(feed, search))``."""
    return normalize_listings(union_sources(feed, search))


def _newest_first_key() -> Column:
    """Sort key whose minimum is the row to keep for a job.

    Newest date first, then the tie-break columns ascending with NULLs last
    (each column is preceded by its NULL flag, since false sorts first).
    """
    parts = [
        F.col("scraped_at").isNull().alias("k_date_null"),
        F.negative(F.unix_date("scraped_at")).alias("k_date"),
    ]
    for i, name in enumerate(TIEBREAK_COLUMNS):
        parts.append(F.col(name).isNull().alias(f"k{i}_null"))
        parts.append(F.col(name).alias(name))
    parts.append(F.col("scraped_at").alias("scraped_at"))
    return F.struct(*parts)


def latest_per_key(listings: DataFrame, key: str = "job_id") -> DataFrame:
    """Newest whole canonical row per key (NULL is one key).

    Written as a grouped ``min`` over a sort-key struct rather than a ranking
    window: the aggregate combines map-side, so a hot key (a missing id shared
    by many rows, a day loaded twice) reaches the shuffle as one row per map
    task instead of all of its rows.
    """
    best = listings.groupBy(key).agg(F.min(_newest_first_key()).alias("_best"))
    return best.select(
        F.col(key),
        *[F.col(f"_best.{c}").alias(c) for c in CANONICAL_COLUMNS if c != key],
    ).select(*CANONICAL_COLUMNS)


def latest_per_job_day(listings: DataFrame) -> DataFrame:
    """Newest row per job and day: each day's slice, for every day at once.

    Grouping on (job_id, scraped_at) gives exactly what ``daily_slice``
    keeps for each date, with the same tie-break.
    """
    best = listings.groupBy("job_id", "scraped_at").agg(F.min(_newest_first_key()).alias("_best"))
    return best.select(
        "job_id", "scraped_at",
        *[F.col(f"_best.{c}").alias(c) for c in CANONICAL_COLUMNS if c not in ("job_id", "scraped_at")],
    ).select(*CANONICAL_COLUMNS)


def latest_per_job(listings: DataFrame) -> DataFrame:
    """Newest normalised row per ``job_id``."""
    return latest_per_key(listings, "job_id")


def daily_slice(listings: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Newest row per job among the rows dated exactly ``run_date``.

    Other dates, earlier or later, are ignored, so any day can be replayed.
    """
    day = F.lit(str(run_date)).cast("date")
    return latest_per_job(listings.filter(F.col("scraped_at") == day))


# ---------------------------------------------------------------- DuckDB oracles
# Oracle SQL for DuckDB over the raw tables registered as views.  They
# restate the rules above in DuckDB's dialect (RE2 regexes, list lambdas);
# tests compare the Spark operators with them.

# Unicode white space as Java's (?U)\s sees it, as an RE2 character class.
DUCKDB_WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TRIM_PATTERN = "^" + DUCKDB_WHITE_SPACE + "+|" + DUCKDB_WHITE_SPACE + "+$"
_HEADLINE = r"(?s)^(.*),([^,]+)$"
_SPAN = r'<span\s[^>]*?class="jix_robotjob--area"[^>]*>([^<]+)</span>'


def duckdb_trim(x: str) -> str:
    """DuckDB expression trimming Unicode white space from ``x``."""
    return f"regexp_replace({x}, '{_TRIM_PATTERN}', '', 'g')"


SPLIT_TITLE_COMPANY_SQL = f"""
SELECT id,
       CASE WHEN regexp_matches(titel, '{_HEADLINE}') THEN regexp_extract(titel, '{_HEADLINE}', 1)
            ELSE titel END AS title,
       CASE WHEN regexp_matches(titel, '{_HEADLINE}')
            THEN {duckdb_trim(f"regexp_extract(titel, '{_HEADLINE}', 2)")} END AS company
FROM raw_feed
"""

HTML_LOCATION_SQL = f"""
SELECT id, CASE WHEN regexp_matches(shortDescriptionHtml, '{_SPAN}')
                THEN regexp_extract(shortDescriptionHtml, '{_SPAN}', 1) END AS location
FROM raw_feed
"""

_TEXT = ("regexp_replace(regexp_replace(coalesce(fullDescriptionHtml, shortDescriptionHtml), "
         "'<[^>]+>', ' ', 'g'), '[ \\t\\n\\r\\f]+', ' ', 'g')")

HTML_TO_TEXT_SQL = f"SELECT id, {duckdb_trim(_TEXT)} AS description FROM raw_feed"

DETAIL_HOSTS_SQL = "SELECT id, nullif(regexp_extract(seeJobUrl, 'https?://([^/]+)', 1), '') AS host FROM raw_feed"

_HOSTS = ("coalesce(list_filter(list_transform(list_filter(apply_options, lambda o: o.link IS NOT NULL), "
          "lambda o: lower(nullif(regexp_extract(o.link, 'https?://([^/]+)', 1), ''))), lambda h: h IS NOT NULL), [])")

LINK_HOSTS_SQL = f"""
SELECT job_id, list_filter(h, lambda x, i: list_position(h, x) = i) AS hosts
FROM (SELECT job_id, {_HOSTS} AS h FROM raw_search)
"""

FIRST_LINK_SQL = """
SELECT job_id, list_filter(list_transform(apply_options, lambda o: o.link), lambda x: x IS NOT NULL)[1] AS first_link
FROM raw_search
"""

UNION_SOURCES_SQL = f"""
SELECT id AS job_id,
       CASE WHEN regexp_matches(titel, '{_HEADLINE}') THEN regexp_extract(titel, '{_HEADLINE}', 1)
            ELSE titel END AS title,
       CASE WHEN regexp_matches(titel, '{_HEADLINE}')
            THEN {duckdb_trim(f"regexp_extract(titel, '{_HEADLINE}', 2)")} END AS company_name,
       CASE WHEN regexp_matches(shortDescriptionHtml, '{_SPAN}')
            THEN regexp_extract(shortDescriptionHtml, '{_SPAN}', 1) END AS location,
       source AS scraped_from, CAST(scrapedAt AS DATE) AS scraped_at,
       {duckdb_trim(_TEXT)} AS description,
       'jobfeed.example' AS job_listing_domain,
       CASE WHEN nullif(regexp_extract(seeJobUrl, 'https?://([^/]+)', 1), '') IS NULL THEN []::VARCHAR[]
            ELSE [lower(regexp_extract(seeJobUrl, 'https?://([^/]+)', 1))] END AS job_details_domain,
       summaryUrl AS job_summary_url, seeJobUrl AS job_description_url
FROM raw_feed
UNION ALL
SELECT job_id, title, company_name, location, source, CAST(scrapedAt AS DATE), description,
       'search.example', list_filter(h, lambda x, i: list_position(h, x) = i), share_link,
       list_filter(list_transform(apply_options, lambda o: o.link), lambda x: x IS NOT NULL)[1]
FROM (SELECT *, {_HOSTS} AS h FROM raw_search)
"""

NORMALIZE_LISTINGS_SQL = f"""
SELECT job_id, lower(title) AS title, lower(company_name) AS company_name,
       CASE WHEN location IS NULL OR regexp_matches(location, '^{DUCKDB_WHITE_SPACE}*$') THEN 'unknown'
            ELSE lower(location) END AS location,
       lower(scraped_from) AS scraped_from, scraped_at, lower(description) AS description,
       lower(job_listing_domain) AS job_listing_domain,
       list_transform(job_details_domain, lambda h: lower(h)) AS job_details_domain,
       lower(job_summary_url) AS job_summary_url, lower(job_description_url) AS job_description_url
FROM ({UNION_SOURCES_SQL})
"""

REMOTE_FLAG_SQL = f"""
SELECT job_id, scraped_from, scraped_at,
       coalesce(title LIKE '%remote%', false) OR coalesce(location LIKE '%remote%', false)
       OR coalesce(description LIKE '%remote%', false)
       OR coalesce(location LIKE '%mulighed for hjemmearbejde%', false)
       OR coalesce(description LIKE '%mulighed for hjemmearbejde%', false)
       OR coalesce(location LIKE '%work from home%', false)
       OR coalesce(description LIKE '%work from home%', false) AS remote_friendly
FROM ({NORMALIZE_LISTINGS_SQL})
"""

_NEWEST_FIRST = ("scraped_at DESC NULLS LAST, title ASC NULLS LAST, company_name ASC NULLS LAST, "
                 "location ASC NULLS LAST, scraped_from ASC NULLS LAST, description ASC NULLS LAST, "
                 "job_listing_domain ASC NULLS LAST, job_details_domain ASC NULLS LAST, "
                 "job_summary_url ASC NULLS LAST, job_description_url ASC NULLS LAST")

LATEST_PER_JOB_SQL = f"""
SELECT job_id, title, company_name, location, scraped_from, scraped_at, description,
       job_listing_domain, job_details_domain, job_summary_url, job_description_url
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_NEWEST_FIRST}) AS rn
      FROM ({NORMALIZE_LISTINGS_SQL}))
WHERE rn = 1
"""

DAILY_SLICE_SQL = f"""
SELECT job_id, title, company_name, location, scraped_from, scraped_at, description,
       job_listing_domain, job_details_domain, job_summary_url, job_description_url
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {_NEWEST_FIRST}) AS rn
      FROM ({NORMALIZE_LISTINGS_SQL}) WHERE scraped_at = DATE '2024-10-01')
WHERE rn = 1
"""
