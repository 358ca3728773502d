"""Runnable jobs: each reads a warehouse input folder and returns a DataFrame.

``root`` is a folder holding the input tables as ``<table>.parquet``
(raw sightings, stored payloads, rule tables, manual stop words).  Jobs that
write tables put them in a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import workspace
from hirescope.functions import text as tx
from hirescope.operators import (
    accounting, analytics, communities, conform, enrich, graph, history, incremental, learning, matching, reach,
    similarity, star, vocabulary,
)
from hirescope.plans import pipelines, replay, warehouse
from hirescope.sources import payloads
from hirescope.streaming import refresh as refresh_stream
from hirescope.streaming import sightings
from hirescope.sources.tables import read_raw, read_rules, read_table


# ---------------------------------------------------------------- shared inputs

def listings(spark: SparkSession, root: str) -> DataFrame:
    """Normalised canonical rows of both raw tables."""
    raw = read_raw(spark, root)
    return conform.conformed_listings(raw.feed, raw.search)


def latest(spark: SparkSession, root: str) -> DataFrame:
    return conform.latest_per_job(listings(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return enrich.enrich_listings(raw.feed, raw.search, read_rules(spark, root))


def enriched_materialised(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows checkpointed once, for jobs that fan out into several tables."""
    return workspace.checkpoint(enriched(spark, root))


# ---------------------------------------------------------------- column jobs

def split_title_company(spark: SparkSession, root: str) -> DataFrame:
    return conform.split_title_company(read_table(spark, root, "raw_feed"))


def html_location(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_feed").select(
        "id", tx.html_location("shortDescriptionHtml").alias("location"))


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_feed").select(
        "id", tx.html_to_text("fullDescriptionHtml", "shortDescriptionHtml").alias("description"))


def detail_hosts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_feed").select("id", tx.url_host("seeJobUrl").alias("host"))


def link_hosts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_search").select("job_id", tx.link_hosts("apply_options").alias("hosts"))


def first_link(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_search").select(
        "job_id", tx.first_link("apply_options").alias("first_link"))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return conform.union_sources(raw.feed, raw.search)


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    return listings(spark, root)


def remote_flag(spark: SparkSession, root: str) -> DataFrame:
    return listings(spark, root).select(
        "job_id", "scraped_from", "scraped_at",
        tx.remote_flag("title", "location", "description").alias("remote_friendly"))


def latest_per_job(spark: SparkSession, root: str) -> DataFrame:
    return latest(spark, root)


def daily_slice(spark: SparkSession, root: str, run_date: str = "2024-10-01") -> DataFrame:
    return conform.daily_slice(listings(spark, root), run_date)


# ---------------------------------------------------------------- rules

def rule_tables(spark: SparkSession, root: str) -> DataFrame:
    return matching.rule_tables(read_rules(spark, root))


def match_rules(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_rules(latest(spark, root), read_rules(spark, root))


def best_rule_match(spark: SparkSession, root: str) -> DataFrame:
    rules = read_rules(spark, root)
    return matching.best_rule_match(latest(spark, root), rules.roles, rules.levels)


def classify_role(spark: SparkSession, root: str) -> DataFrame:
    return matching.classify_role(latest(spark, root), read_rules(spark, root).roles)


def classify_level(spark: SparkSession, root: str) -> DataFrame:
    return matching.classify_level(latest(spark, root), read_rules(spark, root).levels)


def tag_languages(spark: SparkSession, root: str) -> DataFrame:
    return matching.tag_languages(latest(spark, root), read_rules(spark, root).languages)


def tag_frameworks(spark: SparkSession, root: str) -> DataFrame:
    return matching.tag_frameworks(latest(spark, root), read_rules(spark, root).frameworks)


def tag_databases(spark: SparkSession, root: str) -> DataFrame:
    return matching.tag_databases(latest(spark, root), read_rules(spark, root).databases)


def tag_skills(spark: SparkSession, root: str) -> DataFrame:
    return matching.tag_skills(latest(spark, root), read_rules(spark, root).skills)


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rule_hit_counts(match_rules(spark, root))


# ---------------------------------------------------------------- star schema

def company_postings(spark: SparkSession, root: str) -> DataFrame:
    return star.company_postings(enriched(spark, root))


def dim_companies(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_companies(enriched(spark, root))


def dim_domains(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_domains(enriched(spark, root))


def dim_technologies(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_technologies(enriched(spark, root))


def unpivot_technologies(spark: SparkSession, root: str) -> DataFrame:
    return star.unpivot_technologies(enriched(spark, root))


def bridge_domains(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_materialised(spark, root)
    return star.bridge_domains(e, star.dim_domains(e))


def bridge_technologies(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_materialised(spark, root)
    return star.bridge_technologies(e, star.dim_technologies(e))


def fact_jobs(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_materialised(spark, root)
    rules = read_rules(spark, root)
    return star.fact_jobs(e, star.dim_companies(e), rules.roles, rules.levels)


def jobs_exploded(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_materialised(spark, root)
    return star.jobs_exploded(e, star.dim_companies(e))


def jobs_flattened(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_materialised(spark, root)
    return star.jobs_flattened(e, star.dim_companies(e))


def technology_demand(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per role and known technology: the warehouse's headline question."""
    return star.technology_demand_of_enriched(enriched(spark, root))


def system_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.system_stop_words(read_rules(spark, root))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.stop_words(read_table(spark, root, "manual_stop_words"), read_rules(spark, root))


def full_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild every table into ``out`` (a fresh shared folder by default);
    returns the stored enriched table and registers the views."""
    raw = read_raw(spark, root)
    rules = read_rules(spark, root)
    target = out or workspace.new_folder(spark, "warehouse")
    wh = warehouse.full_rebuild(spark, raw.feed, raw.search, rules, target)
    warehouse.register_views(warehouse.views(wh, rules, read_table(spark, root, "manual_stop_words")), wh)
    return wh.enriched


def replay_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily refresh applied to every raw date in order; returns the final enriched table."""
    raw = read_raw(spark, root)
    target = out or workspace.new_folder(spark, "replay")
    return replay.replay_history(spark, raw.feed, raw.search, read_rules(spark, root), target).tables(spark).enriched


def stale_links(spark: SparkSession, root: str) -> DataFrame:
    """Links that a replay of daily refreshes keeps although the job's current posting lacks them.

    From empty tables the newest row of every job and day wins its refresh,
    so all versions of a job are known without replaying.
    """
    versions = enrich.enrich_latest(conform.latest_per_job_day(listings(spark, root)), read_rules(spark, root))
    return incremental.stale_links(versions)


# ---------------------------------------------------------------- reports

def unmatched_terms(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.unmatched_terms(enriched(spark, root), stop_words(spark, root), 50)


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.frequent_terms(enriched_materialised(spark, root))


def technology_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.technology_demand_by_month(enriched(spark, root))


def technology_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.technology_cooccurrence(enriched(spark, root))


def company_technology_profile(spark: SparkSession, root: str) -> DataFrame:
    e = enriched_materialised(spark, root)
    return analytics.company_technology_profile(star.jobs_exploded(e, star.dim_companies(e)))


def remote_share_by_role(spark: SparkSession, root: str) -> DataFrame:
    return analytics.remote_share_by_role(enriched(spark, root))


def role_level_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.role_level_matrix(enriched(spark, root))


def unknown_tag_rates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unknown_tag_rates(enriched(spark, root))


def top_apply_hosts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_apply_hosts(enriched(spark, root), 20)


def cross_source_matches(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cross_source_matches(enriched(spark, root))


def daily_sighting_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return analytics.daily_sighting_counts(raw.feed, raw.search)


def job_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return analytics.job_lifetimes(raw.feed, raw.search)


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return analytics.raw_quality_report(raw.feed, raw.search)


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_change_counts(listings(spark, root))


def approx_distinct_companies_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_companies_by_month(read_table(spark, root, "raw_search"))


def rule_overlap_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How often two tag rules match the same description."""
    return analytics.rule_overlap_matrix(match_rules(spark, root))


def posting_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How old search results say they are when they are crawled."""
    return history.posting_age_distribution(read_table(spark, root, "raw_search"))


def job_versions(spark: SparkSession, root: str) -> DataFrame:
    """The change history of every posting's texts."""
    return history.job_versions(listings(spark, root))


def company_churn(spark: SparkSession, root: str) -> DataFrame:
    """Companies that start or stop posting, per month."""
    return history.company_churn(listings(spark, root), star.dim_companies(latest(spark, root)))


def vacancies(spark: SparkSession, root: str) -> DataFrame:
    """Postings of one vacancy merged, so that demand is not counted twice."""
    return history.vacancies(enriched(spark, root), listings(spark, root))


def period_reach(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct companies of the last 7, 28 and 365 days as of each day, from stored daily summaries."""
    target = out or workspace.new_folder(spark, "reach")
    reach.write_summaries(reach.daily_summaries(listings(spark, root)), target)
    return reach.period_reach(reach.read_summaries(spark, target))


def posting_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long postings of each role stay up, those still open included."""
    return history.posting_survival(enriched(spark, root), listings(spark, root))


def demand_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When the share of jobs that name a technology shifted lastingly."""
    return history.demand_change_points(enriched_materialised(spark, root))


def candidate_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Terms of several words that recur in job descriptions."""
    return vocabulary.candidate_phrases(latest(spark, root).select("description"), stop_words(spark, root))


# ---------------------------------------------------------------- stored payloads

def feed_items(spark: SparkSession, root: str) -> DataFrame:
    return payloads.feed_items(read_table(spark, root, "feed_pages"))


def detail_links(spark: SparkSession, root: str) -> DataFrame:
    return payloads.detail_links(read_table(spark, root, "html_pages"))


def article_html(spark: SparkSession, root: str) -> DataFrame:
    return payloads.article_html(read_table(spark, root, "html_pages"))


def feed_records(spark: SparkSession, root: str, run_date: str = "2025-01-02") -> DataFrame:
    return pipelines.feed_day_records(
        read_table(spark, root, "feed_pages"), read_table(spark, root, "html_pages"), run_date)


def search_results(spark: SparkSession, root: str) -> DataFrame:
    return payloads.search_results(read_table(spark, root, "search_responses"))


def search_records(spark: SparkSession, root: str, run_date: str = "2025-01-02") -> DataFrame:
    return pipelines.search_day_records(read_table(spark, root, "search_responses"), run_date)


def crawl_accounting(spark: SparkSession, root: str) -> DataFrame:
    """What became of every stored crawl page and item."""
    return accounting.crawl_accounting(*[read_table(spark, root, t) for t in ("feed_pages", "html_pages", "search_responses")])


def extract_feed_day(spark: SparkSession, root: str, run_date: str = "2025-01-02",
                     landing_root: str | None = None) -> DataFrame:
    """Feed extraction for one day into a landing folder; returns the file read back."""
    return pipelines.extract_feed_day(
        spark, read_table(spark, root, "feed_pages"), read_table(spark, root, "html_pages"), run_date,
        landing_root or workspace.new_folder(spark, "landing"))


def extract_search_day(spark: SparkSession, root: str, run_date: str = "2025-01-02",
                       landing_root: str | None = None) -> DataFrame:
    """Search extraction for one day into a landing folder; returns the file read back."""
    return pipelines.extract_search_day(
        spark, read_table(spark, root, "search_responses"), run_date,
        landing_root or workspace.new_folder(spark, "landing"))


# ---------------------------------------------------------------- streaming

def stream_sighting_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running sightings and jobs per source and day from the raw tables read as a stream."""
    return sightings.stream_sighting_counts(
        spark, f"{root}/raw_feed.parquet", f"{root}/raw_search.parquet", out or workspace.new_folder(spark, "stream"))


def stream_job_first_seen(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each job's first sighting and sighting count from the raw tables read as a stream."""
    return sightings.stream_job_first_seen(
        spark, f"{root}/raw_feed.parquet", f"{root}/raw_search.parquet", out or workspace.new_folder(spark, "stream"))


def posting_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each posting's life, split where it vanished for more than a week, from the raw tables read as a stream."""
    return sightings.stream_posting_sessions(
        spark, f"{root}/raw_feed.parquet", f"{root}/raw_search.parquet", out or workspace.new_folder(spark, "stream"))


def stream_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The warehouse kept current from the raw tables read as a stream; returns enriched."""
    wh = refresh_stream.stream_refresh(
        spark, f"{root}/raw_feed.parquet", f"{root}/raw_search.parquet", read_rules(spark, root),
        out or workspace.new_folder(spark, "stream"))
    return wh.enriched


# ---------------------------------------------------------------- similarity, graphs, models

def near_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Job pairs whose descriptions have shingle Jaccard similarity >= 0.8."""
    return similarity.near_duplicates(enriched_materialised(spark, root))


def company_host_components(spark: SparkSession, root: str) -> DataFrame:
    """Company name variants grouped through shared apply-link hosts."""
    return graph.company_components(enriched_materialised(spark, root))


def technology_communities(spark: SparkSession, root: str) -> DataFrame:
    """Technologies grouped into stacks that jobs ask for together."""
    return communities.technology_communities(enriched_materialised(spark, root))


def role_fallback_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Roles predicted by a model trained on rule-labelled jobs, for jobs the rules leave unknown."""
    return learning.role_fallback(enriched_materialised(spark, root))


def description_topics(spark: SparkSession, root: str) -> DataFrame:
    """LDA topics of the descriptions, stop words removed, with dominant-topic job counts."""
    stops = [r["word"] for r in stop_words(spark, root).collect()]
    return learning.description_topics(enriched_materialised(spark, root), stops)
