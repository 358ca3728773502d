"""Physical-plan shape: what the optimizer must keep doing for large inputs."""

from __future__ import annotations

from hirescope.operators import conform, enrich
from hirescope.sources.tables import read_raw, read_rules


def _plan(df) -> str:
    # Other tests may cache the same plans; compare against the uncached plan.
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_slice_pushes_the_date_into_both_scans(spark, sf0001):
    raw = read_raw(spark, sf0001)
    plan = _plan(conform.daily_slice(conform.conformed_listings(raw.feed, raw.search), "2024-10-01"))
    assert plan.count("PushedFilters: [IsNotNull(scrapedAt), EqualTo(scrapedAt,2024-10-01)]") == 2, plan


def test_enrichment_reads_only_needed_columns(spark, sf0001):
    raw, rules = read_raw(spark, sf0001), read_rules(spark, sf0001)
    plan = _plan(enrich.enrich_listings(raw.feed, raw.search, rules))
    assert "isJobDescriptionOnJobindex" not in plan
    assert "detected_extensions_posted_at" not in plan
