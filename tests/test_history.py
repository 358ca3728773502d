"""Change over time, on hand-worked rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirescope.operators import analytics, history
from hirescope.operators.conform import CANONICAL_COLUMNS
from tests.helpers import spark_rows


def _listings(spark, rows):
    """Listings of (job_id, scraped_at, title, company_name); other columns are NULL or empty."""
    df = spark.createDataFrame([(j, dt.date.fromisoformat(d), t, c) for j, d, t, c in rows],
                               "job_id string, scraped_at date, title string, company_name string")
    rest = {c: F.lit(None).cast("string") for c in CANONICAL_COLUMNS if c not in df.columns}
    rest["job_details_domain"] = F.array().cast("array<string>")
    return df.withColumns(rest).select(*CANONICAL_COLUMNS)


def test_stated_ages(spark):
    said = {"3 days ago": 3, " 1  DAY ago ": 1, "25 hours ago": 1, "for 5 dage siden": 5, "for 1 time siden": 0,
            "for 48 timer siden": 2, "3 weeks ago": None, "3days ago": None, "1234567890 days ago": None, None: None}
    df = spark.createDataFrame([(t, n) for t, n in said.items()], "text string, expected bigint")
    assert df.filter(~history.stated_age("text").eqNullSafe(F.col("expected"))).collect() == []


def test_age_shares_sum_to_one_per_week(spark):
    rows = [("s", dt.date(2024, 1, 3), "1 day ago"), ("s", dt.date(2024, 1, 7), "24 hours ago"), ("s", dt.date(2024, 1, 1), None),
            ("s", dt.date(2024, 1, 8), None)]
    df = spark.createDataFrame(rows, "source string, scrapedAt date, detected_extensions_posted_at string")
    assert spark_rows(history.posting_age_distribution(df)) == [
        ("s", "2024-01-01", 1, 2, round(2 / 3, 9)), ("s", "2024-01-01", None, 1, round(1 / 3, 9)), ("s", "2024-01-08", None, 1, 1.0)]


def test_a_text_that_returns_is_a_new_version(spark):
    seen = _listings(spark, [("a", "2024-01-05", "x", "c"), ("a", "2024-01-01", "x", "c"), ("a", "2024-01-02", "x", "c"),
                             ("a", "2024-01-03", "y", "c"), ("a", "2024-01-01", "x", "c"), (None, "2024-01-01", None, None)])
    found = history.job_versions(seen).select("job_id", "version", "valid_from", "valid_to", "days_seen", "title")
    assert spark_rows(found) == [
        ("a", 1, "2024-01-01", "2024-01-02", 2, "x"), ("a", 2, "2024-01-03", "2024-01-04", 1, "y"),
        ("a", 3, "2024-01-05", None, 1, "x"), (None, 1, "2024-01-01", None, 1, None)]


def test_companies_start_and_stop(spark):
    seen = _listings(spark, [("a", "2024-01-05", "x", "One"), ("b", "2024-02-01", "x", "Two "), ("b", "2024-02-09", "x", "two"),
                             ("c", "2024-04-01", "x", "one"), ("d", "2024-04-01", "x", None)])
    companies = spark.createDataFrame([(1, "one"), (2, "two")], "company_id bigint, company_name string")
    assert spark_rows(history.company_churn(seen, companies)) == [
        ("2024-02-01", 1, "one", "stop"), ("2024-02-01", 2, "two", "start"),
        ("2024-03-01", 2, "two", "stop"), ("2024-04-01", 1, "one", "start")]


def test_postings_merge_over_chains_of_shared_days(spark):
    seen = _listings(spark, [
        ("a", "2024-01-01", "x", "c"), ("a", "2024-01-03", "x", "c"), ("b", "2024-01-03", " x", "c"), ("b", "2024-01-06", " x", "c"),
        ("c", "2024-01-05", "x", "c"), ("d", "2024-01-07", "x", "c"), ("e", "2024-01-01", "x", ""), ("f", "2024-01-01", "x", "")])
    tags = {"programming_languages": ["sql", "c"], "frameworks": ["unknown"], "databases": ["unknown"], "skills": ["unknown"]}
    jobs = seen.dropDuplicates(["job_id"]).withColumns({c: F.array(*map(F.lit, names)) for c, names in tags.items()})
    found = history.vacancies(jobs, seen).select("vacancy_id", "first_seen", "last_seen", "postings", "technologies")
    assert spark_rows(found) == [
        ("a", "2024-01-01", "2024-01-06", 3, ("c", "sql")), ("d", "2024-01-07", "2024-01-07", 1, ("c", "sql")),
        ("e", "2024-01-01", "2024-01-01", 1, ("c", "sql")), ("f", "2024-01-01", "2024-01-01", 1, ("c", "sql"))]


def test_rule_overlap_counts_jobs_of_both_rules(spark):
    matches = spark.createDataFrame([
        ("a", "skill", "description", "git"), ("a", "language", "description", "sql"), ("b", "skill", "description", "git"),
        (None, "skill", "description", "git"), (None, "language", "description", "sql"), ("b", "role", "description", "dev")],
        "job_id string, rule_set string, field string, name string")
    assert spark_rows(analytics.rule_overlap_matrix(matches)) == [
        ("language", "sql", "skill", "git", 2, 2, 1.0), ("skill", "git", "language", "sql", 3, 2, round(2 / 3, 9))]
