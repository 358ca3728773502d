"""Reports over hand-worked, made-up jobs."""

import datetime as dt

import pytest

from hirescope.operators import analytics, star

SCHEMA = ("job_id string, company_name string, role_name string, level_name string, remote_friendly boolean, scraped_from string, "
          "scraped_at date, programming_languages array<string>, frameworks array<string>, databases array<string>, skills array<string>, "
          "title string, location string")
NONE = ["unknown"]
JOBS = [
    ("1", "acme", "developer", "senior", True, "feed", dt.date(2024, 1, 5), ["Java", "sql"], ["spring"], NONE, NONE),
    ("2", "acme ", "developer", "unknown", False, "feed", dt.date(2024, 1, 31), ["java"], NONE, NONE, NONE),
    ("3", "acme", "unknown", "unknown", False, "search", dt.date(2024, 2, 1), NONE, NONE, NONE, NONE),
    (None, None, "developer", "senior", None, "search", dt.date(2024, 2, 2), ["java"], ["spring"], NONE, ["git"]),
]


@pytest.fixture(scope="module")
def jobs(spark):
    return spark.createDataFrame([(*job, "a title", None) for job in JOBS], SCHEMA)


def found(report, *columns):
    rows = [tuple(r) for r in report.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_demand_by_month(jobs):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert found(analytics.technology_demand_by_month(jobs), "month", "technology_type", "technology", "jobs") == {
        (jan, "language", "java", 2), (jan, "language", "sql", 1), (jan, "framework", "spring", 1),
        (feb, "language", "java", 1), (feb, "framework", "spring", 1), (feb, "skill", "git", 1)}


def test_cooccurrence(jobs):
    assert found(analytics.technology_cooccurrence(jobs), "tech_a", "tech_b", "jobs") == {
        ("java", "spring", 2), ("java", "sql", 1), ("spring", "sql", 1), ("git", "java", 1), ("git", "spring", 1)}


def test_roles_levels_and_remote_share(jobs):
    assert found(analytics.role_level_matrix(jobs), "role_name", "level_name", "jobs") == {
        ("developer", "senior", 2), ("developer", "unknown", 1), ("unknown", "unknown", 1)}
    assert found(analytics.remote_share_by_role(jobs), "role_name", "jobs", "remote_jobs", "remote_share") == {
        ("developer", 3, 1, 1 / 3), ("unknown", 1, 0, 0.0)}


def test_unknown_rates(jobs):
    assert found(analytics.unknown_tag_rates(jobs), "scraped_from", "category", "jobs", "unknown_jobs", "unknown_share") == {
        ("feed", "role", 2, 0, 0.0), ("feed", "level", 2, 1, 0.5), ("feed", "language", 2, 0, 0.0),
        ("feed", "framework", 2, 1, 0.5), ("feed", "database", 2, 2, 1.0), ("feed", "skill", 2, 2, 1.0),
        ("search", "role", 2, 1, 0.5), ("search", "level", 2, 1, 0.5), ("search", "language", 2, 1, 0.5),
        ("search", "framework", 2, 1, 0.5), ("search", "database", 2, 2, 1.0), ("search", "skill", 2, 1, 0.5)}


def test_company_profile_leaves_out_unmatched_names(jobs):
    # The padded name of job 2 equals no cleaned name, so its job has no company.
    exploded = star.jobs_exploded(jobs, star.dim_companies(jobs))
    assert found(analytics.company_technology_profile(exploded), "company_name", "technology", "jobs", "company_jobs", "share") == {
        ("acme", "java", 1, 2, 0.5), ("acme", "sql", 1, 2, 0.5), ("acme", "spring", 1, 2, 0.5)}
