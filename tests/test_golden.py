"""Hand-worked expectations over five invented raw rows (two days, two sources).

All rows are made up for the test.  Day 1 is 2024-01-01, day 2 is 2024-01-02.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.plans import warehouse
from hirescope.sources.tables import RAW_FEED_SCHEMA, RAW_SEARCH_SCHEMA, read_rules
from tests.conftest import data_dir

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

FEED = [
    ("f1", "Junior Frontend Developer, Acme A/S",
     '<span class="jix_robotjob--area">Aarhus</span><p>React and CSS</p>', None,
     "https://www.jobfeed.example/s/f1", "https://Jobs.Acme.example/A1", False, D1, "jobfeed.example"),
    ("f1", "Senior Backend Developer, Acme A/S", '<span class="jix_robotjob--area">Aarhus</span>',
     '<article class="jobtext-jobad">C# and ASP.NET Core &amp; SQL Server. Docker.</article>',
     "https://www.jobfeed.example/s/f1", "https://www.jobfeed.example/job/1", True, D2, "jobfeed.example"),
    ("f2", "Udvikler", "<p>Testing with .NET, work from home</p>", None,
     "https://www.jobfeed.example/s/f2", None, False, D1, "jobfeed.example"),
]
SEARCH = [
    ("id_g1", "Fullstack UX Lead Manager", "Beta ApS", "", "Node.js and Postgres. Not remote.", "https://s/1",
     [(None, "x"), ("https://A.example/x", "a"), ("https://a.example/y", "b")], None, None, None, D1,
     "searchapi.example"),
    ("id_g2", "Seniorøkonom", " Gamma ", "København", "Your next step: Python", "https://s/2", [], None, None, None,
     D2, "searchapi.example"),
]

EXPECTED = {
    "f1": dict(company_name="acme a/s", location="aarhus", job_details_domain=["www.jobfeed.example"],
               role_id=3, level_id=6, remote_friendly=False, programming_languages=["c#", "sql"],
               frameworks=[".net", "asp.net", "asp.net core"], databases=["microsoft sql server"],
               skills=["docker"]),
    "f2": dict(company_name=None, location="unknown", job_details_domain=[], role_id=8, level_id=1,
               remote_friendly=True, programming_languages=["unknown"], frameworks=["unknown"],
               databases=["unknown"], skills=["unknown"]),
    "id_g1": dict(company_name="beta aps", location="unknown", job_details_domain=["a.example"], role_id=2,
                  level_id=7, remote_friendly=True, programming_languages=["javascript"], frameworks=["node.js"],
                  databases=["postgresql"], skills=["unknown"]),
    "id_g2": dict(company_name=" gamma ", location="københavn", job_details_domain=[], role_id=1, level_id=6,
                  remote_friendly=False, programming_languages=["python"], frameworks=["next.js"],
                  databases=["unknown"], skills=["unknown"]),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(FEED, RAW_FEED_SCHEMA), spark.createDataFrame(SEARCH, RAW_SEARCH_SCHEMA)


@pytest.fixture(scope="module")
def rules(spark):
    return read_rules(spark, f"{data_dir()}/sf0.001")


@pytest.fixture(scope="module")
def rebuilt(spark, raw, rules, scratch_dir):
    feed, search = raw
    return warehouse.full_rebuild(spark, feed, search, rules, f"{scratch_dir}/golden-rebuild")


def _by_job(df):
    return {r["job_id"]: r.asDict() for r in df.collect()}


def test_enriched_rows(rebuilt):
    rows = _by_job(rebuilt.enriched)
    assert set(rows) == set(EXPECTED)
    for job, expected in EXPECTED.items():
        for col, value in expected.items():
            assert rows[job][col] == value, (job, col, rows[job][col])


def test_dimensions_and_bridges(rebuilt):
    assert sorted(map(tuple, rebuilt.companies.collect())) == [(1, "acme a/s"), (2, "beta aps"), (3, "gamma")]
    assert sorted(map(tuple, rebuilt.domains.collect())) == [(1, "a.example"), (2, "www.jobfeed.example")]
    assert rebuilt.job_details_domains.count() == 2
    techs = sorted(map(tuple, rebuilt.technologies.collect()))
    assert len(techs) == 16
    by_type = {}
    for tech_id, _, kind in techs:
        by_type.setdefault(kind, []).append(tech_id)
    assert by_type == {"database": [1, 2, 3], "framework": [4, 5, 6, 7, 8, 9],
                       "language": [10, 11, 12, 13, 14], "skill": [15, 16]}
    links = rebuilt.job_technologies
    assert links.count() == 19
    per_job = {r["job_id"]: r["count"] for r in links.groupBy("job_id").count().collect()}
    assert per_job == {"f1": 7, "f2": 4, "id_g1": 4, "id_g2": 4}


def test_views(rebuilt, rules):
    v = warehouse.views(rebuilt, rules)
    assert sorted(r["job_id"] for r in v.jobs.collect()) == ["f1", "id_g1"]
    flat = _by_job(v.jobs_flattened)
    assert sorted(flat) == ["f1", "id_g1"]
    assert flat["id_g1"]["technologies"] == ["javascript", "node.js", "postgresql", "unknown"]
    assert v.jobs_exploded.count() == 19


@pytest.fixture(scope="module")
def refreshed(spark, raw, rules, scratch_dir):
    feed, search = raw
    day1 = F.col("scrapedAt") <= F.lit(D1)
    state = warehouse.full_rebuild(spark, feed.filter(day1), search.filter(day1), rules, f"{scratch_dir}/golden-d1")
    after = warehouse.daily_refresh(spark, state, feed, search, rules, D2, f"{scratch_dir}/golden-d2")
    return state, after


def test_day_one_state(refreshed):
    state, _ = refreshed
    assert state.enriched.count() == 3
    assert state.companies.count() == 2
    assert state.domains.count() == 2
    assert state.technologies.count() == 9
    assert state.job_technologies.count() == 12


def test_refresh_matches_rebuild(refreshed, rebuilt):
    _, after = refreshed
    cols = [c for c in after.enriched.columns]
    assert sorted(map(tuple, after.enriched.select(cols).collect())) == \
        sorted(map(tuple, rebuilt.enriched.select(cols).collect()))
    companies = dict((n, i) for i, n in after.companies.collect())
    assert companies["gamma"] == 3
    domains = dict((n, i) for i, n in after.domains.collect())
    assert domains["www.jobfeed.example"] == 3
    assert sorted(i for i, in after.technologies.select("tech_id").collect()) == list(range(1, 19))
    assert after.job_technologies.count() == 23


def test_refresh_again_changes_nothing(spark, refreshed, raw, rules, scratch_dir):
    _, after = refreshed
    feed, search = raw
    again = warehouse.daily_refresh(spark, after, feed, search, rules, D2, f"{scratch_dir}/golden-d2-again")
    for name in warehouse.STORED_TABLES:
        a = sorted(map(lambda r: tuple(map(str, r)), getattr(after, name).collect()))
        b = sorted(map(lambda r: tuple(map(str, r)), getattr(again, name).collect()))
        assert a == b, name


def test_refresh_with_prune(spark, refreshed, raw, rules, scratch_dir):
    state, _ = refreshed
    feed, search = raw
    pruned = warehouse.daily_refresh(spark, state, feed, search, rules, D2, f"{scratch_dir}/golden-prune",
                                     prune=True)
    assert pruned.job_technologies.count() == 19
