"""Survival, sessions, change points and phrases on hand-worked, made-up rows."""

import datetime as dt
from itertools import combinations
from math import log

import pytest

from hirescope.operators import analytics, history
from hirescope.sources.tables import read_raw
from hirescope.streaming import sightings


def test_survival_of_hand_worked_postings(spark):
    # Days up: a 1, b 3, c 3, NULL 10 (open), d 2 (open), all of one role; e 4 of another.
    spans = {"a": (1, 1), "b": (2, 4), "c": (5, 7), None: (20, 29), "d": (24, 25), "e": (3, 6)}
    listings = spark.createDataFrame([(j, dt.date(2024, 1, d)) for j, span in spans.items() for d in (*span, span[0])],
                                     "job_id string, scraped_at date")
    jobs = spark.createDataFrame([(j, "qa" if j == "e" else "dev") for j in spans], "job_id string, role_name string")
    found = {(r.role_name, r.days): (r.at_risk, r.closed, round(r.survival, 9)) for r in history.posting_survival(jobs, listings).collect()}
    assert found == {("dev", 1): (5, 1, 0.8), ("dev", 3): (3, 2, round(0.8 / 3, 9)), ("qa", 4): (1, 1, 0.0)}


def test_sessions_split_at_gaps_of_more_than_a_week(spark):
    days = [("a", 1, 2), ("a", 8, 1), ("a", 16, 1), (None, 1, 1), (None, 30, 3)]
    table = spark.createDataFrame([(k, dt.date(2024, 1, d), n) for k, d, n in days], "job string, day date, sightings long")
    assert {(r.job, r.first_seen.day, r.last_seen.day, r.sightings) for r in history.sessions(table, ["job"]).collect()} == {
        ("a", 1, 8, 3), ("a", 16, 16, 1), (None, 1, 1, 1), (None, 30, 30, 3)}


def test_streamed_sessions_equal_batch(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001)
    args = (spark, f"{sf0001}/raw_feed.parquet", f"{sf0001}/raw_search.parquet", f"{scratch_dir}/sessions")
    streamed = sightings.stream_posting_sessions(*args)
    days = (analytics.sightings(raw.feed, raw.search).groupBy("source", "job_key", "day").count()
            .toDF("source", "job_id", "day", "sightings"))
    expected = history.sessions(days, ["source", "job_id"]).select(*streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, expected.collect()))
    assert sightings.stream_posting_sessions(*args).count() == streamed.count()


@pytest.mark.parametrize("jobs, totals", [
    ([5, 5, 5, 60, 60, 60], [100] * 6), ([10, 11, 9, 10], [100] * 4), ([0, 0, 3], [5, 5, 3]), ([1], [1]), ([0, 40, 0, 40], [50] * 4)])
def test_periods_equal_brute_force(jobs, totals):
    def cost(a, b):
        k, n = sum(jobs[a:b]), sum(totals[a:b])
        return 2 * log(sum(totals)) - 2 * sum(x * log(x / n) for x in (k, n - k) if x)

    size = len(jobs)
    splits = [(0, *cuts, size) for r in range(size) for cuts in combinations(range(1, size), r)]
    best = min(splits, key=lambda s: (round(sum(cost(a, b) for a, b in zip(s, s[1:])), 8), len(s), s))
    assert history.best_periods(jobs, totals) == [(a, b - 1) for a, b in zip(best, best[1:])]


def test_change_points_of_planted_shift(spark):
    rows = [(dt.date(2024, m, 5), ["go"] if i < (10 if m < 4 else 70) else ["unknown"]) for m in range(1, 7) for i in range(100)]
    jobs = spark.createDataFrame([(str(i), d, tags, ["React"], ["unknown"], ["unknown"]) for i, (d, tags) in enumerate(rows)],
                                 "job_id string, scraped_at date, programming_languages array<string>, frameworks array<string>, "
                                 "databases array<string>, skills array<string>")
    assert {(r.technology, r.from_month.month, r.to_month.month, r.jobs, r.all_jobs, r.share) for r in
            history.demand_change_points(jobs).collect()} == {("go", 1, 3, 30, 300, 0.1), ("go", 4, 6, 210, 300, 0.7), ("react", 1, 6, 600, 600, 1.0)}
