"""Repairs of a stored warehouse equal a rebuild where they must, and keep given ids."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hirescope.operators import enrich, reach, star
from hirescope.plans import jobs, repair, warehouse
from hirescope.sources.tables import read_raw, read_rules


@pytest.fixture(scope="module")
def state(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001)
    return warehouse.full_rebuild(spark, raw.feed, raw.search, read_rules(spark, sf0001), f"{scratch_dir}/repair-state")


def rows(df):
    return sorted(map(str, df.collect()))


def named_links(wh):
    return (rows(wh.job_technologies.join(wh.technologies, "tech_id").select("job_id", "name", "type")),
            rows(wh.job_details_domains.join(wh.domains, "domain_id").select("job_id", "domain")))


def expected_links(enriched):
    return rows(star.unpivot_technologies(enriched)), rows(star.job_hosts(enriched))


def keeps_ids(old, new, key):
    before, after = ({tuple(r)[1:]: r[key] for r in t.collect()} for t in (old, new))
    assert before.items() <= after.items()
    assert sorted(after.values()) == list(range(1, len(after) + 1))


def test_revised_rules_replace_and_remove(spark):
    old = spark.createDataFrame([("go", "a"), ("c", "b"), ("java", "c")], "name string, pattern string")
    new = spark.createDataFrame([("new", "go"), ("d", "rust")], "pattern string, name string")
    assert rows(repair.revised_rules(old, new, ["c"])) == rows(spark.createDataFrame(
        [("go", "new"), ("java", "c"), ("rust", "d")], "name string, pattern string"))


def test_new_rules_reach_every_job(spark, sf0001, scratch_dir, state):
    raw, rules = read_raw(spark, sf0001), read_rules(spark, sf0001)
    skill = spark.createDataFrame([("office", "(?iu)og")], "skill_name string, pattern string")
    dropped = rules.frameworks.first()["framework_name"]
    new_rules = replace(rules, skills=repair.revised_rules(rules.skills, skill),
                        frameworks=repair.revised_rules(rules.frameworks, removed=[dropped]), _folded={})
    wh = repair.apply_rules(spark, state, new_rules, f"{scratch_dir}/new-rules")
    expected = enrich.enrich_listings(raw.feed, raw.search, new_rules)
    assert rows(wh.enriched) == rows(expected) != rows(state.enriched)
    assert named_links(wh) == expected_links(expected)
    keeps_ids(state.technologies, wh.technologies, "tech_id")
    assert wh.max_ids["technologies"] == wh.technologies.count() > state.technologies.count()
    links = star.classified_links(wh.enriched, wh.technologies, wh.job_technologies)
    assert links.count() == wh.job_technologies.count() >= 4 * wh.enriched.count()
    again = repair.apply_rules(spark, wh, new_rules, f"{scratch_dir}/new-rules-again")
    for name, table in wh.tables().items():
        assert rows(table) == rows(again.tables()[name])


def exact_reach(listings, periods=reach.PERIODS):
    seen = {(r.scraped_at, (r.company_name or "").strip()) for r in listings.select("scraped_at", "company_name").distinct().collect()}
    days = {d for d, _ in seen}
    return {(d, w): len({c for e, c in seen if c and 0 <= (d - e).days < w}) for d in days for w in periods}


def test_reach_of_small_periods_is_exact(spark, sf0001):
    found = {(r.day, r.window_days): r.companies for r in jobs.period_reach(spark, sf0001).collect()}
    assert found == exact_reach(jobs.listings(spark, sf0001))


def test_reach_of_many_companies_and_a_replaced_day(spark, scratch_dir):
    # Made-up companies: 20,000 a day, each day sharing half of them with the next.
    listings = spark.range(60_000).select(
        F.concat(F.lit("c"), (F.col("id") % 20_000 + F.floor(F.col("id") / 20_000) * 10_000).cast("string")).alias("company_name"),
        F.expr("date_add(DATE'2024-01-01', CAST(id / 20000 AS int))").alias("scraped_at"), F.lit("s").alias("scraped_from"))
    root = f"{scratch_dir}/reach"
    summaries = reach.daily_summaries(listings)
    assert rows(summaries) == rows(reach.daily_summaries(listings.union(listings).orderBy(F.rand(1))))
    assert summaries.agg(F.max(F.size("companies"))).first()[0] == reach.SUMMARY_SIZE
    reach.write_summaries(summaries, root)
    for (day, window), exact in exact_reach(listings, (1, 2, 7)).items():
        found = reach.period_reach(reach.read_summaries(spark, root), (window,)).filter(F.col("day") == day).first()
        assert found.companies == pytest.approx(exact, rel=0.05)
    nobody = listings.limit(1).withColumn("company_name", F.lit(" ")).withColumn("scraped_at", F.lit(dt.date(2024, 1, 3)))
    reach.replace_day(reach.daily_summaries(nobody), root, "2024-01-03")
    left = {r.day.day: r.companies for r in reach.period_reach(reach.read_summaries(spark, root), (1,)).collect()}
    assert left[3] == 0 and left[1] > 0 and left[2] > 0
