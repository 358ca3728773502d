"""Operator equivalences and invariants on the test tables."""

from __future__ import annotations

import itertools

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirescope.operators import conform, enrich, graph, ids, matching, star
from hirescope.sources.tables import read_raw, read_rules
from tests.helpers import spark_rows


def _latest(spark, root):
    raw = read_raw(spark, root)
    return conform.latest_per_job(conform.conformed_listings(raw.feed, raw.search))


def test_folded_and_joined_classification_agree(spark, sf0001):
    latest = _latest(spark, sf0001)
    rules = read_rules(spark, sf0001)
    folded = matching.classify(latest, rules.roles, "role_name", "role_id", "role_id", "role_name")
    joined = matching._classify_by_join(latest, rules.roles, "role_name", "role_id", "role_id", "role_name")
    cols = ["job_id", "role_id", "role_name"]
    assert spark_rows(folded, cols) == spark_rows(joined, cols)


def test_folded_and_joined_tags_agree(spark, sf0001):
    latest = _latest(spark, sf0001)
    rules = read_rules(spark, sf0001)
    folded = matching.tag(latest, rules.frameworks, "framework_name", "frameworks")
    joined = matching._tag_by_join(latest, rules.frameworks, "framework_name", "frameworks")
    assert spark_rows(folded, ["job_id", "frameworks"]) == spark_rows(joined, ["job_id", "frameworks"])


def test_enriched_keys_unique_and_tags_sorted(spark, sf001):
    raw, rules = read_raw(spark, sf001), read_rules(spark, sf001)
    e = enrich.enrich_listings(raw.feed, raw.search, rules).cache()
    assert e.count() == e.select("job_id").distinct().count()
    for col in enrich.TAG_COLUMNS:
        bad = e.filter((F.size(col) == 0) | (F.col(col) != F.array_sort(col)))
        assert bad.count() == 0, col


def test_enrichment_ignores_input_partitioning_and_repeats(spark, sf0001):
    raw, rules = read_raw(spark, sf0001), read_rules(spark, sf0001)
    base = enrich.enrich_listings(raw.feed, raw.search, rules)
    shuffled = enrich.enrich_listings(raw.feed.union(raw.feed).repartition(7), raw.search.repartition(3), rules)
    assert spark_rows(base) == spark_rows(shuffled)


def test_dense_ids_paths_match_row_number(spark):
    names = spark.createDataFrame([(f"n{(i * 7919) % 5003:05d}",) for i in range(3000)], "name string").distinct()
    expected = names.withColumn("id", F.row_number().over(Window.orderBy("name")).cast("bigint"))
    small = ids.dense_ids(names, ["name"], "id")
    spread = ids.dense_ids(names.repartition(6), ["name"], "id", small_rows=0)
    assert spark_rows(small, ["name", "id"]) == spark_rows(expected, ["name", "id"])
    assert spark_rows(spread, ["name", "id"]) == spark_rows(expected, ["name", "id"])
    offset = ids.dense_ids(names, ["name"], "id", start=101, small_rows=0)
    assert offset.agg(F.min("id"), F.max("id")).first() == (101, 3100)


def test_star_bridges_have_no_orphans(spark, sf0001):
    raw, rules = read_raw(spark, sf0001), read_rules(spark, sf0001)
    e = enrich.enrich_listings(raw.feed, raw.search, rules).cache()
    techs = star.dim_technologies(e).cache()
    links = star.bridge_technologies(e, techs)
    assert links.join(techs, "tech_id", "left_anti").count() == 0
    per_job = links.groupBy("job_id").count()
    assert per_job.filter(F.col("count") < 4).count() == 0
    assert links.count() == star.unpivot_technologies(e).count()


# Invented descriptions: two near copies, one exact copy and unrelated texts.
TEXTS = [
    ("j1", "we build data pipelines in python and spark for our danish customers every day"),
    ("j2", "we build data pipelines in python and spark for our danish customers every week"),
    ("j3", "we build data pipelines in python and spark for our danish customers every day"),
    ("j4", "a completely different text about sales and marketing roles in aarhus"),
    ("j5", "short text"),
    ("j6", "short text"),
    ("j7", None),
]


def _brute_force_pairs(threshold=0.8):
    def sh(t):
        w = t.split()
        return {" ".join(w)} if len(w) < 5 else {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    docs = [(j, sh(t)) for j, t in TEXTS if t is not None]
    out = set()
    for (a, sa), (b, sb) in itertools.combinations(docs, 2):
        s = len(sa & sb) / len(sa | sb)
        if s >= threshold:
            out.add((min(a, b), max(a, b), round(s, 9)))
    return out


def test_company_components_match_union_find(spark):
    rows = [  # made-up companies and hosts
        ("acme a/s", ["a.example", "shared.example"]), ("Acme", ["a.example"]), ("beta", ["b.example"]),
        ("gamma", ["b.example", "c.example"]), ("delta", ["c.example"]), ("solo", []), (None, ["a.example"]),
    ]
    df = spark.createDataFrame(rows, "company_name string, job_details_domain array<string>")
    got = {r["company_name"]: r["component"] for r in graph.company_components(df).collect()}
    assert got == {"acme": "acme", "acme a/s": "acme", "beta": "beta", "gamma": "beta", "delta": "beta",
                   "solo": "solo"}
    # A host shared by more companies than allowed links nothing.
    capped = {r["company_name"]: r["component"] for r in graph.company_components(df, max_companies=1).collect()}
    assert capped["gamma"] == "gamma" and capped["acme a/s"] == "acme a/s"


def test_technology_demand_direct_plan_matches_report(spark, sf0001):
    raw, rules = read_raw(spark, sf0001), read_rules(spark, sf0001)
    e = enrich.enrich_listings(raw.feed, raw.search, rules).cache()
    via_report = star.technology_demand(star.jobs_exploded(e, star.dim_companies(e)))
    assert spark_rows(star.technology_demand_of_enriched(e)) == spark_rows(via_report)
