"""Repairs of a whole warehouse that daily refreshes cannot make.

A refresh only ever merges newer rows.  Two things call for more: changed
rules, which older jobs have never met, and raw rows that prove faulty after
they were merged.  Both repairs keep every id that was given out, write a new
folder and leave the tables they read as they are, so a failed run is simply
repeated.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import conform, incremental, star
from hirescope.plans import warehouse
from hirescope.plans.warehouse import Warehouse
from hirescope.sources import landing, storage
from hirescope.sources.tables import RAW_TABLES, RuleSet


def revised_rules(rules: DataFrame, added: DataFrame | None = None, removed: list | None = None) -> DataFrame:
    """A rule table without the ``removed`` rules and with the ``added`` ones.

    The first column names a rule; an added rule replaces one of the same name.
    """
    name = rules.columns[0]
    kept = rules.filter(~F.col(name).isin(removed)) if removed else rules
    if added is None:
        return kept
    return kept.join(added.select(name), name, "left_anti").select(*rules.columns).unionByName(added.select(*rules.columns))


def _finish(spark: SparkSession, state: Warehouse, root: str, max_ids: dict) -> Warehouse:
    storage.write_marker(spark, f"{root}/{warehouse.DONE_MARKER}", json.dumps({"max_ids": {**(state.max_ids or {}), **max_ids}}))
    return warehouse.load_warehouse(spark, root)


def apply_rules(spark: SparkSession, state: Warehouse, rules: RuleSet, root: str) -> Warehouse:
    """Classify and tag every stored job anew under ``rules`` and write all tables to the new folder ``root``.

    The stored rows hold the texts that rules read, so the raw history is not
    read again.  Technologies keep their ids, also those no job names any
    more; new ones are numbered after them.  Links to technologies are those
    of the new tags; companies, domains and their links stay as they are.
    Applying the same rules again changes no table.
    """
    root = root.rstrip("/")
    if warehouse.is_complete(spark, root):
        return warehouse.load_warehouse(spark, root)
    warehouse.write_enriched(state.enriched.select(*conform.CANONICAL_COLUMNS), rules, f"{root}/enriched")
    enriched = warehouse.read_table(spark, root, "enriched")
    max_ids = {}

    def write_technologies() -> None:
        all_rows = incremental.append_dimension(
            state.technologies, star.unpivot_technologies(enriched), ["name", "type"], "tech_id", ["type", "name"])
        max_ids["technologies"] = warehouse.write_dimension(all_rows, "technologies", root)
        links = star.bridge_technologies(enriched, warehouse.read_table(spark, root, "technologies"), check_size=False)
        warehouse.write_table(links, f"{root}/job_technologies")

    unchanged = ("companies", "domains", "job_details_domains")
    warehouse.run_all([write_technologies, *(
        lambda name=name: warehouse.write_table(getattr(state, name), f"{root}/{name}") for name in unchanged)])
    return _finish(spark, state, root, max_ids)


def withdraw_raw(spark: SparkSession, raw_root: str, source: str, first: _dt.date | str, last: _dt.date | str,
                 new_raw_root: str) -> None:
    """Copy the stored raw table of ``source`` to ``new_raw_root`` without its rows dated ``first`` to ``last``."""
    faulty = F.col("scrapedAt").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    landing.store_raw(landing.read_raw_table(spark, raw_root, source).filter(~F.coalesce(faulty, F.lit(False))),
                      new_raw_root, source)


def withdraw_period(spark: SparkSession, state: Warehouse, feed: DataFrame, search: DataFrame, rules: RuleSet,
                    source: str, first: _dt.date | str, last: _dt.date | str, root: str) -> Warehouse:
    """Repair ``state`` after the rows of ``source`` dated ``first`` to ``last`` were withdrawn.

    ``feed`` and ``search`` are the raw rows that remain.  Only jobs whose
    stored row is a withdrawn one change: they fall back to their newest
    remaining sighting, or go.  Rules run for those jobs alone.  Dimensions
    keep all members and ids; links of the changed jobs are replaced.
    Withdrawing the same period again changes no table.
    """
    if source not in RAW_TABLES:
        raise ValueError(f"no raw table for source {source!r}")
    root = root.rstrip("/")
    if warehouse.is_complete(spark, root):
        return warehouse.load_warehouse(spark, root)
    lost = state.enriched.filter(
        (F.col("scraped_from") == source) & F.col("scraped_at").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    warehouse.write_table(lost.select("job_id"), f"{root}/_lost")
    lost = spark.read.schema("job_id string").parquet(f"{root}/_lost")
    keys = lost.select(F.col("job_id").alias("_lost"))
    remaining = conform.conformed_listings(feed, search)
    fallback = conform.latest_per_job(remaining.join(keys, remaining["job_id"].eqNullSafe(keys["_lost"]), "left_semi"))
    warehouse.write_enriched(fallback, rules, f"{root}/_changes", day_folders=False)
    changed = spark.read.schema(warehouse.ENRICHED_SCHEMA).parquet(f"{root}/_changes")
    max_ids = {}

    def write_dimension(name: str, new: DataFrame) -> None:
        max_ids[name] = warehouse.write_dimension(getattr(state, name).unionByName(new), name, root)

    kept = state.enriched.join(keys, state.enriched["job_id"].eqNullSafe(keys["_lost"]), "left_anti")
    warehouse.run_all([
        lambda: warehouse.write_table(kept.unionByName(changed), f"{root}/enriched"),
        *(lambda n=n, new=new: write_dimension(n, new) for n, new in warehouse.new_members(state, changed).items())])

    def write_links(name: str, links: DataFrame) -> None:
        warehouse.write_table(incremental.prune_links(getattr(state, name), lost).unionByName(links), f"{root}/{name}")

    domains, technologies = (warehouse.read_table(spark, root, name) for name in ("domains", "technologies"))
    warehouse.run_all([
        lambda: write_links("job_details_domains", star.bridge_domains(changed, domains)),
        lambda: write_links("job_technologies", star.bridge_technologies(changed, technologies, check_size=False))])
    return _finish(spark, state, root, max_ids)
