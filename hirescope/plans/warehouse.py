"""The warehouse as a set of tables: full rebuild and daily refresh.

Stored tables: ``enriched`` (partitioned by ``scraped_at``), ``companies``,
``domains``, ``technologies``, ``job_details_domains`` and
``job_technologies``.  Views defined over them: ``jobs``, ``jobs_exploded``,
``jobs_flattened`` and ``stop_words``.

Each build is written to its own folder; a refresh reads the previous folder
and writes a new one, so a failed or repeated run never damages the tables
it reads, and a retry of the same date is repeatable.

``plans.replay`` refreshes many dates in a row and writes only their changes.
"""

from __future__ import annotations

import datetime as _dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.operators import conform, enrich, incremental, star, vocabulary
from hirescope.sources import storage
from hirescope.sources.tables import RuleSet

STORED_TABLES = ["enriched", "companies", "domains", "technologies", "job_details_domains", "job_technologies"]
DONE_MARKER = "_WAREHOUSE_DONE"


@dataclass(frozen=True)
class Warehouse:
    enriched: DataFrame
    companies: DataFrame
    domains: DataFrame
    technologies: DataFrame
    job_details_domains: DataFrame
    job_technologies: DataFrame
    # Largest surrogate id per dimension when known (recorded at save time).
    max_ids: dict | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORED_TABLES}


@dataclass(frozen=True)
class Views:
    jobs: DataFrame
    jobs_exploded: DataFrame
    jobs_flattened: DataFrame
    stop_words: DataFrame


ENRICHED_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("scraped_from", T.StringType()), T.StructField("scraped_at", T.DateType()),
    T.StructField("description", T.StringType()), T.StructField("job_listing_domain", T.StringType()),
    T.StructField("job_details_domain", T.ArrayType(T.StringType())),
    T.StructField("job_summary_url", T.StringType()), T.StructField("job_description_url", T.StringType()),
    T.StructField("role_id", T.LongType()), T.StructField("role_name", T.StringType()),
    T.StructField("level_id", T.LongType()), T.StructField("level_name", T.StringType()),
    T.StructField("remote_friendly", T.BooleanType()),
    T.StructField("programming_languages", T.ArrayType(T.StringType())),
    T.StructField("frameworks", T.ArrayType(T.StringType())),
    T.StructField("databases", T.ArrayType(T.StringType())),
    T.StructField("skills", T.ArrayType(T.StringType())),
])
TABLE_SCHEMAS = {
    "enriched": ENRICHED_SCHEMA,
    "companies": "company_id bigint, company_name string",
    "domains": "domain_id bigint, domain string",
    "technologies": "tech_id bigint, name string, type string",
    "job_details_domains": "job_id string, domain_id bigint",
    "job_technologies": "job_id string, tech_id bigint",
}


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse with no rows, as the starting point of a replay."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    return Warehouse(**tables, max_ids={name: 0 for name in DIMENSION_IDS})


# ---------------------------------------------------------------- building

def star_tables(enriched: DataFrame) -> Warehouse:
    """Dimensions and bridges of an (already materialised) enriched table."""
    companies = star.dim_companies(enriched)
    domains = star.dim_domains(enriched)
    technologies = star.dim_technologies(enriched)
    return Warehouse(
        enriched=enriched,
        companies=companies,
        domains=domains,
        technologies=technologies,
        job_details_domains=star.bridge_domains(enriched, domains),
        job_technologies=star.bridge_technologies(enriched, technologies),
    )


def views(wh: Warehouse, rules: RuleSet, manual_stop_words: DataFrame | None = None) -> Views:
    """The reporting views over stored tables."""
    stops = (vocabulary.stop_words(manual_stop_words, rules) if manual_stop_words is not None
             else vocabulary.system_stop_words(rules))
    return Views(
        jobs=star.fact_jobs(wh.enriched, wh.companies, rules.roles, rules.levels),
        jobs_exploded=star.jobs_exploded(wh.enriched, wh.companies, wh.technologies, wh.job_technologies),
        jobs_flattened=star.jobs_flattened(wh.enriched, wh.companies, wh.technologies, wh.job_technologies),
        stop_words=stops,
    )


def register_views(v: Views, wh: Warehouse) -> None:
    """Expose the tables and views to SQL under their warehouse names."""
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(name)
    for f in fields(v):
        getattr(v, f.name).createOrReplaceTempView(f.name)


# ---------------------------------------------------------------- storage

def write_table(df: DataFrame, path: str) -> None:
    """Store the rows of one table, replacing those of an unfinished run."""
    df.write.mode("overwrite").parquet(path)


def write_enriched(latest: DataFrame, rules: RuleSet, path: str, day_folders: bool = True) -> None:
    """Enrich ``latest`` and store it, by default in one folder per date.

    The rows are range-partitioned on (date, job) before the rules run: each
    task writes few dates, no date is left to one task, and sampling the
    ranges does not evaluate the rules.  So date filters skip most files also
    without day folders.  Their number is given, because rules
    cost far more time per byte than the sizes that Spark merges ranges by tell.
    """
    tasks = int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = latest.repartitionByRange(tasks, "scraped_at", "job_id")
    writer = enrich.enrich_latest(ranged, rules).write.mode("overwrite")
    (writer.partitionBy("scraped_at") if day_folders else writer).parquet(path)


DIMENSION_IDS = {"companies": "company_id", "domains": "domain_id", "technologies": "tech_id"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a table under ``root``."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}")
    return df.select(*ENRICHED_SCHEMA.names) if name == "enriched" else df


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The tables as of a complete folder, with the largest ids that its marker records."""
    marker = storage.read_marker(spark, f"{root.rstrip('/')}/{DONE_MARKER}")
    saved = json.loads(marker) if marker else {}
    return Warehouse(**{name: read_table(spark, root, name) for name in STORED_TABLES}, max_ids=saved.get("max_ids"))


def is_complete(spark: SparkSession, root: str) -> bool:
    return bool(storage.read_marker(spark, f"{root.rstrip('/')}/{DONE_MARKER}"))


# ---------------------------------------------------------------- jobs

def full_rebuild(spark: SparkSession, feed: DataFrame, search: DataFrame, rules: RuleSet,
                 root: str) -> Warehouse:
    """Every table from the whole raw history; ids renumbered from 1.

    Enriched is written once and everything else is derived from the copy
    read back (lineage cut, enrichment not repeated per table).
    """
    root = root.rstrip("/")
    # An empty marker: the folder is not complete until all tables are replaced.
    if is_complete(spark, root):
        storage.write_marker(spark, f"{root}/{DONE_MARKER}")
    write_enriched(conform.latest_per_job(conform.conformed_listings(feed, search)), rules, f"{root}/enriched")
    wh = star_tables(read_table(spark, root, "enriched"))
    max_ids = {name: write_dimension(getattr(wh, name), name, root) for name in DIMENSION_IDS}
    for name in ("job_details_domains", "job_technologies"):
        write_table(getattr(wh, name), f"{root}/{name}")
    storage.write_marker(spark, f"{root}/{DONE_MARKER}", json.dumps({"max_ids": max_ids}))
    return load_warehouse(spark, root)


def write_dimension(rows: DataFrame, name: str, root: str) -> int:
    """Store dimension rows; their largest id, observed on the way (0: no rows)."""
    seen = Observation(f"max_{name}")
    write_table(rows.observe(seen, F.max(DIMENSION_IDS[name]).alias("m")), f"{root}/{name}")
    return seen.get["m"] or 0


def new_members(state: Warehouse, changed: DataFrame, bounds: dict | None = None) -> dict[str, DataFrame]:
    """New rows of each dimension; ``bounds`` limits how many ``changed`` can bring (default: measured)."""
    ids = state.max_ids or {}
    bounds = bounds or dict.fromkeys(("rows", "hosts", "tags"))
    return {
        "companies": incremental.new_members(
            state.companies, star.company_names(changed), ["company_name"], "company_id",
            max_id=ids.get("companies"), candidate_bound=bounds["rows"]),
        "domains": incremental.new_members(
            state.domains, changed.select(F.explode("job_details_domain").alias("domain")), ["domain"],
            "domain_id", max_id=ids.get("domains"), candidate_bound=bounds["hosts"]),
        "technologies": incremental.new_members(
            state.technologies, star.unpivot_technologies(changed), ["name", "type"], "tech_id",
            ["type", "name"], max_id=ids.get("technologies"), candidate_bound=bounds["tags"]),
    }


def daily_refresh(spark: SparkSession, state: Warehouse, feed: DataFrame, search: DataFrame, rules: RuleSet,
                  run_date: _dt.date | str, root: str, prune: bool = False) -> Warehouse:
    """Refresh for one run date and write every table to the new folder ``root``.

    ``root`` must differ from the folder ``state`` was read from.  Running
    the same date again on the result changes no table.
    """
    return refresh_and_save(spark, state, enrich.enrich_day(feed, search, rules, run_date), root, prune)


def refresh_and_save(spark: SparkSession, state: Warehouse, day: DataFrame, root: str,
                     prune: bool = False) -> Warehouse:
    """Merge one day's enriched rows into ``state`` and write the result to ``root``.

    A job is inserted or replaced only when its row is strictly newer.
    Dimensions and bridges are extended from the rows the merge changed, which
    is equivalent to rescanning the merged table as long as the previous
    tables were complete.  With ``prune`` the links of changed jobs are
    replaced instead of extended.

    A folder that is already complete is read instead of rewritten, so a
    retried day changes nothing.
    """
    root = root.rstrip("/")
    if is_complete(spark, root):
        return load_warehouse(spark, root)
    # The changed rows feed every table, so they are written first.  Metrics
    # observed on the way bound the new dimension keys.
    seen = Observation("changes")
    changes = f"{root}/_changes"
    write_table(incremental.merge_winners(state.enriched, day).observe(
        seen, F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size("job_details_domain")), F.lit(0)).alias("hosts"),
        F.coalesce(F.sum(sum((F.size(c) for c, _ in star.TECH_TYPES), F.lit(0))), F.lit(0)).alias("tags"),
    ), changes)
    changed = spark.read.schema(ENRICHED_SCHEMA).parquet(changes)
    max_ids = dict(state.max_ids or {})

    def extend_dimension(name: str, new: DataFrame) -> None:
        max_ids[name] = write_dimension(getattr(state, name).unionByName(new), name, root)

    # The writes of each wave are independent and run as concurrent Spark jobs.
    wave = [lambda n=n, new=new: extend_dimension(n, new) for n, new in new_members(state, changed, seen.get).items()]
    # Written without day folders, so that the number of files follows the
    # data size; date filters prune by Parquet row-group statistics.
    wave.append(lambda: write_table(incremental.merge_newer(state.enriched, day, winners=changed), f"{root}/enriched"))
    run_all(wave)

    def write_links(name: str, dimension: str, links) -> None:
        # The planner broadcasts stored dimensions by their file statistics.
        pairs = links(changed, read_table(spark, root, dimension))
        old = getattr(state, name)
        if prune:
            old = incremental.prune_links(old, changed)
        write_table(incremental.append_bridge(old, pairs), f"{root}/{name}")

    run_all([
        lambda: write_links("job_details_domains", "domains", star.bridge_domains),
        lambda: write_links("job_technologies", "technologies", partial(star.bridge_technologies, check_size=False)),
    ])
    storage.write_marker(spark, f"{root}/{DONE_MARKER}", json.dumps({"max_ids": max_ids}))
    return load_warehouse(spark, root)


def run_all(steps) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise failures."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for f in [pool.submit(step) for step in steps]:
            f.result()
