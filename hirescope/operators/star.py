"""Star schema: dimensions, bridges, the fact table and report views.

Dimensions get dense ids in natural-key order (``ids.dense_ids``).  The
technology dimension is bounded by the rule tables (every name is a rule name
or ``unknown``), so it is broadcast after a size check.  Companies and domains
grow with the data and are left to the planner and AQE (broadcast at run time
when small, otherwise a shuffle join with skew splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import text as tx
from hirescope.operators.conform import LATEST_PER_JOB_SQL, duckdb_trim
from hirescope.operators.ids import bounded_broadcast, dense_ids
from hirescope.operators.matching import UNKNOWN

# Upper bound used before broadcasting a technology dimension or rule-name map.
MAX_BROADCAST_ROWS = 100_000

TECH_TYPES = [
    ("programming_languages", "language"),
    ("frameworks", "framework"),
    ("databases", "database"),
    ("skills", "skill"),
]
REPORT_COLUMNS = [
    "job_id", "title", "company_name", "location", "level_name", "role_name",
    "remote_friendly", "scraped_from", "scraped_at",
]


def typed_tag(name_field: str, type_field: str, type_value: str):
    """Element function for ``transform``: tag name -> struct(lower(name), type)."""
    def fn(x: Column) -> Column:
        return F.struct(F.lower(x).alias(name_field), F.lit(type_value).alias(type_field))
    return fn


def _join_on_job(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on job_id NULL-safe (a NULL job id is one job), keeping the left key.

    The right key is renamed first, so the join stays unambiguous even when
    both sides derive from the same table.
    """
    r = right.withColumnRenamed("job_id", "_r_job_id")
    return left.join(r, left["job_id"].eqNullSafe(r["_r_job_id"]), how).drop("_r_job_id")


# ---------------------------------------------------------------- companies

def clean_company(name: Column | str) -> Column:
    """Lower-cased company name without surrounding Unicode white space."""
    return tx.unicode_trim(F.lower(F.col(name) if isinstance(name, str) else name))


def company_names(enriched: DataFrame) -> DataFrame:
    """Cleaned company name of each job with a non-NULL, non-empty name.

    The emptiness test comes before trimming, so a name of only spaces
    survives as ''.
    """
    named = enriched.filter(F.col("company_name").isNotNull() & (F.col("company_name") != ""))
    return named.select(clean_company("company_name").alias("company_name"))


def company_postings(enriched: DataFrame) -> DataFrame:
    """Job count per cleaned company name (combined map-side)."""
    return company_names(enriched).groupBy("company_name").agg(F.count(F.lit(1)).alias("postings"))


def dim_companies(enriched: DataFrame) -> DataFrame:
    """company_id, company_name: cleaned names numbered 1..n in name order."""
    names = company_names(enriched).distinct()
    return dense_ids(names, ["company_name"], "company_id").select("company_id", "company_name")


# ---------------------------------------------------------------- domains

def job_hosts(enriched: DataFrame) -> DataFrame:
    """Distinct (job_id, domain) pairs of the detail-link host arrays."""
    return enriched.select(
        "job_id", F.explode(F.array_distinct("job_details_domain")).alias("domain")).distinct()


def dim_domains(enriched: DataFrame) -> DataFrame:
    """domain_id, domain: distinct hosts numbered 1..n in host order."""
    hosts = enriched.select(F.explode("job_details_domain").alias("domain")).distinct()
    return dense_ids(hosts, ["domain"], "domain_id").select("domain_id", "domain")


def bridge_domains(enriched: DataFrame, domains: DataFrame) -> DataFrame:
    """job_id, domain_id for each job and distinct host."""
    return job_hosts(enriched).join(domains, "domain").select("job_id", "domain_id")


# ---------------------------------------------------------------- technologies

def unpivot_technologies(enriched: DataFrame) -> DataFrame:
    """job_id, name, type: one row per element of the four tag arrays.

    One scan and one ``inline`` instead of four unioned scans.
    """
    parts = [
        F.transform(F.col(col), typed_tag("name", "type", t))
        for col, t in TECH_TYPES
    ]
    return enriched.select("job_id", F.inline(F.concat(*parts)))


def dim_technologies(enriched: DataFrame) -> DataFrame:
    """tech_id, name, type: distinct pairs seen in the data, numbered by type, name."""
    pairs = unpivot_technologies(enriched).select("name", "type").distinct()
    return dense_ids(pairs, ["type", "name"], "tech_id").select("tech_id", "name", "type")


def bridge_technologies(enriched: DataFrame, technologies: DataFrame, check_size: bool = True) -> DataFrame:
    """job_id, tech_id for each row of ``unpivot_technologies``.

    The dimension is broadcast after a size check; with ``check_size=False``
    (a stored table) the planner decides from the file statistics.
    """
    techs = technologies.select("tech_id", "name", "type")
    if check_size:
        techs = bounded_broadcast(techs, MAX_BROADCAST_ROWS)
    return unpivot_technologies(enriched).join(techs, ["name", "type"]).select("job_id", "tech_id")


# ---------------------------------------------------------------- fact

def _rule_ids(rules: DataFrame, name_col: str, id_col: str, out_name: str, out_id: str) -> DataFrame:
    ids = rules.groupBy(F.col(name_col).alias(out_name)).agg(F.min(F.col(id_col).cast("bigint")).alias(out_id))
    return bounded_broadcast(ids, MAX_BROADCAST_ROWS)


def fact_jobs(enriched: DataFrame, companies: DataFrame, roles: DataFrame, levels: DataFrame) -> DataFrame:
    """Jobs whose untrimmed company name equals a dimension name exactly.

    Role and level ids are looked up by name in the rule tables.
    """
    base = enriched.select("job_id", "title", "company_name", "location", "level_name", "role_name",
                           "remote_friendly", "scraped_from", "scraped_at")
    joined = (base.join(companies, "company_name")
              .join(_rule_ids(levels, "level_name", "level_id", "level_name", "level_id"), "level_name", "left")
              .join(_rule_ids(roles, "role_name", "role_id", "role_name", "role_id"), "role_name", "left"))
    return joined.select("job_id", "title", "company_id", "location", "level_id", "role_id",
                         "remote_friendly", "scraped_from", "scraped_at")


# ---------------------------------------------------------------- reports

def _with_dimension_company(enriched: DataFrame, companies: DataFrame, how: str,
                            extra: list[Column] | None = None) -> DataFrame:
    base = enriched.select(*REPORT_COLUMNS, *(extra or []))
    dim = companies.select(F.col("company_name").alias("_dim_company"))
    joined = base.join(dim, base["company_name"] == dim["_dim_company"], how)
    return joined.withColumn("company_name", F.col("_dim_company")).drop("_dim_company")


def technology_links(enriched: DataFrame, technologies: DataFrame,
                     job_technologies: DataFrame | None) -> DataFrame:
    """job_id, technology, technology_type of each link.

    Without a stored bridge the links are the tag arrays themselves (what a
    rebuild's bridge holds); with one, the bridge is resolved through the
    technology dimension, so links kept from earlier refreshes appear too.
    """
    if job_technologies is None:
        return unpivot_technologies(enriched).select(
            "job_id", F.col("name").alias("technology"), F.col("type").alias("technology_type"))
    techs = bounded_broadcast(technologies.select("tech_id", "name", "type"), MAX_BROADCAST_ROWS)
    return job_technologies.join(techs, "tech_id").select(
        "job_id", F.col("name").alias("technology"), F.col("type").alias("technology_type"))


def classified_links(enriched: DataFrame, technologies: DataFrame, job_technologies: DataFrame) -> DataFrame:
    """Every stored technology link with its job's role and level and the technology's name and type."""
    techs = bounded_broadcast(technologies.select("tech_id", "name", "type"), MAX_BROADCAST_ROWS)
    return _join_on_job(enriched.select("job_id", "role_name", "level_name"), job_technologies, "inner").join(
        techs, "tech_id").select("job_id", "role_name", "level_name", "tech_id",
                                 F.col("name").alias("technology"), F.col("type").alias("technology_type"))


def jobs_exploded(enriched: DataFrame, companies: DataFrame, technologies: DataFrame | None = None,
                  job_technologies: DataFrame | None = None) -> DataFrame:
    """Every enriched job with each technology link; company from the dimension."""
    if job_technologies is None:
        links = F.concat(*[
            F.transform(F.col(c), typed_tag("technology", "technology_type", t))
            for c, t in TECH_TYPES]).alias("_links")
        jobs = _with_dimension_company(enriched, companies, "left", [links])
        return jobs.select(*REPORT_COLUMNS, F.inline_outer("_links"))
    jobs = _with_dimension_company(enriched, companies, "left")
    links = technology_links(enriched, technologies, job_technologies)
    out = _join_on_job(jobs, links, "left")
    return out.select(*REPORT_COLUMNS, "technology", "technology_type")


def jobs_flattened(enriched: DataFrame, companies: DataFrame, technologies: DataFrame | None = None,
                   job_technologies: DataFrame | None = None) -> DataFrame:
    """One row per fact job with its sorted distinct technology names."""
    if job_technologies is None:
        names = F.array_sort(F.array_distinct(F.transform(
            F.concat(*[F.col(c) for c, _ in TECH_TYPES]), lambda x: F.lower(x)))).alias("technologies")
        jobs = _with_dimension_company(enriched, companies, "inner", [names])
        return jobs.select(*REPORT_COLUMNS, "technologies")
    jobs = _with_dimension_company(enriched, companies, "inner")
    # Aggregate the bridge per job before joining (one small row per job).
    tags = (technology_links(enriched, technologies, job_technologies)
            .groupBy("job_id").agg(F.array_sort(F.collect_set("technology")).alias("technologies")))
    out = _join_on_job(jobs, tags, "left")
    return out.select(*REPORT_COLUMNS, F.coalesce("technologies", F.array().cast("array<string>")).alias("technologies"))


def technology_demand_of_enriched(enriched: DataFrame) -> DataFrame:
    """``technology_demand`` straight from the enriched rows.

    The report reads only the role and the tags, which the enriched row
    already holds, so it needs neither the company dimension nor the bridge:
    one projection, one ``inline`` and one map-side combined count.
    """
    links = enriched.select("role_name", F.inline(F.concat(*[
        F.transform(F.col(c), typed_tag("technology", "technology_type", t)) for c, t in TECH_TYPES])))
    return technology_demand(links)


def technology_demand(exploded: DataFrame) -> DataFrame:
    """Jobs per role, technology type and technology, unknown technologies removed.

    Links are unique per job and technology, so counting rows counts jobs
    (a NULL job id counts as one job).
    """
    known = exploded.filter(F.col("technology").isNotNull() & (F.col("technology") != UNKNOWN))
    return known.groupBy("role_name", "technology_type", "technology").agg(F.count(F.lit(1)).alias("jobs"))


# ---------------------------------------------------------------- DuckDB oracles
# Oracle SQL for DuckDB over the raw tables registered as views; these tables
# do not depend on the rule patterns, so DuckDB can state them exactly.

COMPANY_POSTINGS_SQL = f"""
SELECT {duckdb_trim("lower(company_name)")} AS company_name, count(*) AS postings
FROM ({LATEST_PER_JOB_SQL})
WHERE company_name IS NOT NULL AND company_name <> ''
GROUP BY 1
"""

DIM_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY company_name) AS BIGINT) AS company_id, company_name
FROM (SELECT DISTINCT company_name FROM ({COMPANY_POSTINGS_SQL}))
"""

DIM_DOMAINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY domain) AS BIGINT) AS domain_id, domain
FROM (SELECT DISTINCT unnest(job_details_domain) AS domain FROM ({LATEST_PER_JOB_SQL}))
"""
