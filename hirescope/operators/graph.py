"""Connected components, and the company names linked through apply-link hosts.

``connected_components`` keeps every link as a pair (node, lower node) and
repeats two steps until nothing moves:

* *jump*: a link's lower end is replaced by that end's own lowest neighbour,
  so the distance to the component's smallest node about halves each time;
* *gather*: all lower ends of one node are linked to their common minimum.

The number of repetitions grows with the logarithm of the longest path, not
with its length.  Only grouped minimums and equi-joins are used, so a node
with very many links is combined before the shuffle and split by the
planner's skew-join handling.  Each repetition is checkpointed to the shared
folder: lineage stays short and a lost executor costs one repetition at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.operators import star

# Hosts named by more companies than this are shared job portals, not links.
MAX_COMPANIES_PER_HOST = 50


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """node, component: the smallest node reachable over ``links`` from each other linked node.

    Nodes may be of any orderable type.  Links with a NULL end and links from
    a node to itself are ignored; repeated links change nothing.  A node that
    is itself the smallest of its component is not returned, linked or not.
    """
    moving = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
              .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
              .groupBy("node", "low").agg(F.lit(True).alias("moved")))
    moving = workspace.checkpoint(moving)
    while not moving.filter("moved").isEmpty():
        lowest = moving.groupBy(F.col("node").alias("low")).agg(F.min("low").alias("lower"))
        jumped = moving.join(lowest, "low", "left").select(
            "node", F.coalesce("lower", "low").alias("low"), F.col("lower").isNotNull().alias("moved"))
        minimum = jumped.groupBy("node").agg(
            F.min("low").alias("minimum"), (F.max("moved") | (F.min("low") != F.max("low"))).alias("moved"))
        gathered = (jumped.join(minimum.select("node", "minimum"), "node").filter(F.col("low") != F.col("minimum"))
                    .select(F.col("low").alias("node"), F.col("minimum").alias("low"), F.lit(True).alias("moved")))
        moving = workspace.checkpoint(
            minimum.select("node", F.col("minimum").alias("low"), "moved").unionByName(gathered)
            .groupBy("node", "low").agg(F.max("moved").alias("moved")))
    return moving.select("node", F.col("low").alias("component"))


def company_host_edges(enriched: DataFrame, max_companies: int = MAX_COMPANIES_PER_HOST) -> DataFrame:
    """Distinct (company, host) edges without the hosts shared by too many companies."""
    edges = (enriched.filter(F.col("company_name").isNotNull() & (F.col("company_name") != ""))
             .select(star.clean_company("company_name").alias("company"),
                     F.explode("job_details_domain").alias("host"))
             .distinct())
    busy = (edges.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > max_companies).select("host"))
    return edges.join(busy, "host", "left_anti")


def company_components(enriched: DataFrame, max_companies: int = MAX_COMPANIES_PER_HOST) -> DataFrame:
    """company_name, component: the smallest company name reachable from each name."""
    companies = star.company_names(enriched).distinct()
    edges = company_host_edges(enriched, max_companies)
    # Linking every company of a host to the host's first company connects
    # the same names as all pairs would.
    first = edges.groupBy("host").agg(F.min("company").alias("first"))
    components = connected_components(edges.join(first, "host"), "company", "first")
    return (companies.join(components.withColumnRenamed("node", "company_name"), "company_name", "left")
            .select("company_name", F.coalesce("component", "company_name").alias("component")))
