"""Declared schemas and readers for the warehouse's input tables.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``: the two raw sighting tables, the stored crawl payloads,
six rule tables and the manual stop-word list.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SOURCE = "jobfeed.example"
SEARCH_SOURCE = "searchapi.example"

RAW_FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("titel", T.StringType()),
    T.StructField("shortDescriptionHtml", T.StringType()),
    T.StructField("fullDescriptionHtml", T.StringType()),
    T.StructField("summaryUrl", T.StringType()),
    T.StructField("seeJobUrl", T.StringType()),
    T.StructField("isJobDescriptionOnJobindex", T.BooleanType()),
    T.StructField("scrapedAt", T.DateType()),
    T.StructField("source", T.StringType()),
])

APPLY_OPTIONS_TYPE = T.ArrayType(T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
]))

RAW_SEARCH_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("share_link", T.StringType()),
    T.StructField("apply_options", APPLY_OPTIONS_TYPE),
    T.StructField("detected_extensions_posted_at", T.StringType()),
    T.StructField("detected_extensions_schedule_type", T.StringType()),
    T.StructField("via", T.StringType()),
    T.StructField("scrapedAt", T.DateType()),
    T.StructField("source", T.StringType()),
])

RAW_SCHEMAS = {FEED_SOURCE: RAW_FEED_SCHEMA, SEARCH_SOURCE: RAW_SEARCH_SCHEMA}
RAW_TABLES = {FEED_SOURCE: "raw_feed", SEARCH_SOURCE: "raw_search"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RuleSet:
    """The six rule tables.  Callers may pass their own tables of the same shape."""

    roles: DataFrame
    levels: DataFrame
    languages: DataFrame
    frameworks: DataFrame
    databases: DataFrame
    skills: DataFrame
    # Rule rows read to the driver once per RuleSet (see ``folded``).
    _folded: dict = field(default_factory=dict, compare=False, repr=False)

    def with_skills(self, skills: DataFrame) -> "RuleSet":
        return replace(self, skills=skills, _folded={})

    def folded(self, reader):
        """The rule rows as read by ``reader(self)``, read at most once."""
        if "rules" not in self._folded:
            self._folded["rules"] = reader(self)
        return self._folded["rules"]


def read_rules(spark: SparkSession, root: str) -> RuleSet:
    """Read the six rule tables of a warehouse folder."""
    return RuleSet(
        roles=read_table(spark, root, "role_rules"),
        levels=read_table(spark, root, "level_rules"),
        languages=read_table(spark, root, "language_rules"),
        frameworks=read_table(spark, root, "framework_rules"),
        databases=read_table(spark, root, "database_rules"),
        skills=read_table(spark, root, "skill_rules"),
    )


@dataclass(frozen=True)
class RawTables:
    feed: DataFrame
    search: DataFrame


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """Read both raw sighting tables."""
    return RawTables(read_table(spark, root, "raw_feed"), read_table(spark, root, "raw_search"))
