"""Distinct companies of any period, from small daily summaries.

The summary of a source and day holds the SUMMARY_SIZE smallest hashes among
its company names and the hash below which they are complete.  Summaries of
several days combine: below the smallest of their bounds all hashes of the
period are known, and their density there tells how many there are in all.
A period with fewer companies than a summary holds is counted exactly, others
with a standard error of about one in the root of SUMMARY_SIZE, or 1.1%.
The hashes depend on the set of names alone, so neither repeated rows nor
their order change an estimate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import text as tx

SUMMARY_SIZE = 8192
PERIODS = (7, 28, 365)
# Hashes are spread over this many tasks a day before the smallest meet in one.
SPREAD = 64
# All hashes are smaller, so a summary with this bound is complete.
ALL_HASHES = (1 << 63) - 1
SUMMARY_SCHEMA = "source string, day date, bound bigint, companies array<bigint>"


def daily_summaries(listings: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """source, day, bound, companies: one summary per source and date with normalised ``listings``.

    Names lose surrounding white space; NULL and empty ones are no company.
    Rows without a date are left out.
    """
    name = tx.unicode_trim("company_name")
    seen = listings.filter("scraped_at IS NOT NULL").select(
        F.col("scraped_from").alias("source"), F.col("scraped_at").alias("day"),
        F.when(name != "", F.shiftrightunsigned(F.xxhash64(name), 1)).alias("company")).distinct()
    for group in (["source", "day", F.col("company") % SPREAD], ["source", "day"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.asc_nulls_last("company")))
        seen = seen.withColumn("rank", rank).filter(F.col("rank") <= size + 1).drop("rank")
    return (seen.groupBy("source", "day").agg(F.array_sort(F.collect_list("company")).alias("smallest"))
            .select("source", "day", F.coalesce(F.get("smallest", F.lit(size)), F.lit(ALL_HASHES)).alias("bound"),
                    F.slice("smallest", 1, size).alias("companies")))


def write_summaries(summaries: DataFrame, root: str) -> None:
    """Store the summaries of a whole history, a folder for each day."""
    summaries.repartition("day").write.mode("overwrite").partitionBy("day").parquet(root)


def replace_day(summaries: DataFrame, root: str, day: _dt.date | str) -> None:
    """Store the summaries of one day in place of its old ones; other days stay untouched."""
    (summaries.filter(F.col("day") == F.lit(day).cast("date")).drop("day").coalesce(1)
     .write.mode("overwrite").parquet(f"{root.rstrip('/')}/day={day}"))


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(root)


def period_reach(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """day, window_days, companies: distinct companies on the days that end with each summarised day.

    Each sighting of a company counts from its day until the period has
    passed or the company is seen again, so no company counts twice.  The work
    follows the number of days and the size of summaries, not the history's.
    """
    window = F.explode(F.array(*map(F.lit, periods)).cast("array<bigint>")).alias("window_days")
    days = summaries.select("day").distinct()

    def until(start, last):
        return F.explode(F.sequence(start, last)).alias("day")

    def last_day(start):
        return F.date_add(start, F.col("window_days").cast("int") - 1)

    bounds = (summaries.groupBy("day").agg(F.min("bound").alias("bound")).select(F.col("day").alias("start"), "bound", window)
              .select("window_days", "bound", until(F.col("start"), last_day("start")))
              .groupBy("day", "window_days").agg(F.min("bound").alias("bound")).join(days, "day"))
    seen = summaries.select(F.col("day").alias("start"), F.explode("companies").alias("company")).distinct()
    again = F.lead("start").over(Window.partitionBy("company").orderBy("start"))
    active = (seen.withColumn("again", F.date_sub(again, 1)).select("company", "start", "again", window)
              .select("company", "window_days", until(F.col("start"), F.least(last_day("start"), "again"))))
    known = (bounds.join(active, ["day", "window_days"]).filter((F.col("company") < F.col("bound")) | (F.col("bound") == ALL_HASHES))
             .groupBy("day", "window_days").agg(F.count(F.lit(1)).alias("known")))
    companies = F.round(F.coalesce("known", F.lit(0)) * (F.lit(float(ALL_HASHES)) / F.col("bound"))).cast("bigint")
    return bounds.join(known, ["day", "window_days"], "left").select("day", "window_days", companies.alias("companies"))
