"""Streaming counters equal the batch counts over the same tables, also after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators import analytics
from hirescope.sources.tables import  read_raw
from hirescope.streaming import sightings
from tests.helpers import spark_rows


def test_stream_sighting_counts_equal_batch(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001)
    out = f"{scratch_dir}/stream-counts"
    args = (spark, f"{sf0001}/raw_feed.parquet", f"{sf0001}/raw_search.parquet", out)
    streamed = sightings.stream_sighting_counts(*args)
    batch = analytics.daily_sighting_counts(raw.feed, raw.search).drop("new_jobs")
    assert spark_rows(streamed) == spark_rows(batch, streamed.columns)
    # A restart on the same folder finds no new input and counts nothing twice.
    again = sightings.stream_sighting_counts(*args)
    assert spark_rows(again) == spark_rows(streamed)


def test_stream_first_seen_equal_batch(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001)
    streamed = sightings.stream_job_first_seen(
        spark, f"{sf0001}/raw_feed.parquet", f"{sf0001}/raw_search.parquet", f"{scratch_dir}/stream-first")
    counts = (analytics.sightings(raw.feed, raw.search).groupBy("source", "job_key")
              .agg(F.min("day").alias("first_seen"), F.count(F.lit(1)).alias("sightings"))
              .withColumnRenamed("job_key", "job_id"))
    assert spark_rows(streamed) == spark_rows(counts, streamed.columns)
