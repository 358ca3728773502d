"""Structured Streaming over raw sightings.

Raw sighting tables are read as file streams in stored order; late rows are
included and nothing is dropped for lateness.  Counters are kept as per-batch
partial aggregates written with ``foreachBatch`` into a folder per batch id:
a batch replayed after a restart overwrites its own folder, so nothing is
counted twice, and the running result is one grouped sum over the partials.
Counts, sums and minimums are order-independent, so a late row simply joins
the partials of the batch it arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import history
from hirescope.sources import storage
from hirescope.sources.tables import FEED_SOURCE, RAW_FEED_SCHEMA, RAW_SEARCH_SCHEMA, SEARCH_SOURCE

DONE = "_BATCH_DONE"


def raw_sighting_stream(spark: SparkSession, feed_path: str, search_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """source, job_key, day of every raw row, as one stream of both tables."""
    def read(path, schema):
        folder, options = storage.stream_source(spark, path)
        reader = spark.readStream.schema(schema).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    feed = read(feed_path, RAW_FEED_SCHEMA).select(
        F.lit(FEED_SOURCE).alias("source"), F.col("id").alias("job_key"), F.col("scrapedAt").alias("day"))
    search = read(search_path, RAW_SEARCH_SCHEMA).select(
        F.lit(SEARCH_SOURCE).alias("source"), F.col("job_id").alias("job_key"), F.col("scrapedAt").alias("day"))
    return feed.unionByName(search)


def _partial_writer(root: str, aggregate):
    """foreachBatch function: write ``aggregate(batch)`` to ``root/batch=<id>`` once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{root}/batch={batch_id}"
        if storage.exists(spark, f"{folder}/{DONE}"):
            return
        aggregate(batch).write.mode("overwrite").parquet(folder)
        storage.write_marker(spark, f"{folder}/{DONE}", "ok")
    return write


def _run(stream: DataFrame, root: str, checkpoint: str, aggregate) -> None:
    query = (stream.writeStream
             .foreachBatch(_partial_writer(root, aggregate))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _partials(spark: SparkSession, root: str) -> DataFrame:
    """Partials of completed batches only."""
    done = [n for n in storage.list_names(spark, root)
            if n.startswith("batch=") and storage.exists(spark, f"{root}/{n}/{DONE}")]
    if not done:
        return None
    return spark.read.parquet(*[f"{root}/{n}" for n in done])


def _per_key_day(batch: DataFrame) -> DataFrame:
    return batch.groupBy("source", "day", "job_key").agg(F.count(F.lit(1)).alias("n"))


def stream_sighting_counts(spark: SparkSession, feed_path: str, search_path: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Sightings and distinct jobs per source and day, kept current from a stream.

    Runs the stream until the available input is processed (a restart with
    the same ``root`` continues from its checkpoint), then returns the counts.
    """
    _run(raw_sighting_stream(spark, feed_path, search_path, max_files_per_trigger),
         f"{root}/partials", f"{root}/checkpoint", _per_key_day)
    parts = _partials(spark, f"{root}/partials")
    if parts is None:
        return spark.createDataFrame([], "source string, day date, sightings bigint, jobs bigint")
    per_key = parts.groupBy("source", "day", "job_key").agg(F.sum("n").alias("n"))
    return per_key.groupBy("source", "day").agg(
        F.sum("n").cast("bigint").alias("sightings"), F.count(F.lit(1)).alias("jobs"))


def _per_key(batch: DataFrame) -> DataFrame:
    return batch.groupBy("source", "job_key").agg(F.min("day").alias("first_seen"), F.count(F.lit(1)).alias("n"))


def stream_job_first_seen(spark: SparkSession, feed_path: str, search_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each job's first sighting and sighting count, kept current from a stream."""
    _run(raw_sighting_stream(spark, feed_path, search_path, max_files_per_trigger),
         f"{root}/partials", f"{root}/checkpoint", _per_key)
    parts = _partials(spark, f"{root}/partials")
    if parts is None:
        return spark.createDataFrame([], "source string, job_id string, first_seen date, sightings bigint")
    return (parts.groupBy("source", "job_key")
            .agg(F.min("first_seen").alias("first_seen"), F.sum("n").cast("bigint").alias("sightings"))
            .select("source", F.col("job_key").alias("job_id"), "first_seen", "sightings"))


def stream_posting_sessions(spark: SparkSession, feed_path: str, search_path: str, root: str,
                            max_files_per_trigger: int | None = None, max_gap: int = 7) -> DataFrame:
    """Runs of each job's sightings without a gap of more than ``max_gap`` days, kept current from a stream.

    The stream keeps sightings per job and day, so a late row may extend a
    session, join two or stand alone, and no row is ever too late.
    """
    _run(raw_sighting_stream(spark, feed_path, search_path, max_files_per_trigger),
         f"{root}/partials", f"{root}/checkpoint", _per_key_day)
    parts = _partials(spark, f"{root}/partials")
    if parts is None:
        return spark.createDataFrame([], "source string, job_id string, first_seen date, last_seen date, sightings bigint")
    days = parts.groupBy("source", F.col("job_key").alias("job_id"), "day").agg(F.sum("n").alias("sightings"))
    return history.sessions(days, ["source", "job_id"], max_gap)
