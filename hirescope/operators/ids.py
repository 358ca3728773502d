"""Dense, ordered surrogate keys without a single-task global sort.

``row_number().over(Window.orderBy(...))`` puts every row in one task.
``dense_ids`` instead range-partitions and sorts the rows across the
cluster, checkpoints them so the sampled range boundaries cannot change on
recomputation, counts rows per partition (one small row per partition),
and adds each partition's running offset to the row's position inside its
partition.  ``monotonically_increasing_id`` supplies that position: it is the
partition index in the upper bits and the row's index in the lower 33 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import workspace

_LOW_BITS = (1 << 33) - 1


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` after checking it has at most ``max_rows`` rows.

    Larger inputs are returned as they are, so the planner (and AQE at run
    time) picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Sets up to this many rows are numbered in one task (after a size check);
# larger ones use the distributed numbering below.
SMALL_SET_ROWS = 200_000


def dense_ids(df: DataFrame, order: list[str | Column], id_col: str,
              start: int = 1, small_rows: int = SMALL_SET_ROWS) -> DataFrame:
    """Add ``id_col``: ``start``, ``start+1``, ... in ``order`` (ascending).

    ``order`` must make rows unique for the ids to be deterministic.
    ``small_rows`` is the size up to which one ordered task numbers the rows
    (checked with a bounded count); pass -1 when the caller has already
    proven the input that small, or 0 to always number across the cluster.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    start_col = F.lit(start) if isinstance(start, int) else start
    if small_rows > 0:
        # Counting and numbering read the same stored rows, so what brings them forth runs once.
        df = workspace.checkpoint(df)
    if small_rows < 0 or (small_rows > 0 and df.limit(small_rows + 1).count() <= small_rows):
        # A proven-small set: one ordered task is cheaper than a checkpoint,
        # and a total order keeps the numbering deterministic.
        rank = F.row_number().over(Window.orderBy(*cols))
        return df.withColumn(id_col, (rank - 1 + start_col).cast("bigint"))
    ranged = workspace.checkpoint(df.repartitionByRange(*cols).sortWithinPartitions(*cols))
    marked = ranged.withColumn("_mono", F.monotonically_increasing_id())
    marked = marked.withColumn("_part", F.shiftright("_mono", 33)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)))
    counts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    out = marked.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_off") + F.col("_pos") + start_col).cast("bigint"))
    return out.drop("_mono", "_part", "_pos", "_off")
