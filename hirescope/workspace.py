"""Shared storage locations for checkpoints and intermediate tables.

Jobs cut lineage with ``DataFrame.checkpoint()`` or by writing a table, and
both must land in a folder every executor can reach.  That folder is the one
the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint folder when set programmatically); it is read from the session.
Only a ``local[...]`` session, where driver and executors share one machine,
falls back to a fresh local folder; on a cluster a missing setting is an
error, because a machine-local folder would lose data when an executor is
lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """Raised when a cluster session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise NoSharedFolder(
                "set spark.checkpoint.dir to a folder shared by all executors "
                "(for example an object-store or HDFS path)")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirescope-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root and read back.

    Cuts lineage like ``checkpoint`` but keeps the rows compressed and
    columnar, so later steps read only the columns they need.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the shared folder (never a local one)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
