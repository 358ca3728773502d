"""File-system helpers that work on any Hadoop URI (local, HDFS, object stores).

They go through the JVM's Hadoop ``FileSystem`` so the same code runs on a
laptop and on a cluster whose warehouse lives in shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, unless it exists."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Folder and reader options for a file stream over ``path``.

    A file stream watches a folder; a table stored as one file is read as
    its folder filtered to that file name.
    """
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return parent, {"pathGlobFilter": name}
    return path, {}
