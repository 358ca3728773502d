"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Documents whose length nobody shares are unique, and so are those whose
(length, prefix hash) nobody shares; only the remaining ones have their whole
text hashed.  The surviving groups are a narrow table.  While it is small it
is broadcast, and full hashes are computed behind that filter.  Beyond
``BROADCAST_GROUPS`` the full hash is computed in the scan instead: hashing
every text then costs less than moving texts to meet the groups.  Either way
no text is shuffled, and groups are counted before the shuffle.  The groups
that hold a good part of all rows are few: they are broadcast to their members,
so a text with very many copies makes no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows

PREFIX_CHARS = 256
# Groups that are broadcast at most: 24 bytes each.
BROADCAST_GROUPS = 1_000_000
# A group is large if it holds more than one in this many repeated rows, so there are fewer large groups than this.
LARGE_SHARE = 1000


def _repeated(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys`` that occur more than once."""
    return keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")


def _sharing(texts: DataFrame, groups: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``texts`` in one of ``groups``, with ``columns`` added to id and size."""
    if groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
        return texts.join(F.broadcast(groups), groups.columns, "left_semi").selectExpr("id", "size", *columns)
    hashed = texts.selectExpr("id", *dict.fromkeys([*groups.columns, "size"]), *columns)
    return hashed.join(groups, groups.columns, "left_semi")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document whose text occurs more than once in ``docs``.

    Columns: id, text_key, text_sha256, keep_id (the largest id of the
    group), group_size and kept.  A NULL text counts as empty.  A NULL id is
    smaller than any other.  Repeated rows count as members of their group
    and are returned as often as they occur.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), rows.filled(text_col).alias("text")).withColumns({
        "size": F.octet_length("text"), "prefix": F.xxhash64(F.substring("text", 1, PREFIX_CHARS))})
    lengths = _repeated(texts.select("size"))
    prefixes = _repeated(_sharing(texts, lengths, ["prefix"]).select("size", "prefix"))
    hashed = workspace.stored(
        _sharing(texts, prefixes, ["xxhash64(text) AS text_key", "sha2(text, 256) AS text_sha256"]), "hashes")
    groups = workspace.checkpoint(
        hashed.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1"))
    is_large = F.col("group_size") > hashed.count() / LARGE_SHARE
    large = F.broadcast(groups.filter(is_large))
    placed = hashed.join(large, "text_sha256").unionByName(
        hashed.join(large, "text_sha256", "left_anti").join(groups.filter(~is_large), "text_sha256"))
    return (placed
            .select("id", "text_key", "text_sha256", "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id."""
    return rows.keep_documents(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)


def duplicate_report(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document, unique ones included."""
    found = exact_duplicates(docs).select(
        F.col("id").alias("_id"), F.col("text_sha256").alias("_sha"), "keep_id", "group_size", "kept").distinct()
    every = (docs.select("doc_id", F.sha2(rows.filled("text"), 256).alias("text_sha256"))
             .groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("_rows")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha"))
    # Of rows that repeat both id and text only one is kept.
    return every.join(found, same, "left").withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(
        "doc_id", F.when(F.col("_sha").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("kept", F.lit(True)) & (F.col("_nth") == 1)).alias("kept"), "text_sha256")


# What duplicate_report returns, for tables without NULL texts.
DUPLICATE_REPORT_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
WINDOW same AS (PARTITION BY text)
"""
