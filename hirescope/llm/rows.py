"""Keep or drop whole documents by decisions made on narrow tables.

Deduplication decides on (id, text key) pairs, so that whole texts move only
once, when the decisions are applied.  The key is a 64-bit hash of the text:
it tells apart rows that carry the same id, or none, with different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace


def filled(text: str | Column) -> Column:
    """The text, or the empty string for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def text_key(text: str | Column) -> Column:
    return F.xxhash64(filled(text))


def sampled(table: DataFrame, key: Column, size: int, usable: Column | None = None) -> DataFrame:
    """At most ``size`` usable rows of ``table``, chosen by ``key``, a hash.

    A filter on the hash first leaves about 8 * ``size`` rows of the whole
    table, so what meets in the final sort does not grow with the table.
    """
    share = min(1.0, 8 * size / max(1, table.count()))
    drawn = table.filter(F.pmod(key, F.lit(1 << 31)) < int(share * (1 << 31)))
    return (drawn if usable is None else drawn.filter(usable)).orderBy(key).limit(size)


def keep_documents(docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows that ``decisions`` (id, text_key, kept) drops.

    Rows without a decision stay.  Of rows that repeat both the id and the
    text of a kept document, one stays.  All columns of ``docs`` are kept.
    """
    counted = workspace.checkpoint(
        decisions.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .filter(~F.col("_kept") | (F.col("_rows") > 1)))
    if counted.isEmpty():
        return docs
    # Bound to their tables, so that columns of ``docs`` may have any name.
    same = docs[id_col].eqNullSafe(counted["_id"]) & (text_key(docs[text_col]) == counted["_key"])
    rest = docs.join(counted, same, "left_anti")
    repeated = counted.filter("_kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
