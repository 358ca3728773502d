"""Homomorphic fingerprints of documents: sums of hashes of their paragraphs.

A paragraph (a line that is not empty) hashes to a wide vector, and a
document's fingerprint is the sum of its paragraphs' vectors, each part modulo
a power of two.  The order of paragraphs does not matter, and a paragraph is
inserted or deleted by adding or subtracting its vector.

The vector has two kinds of parts.  LANES seeded hashes of the whole paragraph
decide equality.  The rest tally, over the paragraph's overlapping runs of words, how often
each of 64 hash bits is set (two tallies to a long, then the number of runs).
The difference of two documents' tallies grows with the number of runs that
they do not share, so it measures how alike the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows
from hirescope.operators.ids import dense_ids

LANES, TALLIES = 8, 32
LOW = (1 << 32) - 1
# Up to four words of one paragraph, from every word on: an inserted or deleted
# word changes only the runs around it.
RUN = r"(?<!\S)(?=(\S+(?:[^\S\n]+\S+){0,3}))"


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and the fingerprint (array of long) of each row's text; ``keys`` must identify rows.

    NULL and empty texts have a fingerprint of zeros.
    """

    def lane(i: int) -> Column:
        return F.aggregate("_paragraphs", F.lit(0).cast("long"), lambda total, p: (
            total + F.xxhash64(p, F.lit(i)).bitwiseAND(F.lit(LOW))).bitwiseAND(F.lit(LOW)))

    text = rows.filled(text_col)
    runs = (texts.select(*keys, text.alias("_text"), F.filter(F.split(text, "\n"), lambda p: p != "").alias("_paragraphs"))
            .select(*keys, "_text", F.array(*map(lane, range(LANES))).alias("_lanes"))
            .select(*keys, "_lanes", F.explode_outer(F.regexp_extract_all("_text", F.lit(RUN), F.lit(1))).alias("_run"))
            .select(*keys, "_lanes", F.when(F.col("_run").isNotNull(), F.xxhash64("_run")).alias("_bits")))
    # Long sums of one row per run are compiled code and combine before the shuffle.
    tallies = [F.coalesce(F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND(F.lit(1 | 1 << 32))), F.lit(0))
               for i in range(TALLIES)]
    return runs.groupBy(*keys, "_lanes").agg(F.array(*tallies, F.count("_bits")).alias("_tallies")).select(
        *keys, F.concat("_lanes", "_tallies").alias("fingerprint"))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (or, with sign -1, deleting) the paragraphs behind ``b``."""
    total = F.zip_with(a, b, lambda x, y: x + y * sign)
    return F.transform(total, lambda x, i: F.when(i < LANES, x.bitwiseAND(F.lit(LOW))).otherwise(x))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing shared) to 1 (the same runs of words), estimated from two fingerprints."""

    def centred(print_: Column) -> Column:
        runs, tallies = F.element_at(print_, -1), F.slice(print_, LANES + 1, TALLIES)
        return F.concat(F.transform(tallies, lambda x: x.bitwiseAND(F.lit(LOW)) * 2.0 - runs),
                        F.transform(tallies, lambda x: F.shiftrightunsigned(x, 32) * 2.0 - runs))

    def squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)

    apart = squares(F.zip_with(centred(a), centred(b), lambda x, y: x - y))
    size = squares(centred(a)) + squares(centred(b))
    return F.when(size == 0, F.when(a == b, 1.0).otherwise(0.0)).otherwise(F.greatest(F.lit(0.0), 1 - apart / size))


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal digits, equal for equal fingerprints."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x, i: F.lpad(
        F.hex(x), F.when(i < LANES, 8).otherwise(16), F.lit("0"))), ""))


def edited_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of the document after an edit.

    The edit replaces the last quarter of a text by as many characters from
    the start of the next document (by doc_id; after the last comes the
    first).  Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document).  A NULL text counts as empty, a NULL id comes
    first, and rows that repeat both id and text count once.
    """
    texts = docs.select("doc_id", rows.filled("text").alias("text"))
    texts = rows.keep_documents(texts, texts.select(
        F.col("doc_id").alias("id"), rows.text_key("text").alias("text_key"), F.lit(True).alias("kept")), "doc_id", "text")
    keyed = texts.withColumn("key", rows.text_key("text"))
    order = workspace.checkpoint(dense_ids(
        keyed.select("doc_id", "key", F.length("text").cast("long").alias("n_chars")), ["doc_id", "key"], "at", small_rows=0))
    last = order.agg(F.max("at")).first()[0] or 1
    previous = order.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "n_chars",
                            F.col("at").alias("_at"), (F.col("at") % last + 1).alias("next"))
    following = order.select(F.col("at").alias("next"), F.col("doc_id").alias("_next_id"), F.col("key").alias("_next_key"))
    # Only the needed head of the next text travels; both joins read one exchange of the texts.
    heads = keyed.join(previous.join(following, "next"), F.col("doc_id").eqNullSafe(F.col("_next_id")) & (
        F.col("key") == F.col("_next_key"))).select(
        "_id", "_key", "_at", "next", "n_chars", F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 4).cast("int")).alias("head"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int"))
    edited = keyed.join(heads, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))).select(
        "_at", "next", "doc_id", "n_chars", "text", F.concat(kept, "head").alias("edited"))
    both = edited.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        "_at", "next", "doc_id", "n_chars", "edited_sha256",
        F.posexplode(F.array("text", "edited")).alias("version", "text"))
    printed = workspace.stored(
        fingerprints(both, ["_at", "next", "doc_id", "n_chars", "edited_sha256", "version"]), "fingerprints")
    own = printed.filter("version = 0").withColumnRenamed("fingerprint", "own")
    after = printed.filter("version = 1").select("_at", F.col("fingerprint").alias("after"))
    beside = own.select(F.col("_at").alias("next"), F.col("own").alias("beside"))
    return own.join(after, "_at").join(beside, "next").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("after")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("after")).alias("near_edited"),
        likeness(F.col("own"), F.col("beside")).alias("near_next"))
