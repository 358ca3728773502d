"""SimHash near-duplicates found by meet-in-the-middle ball hashing.

Two fingerprints at most two bits apart have a common variant at most one bit
away from each.  So every distinct fingerprint is emitted with its 64
one-bit variants, and fingerprints meet on equal variants.  Who met there is
kept as a bit mask of the flipped positions: it combines before the shuffle,
has a fixed size and names at most 65 members, so no list of members grows
with the data.  Each meeting links its members to one of them; links are
deduplicated and their distance is verified before components are formed.
Copies share a fingerprint and count once throughout.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows
from hirescope.operators.graph import connected_components

SEED = 42
# Shingles hashed at a time: bounds the memory that a very long text takes.
BLOCK = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each occurrence counted.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text
    with fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    votes, total = np.zeros(64, np.int64), len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    for block in batched(shingles, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in block], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def ball_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (fp, distinct) within the distance."""
    if not 0 <= max_distance <= 2:
        raise ValueError("one-bit variants meet for distances from 0 to 2")
    flips = F.array(*[F.lit(x).cast("long") for x in (0, *(1 << i for i in range(63)), -(1 << 63))])
    if max_distance == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    met = (prints.select("fp", F.explode(flips).alias("flip"))
           .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
           .agg(F.bit_or("flip").alias("flipped"), F.max(F.col("flip") == 0).alias("itself"))
           .filter(F.bit_count("flipped") + F.col("itself").cast("int") > 1))
    # The variant itself, where it is a fingerprint, is within one bit of all others.
    members = F.filter(flips, lambda x: (x != 0) & (x.bitwiseAND(F.col("flipped")) != 0))
    hub = F.when(F.col("itself"), F.col("variant")).otherwise(F.col("variant").bitwiseXOR(members[0]))
    return (met.select("variant", hub.alias("b"), F.explode(members).alias("flip"))
            .select(F.col("variant").bitwiseXOR(F.col("flip")).alias("a"), "b").distinct()
            .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text_key, fingerprint (long), component_id and kept for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_distance``
    bits or fewer; component_id is the smallest id reachable over links, and
    that document is kept.  A NULL text counts as empty; empty texts share
    fingerprint 0.  A NULL id is larger than any other here, so it names a
    component only if no member has an id.  Repeated rows are returned as
    often as they occur.  An empty table gives no rows.
    """
    printed = workspace.stored(docs.select(
        F.col(id_col).alias("id"), rows.text_key(text_col).alias("text_key"),
        fingerprint(rows.filled(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    prints = printed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(first).alias("first"))
    components = connected_components(ball_links(prints.select("fp"), max_distance), "a", "b")
    placed = prints.join(components, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    kept = placed.groupBy("component").agg(F.min("first").alias("keep"))
    of_print = placed.join(kept, "component").select("fp", "keep")
    return printed.join(of_print, F.col("fingerprint") == F.col("fp")).select(
        "id", "text_key", "fingerprint", F.col("keep.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("text_key") == F.col("keep.text_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near-duplicates."""
    found = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    return rows.keep_documents(docs, found, id_col, text_col)


def near_duplicate_report(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    return near_duplicates(docs, shingle_words, max_distance).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
