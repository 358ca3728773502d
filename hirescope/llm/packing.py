"""Pack documents into fixed-length sequences with a grouping genetic algorithm.

Documents are tokenized, ended with a separator and, if longer than a
sequence, cut into pieces.  Short pieces are dealt to islands of bounded size.
An island sees its pieces as counts per length, since pieces of one length are
interchangeable, and a packing as a list of sequences, each a list of lengths.

Crossover injects whole well-filled sequences of one parent into the other,
removes the sequences that then use a piece twice, and places the displaced
pieces by best fit.  Every batch of pieces evolves on several islands in
separate tasks; between epochs each island's best packing migrates to the
next island.  Lengths are matched back to pieces with an equi-join.

Every batch leaves a sequence or so that is not full.  The pieces of all such
sequences are packed once more, together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
BATCH_PIECES = 4096
ISLANDS, EPOCHS, CROSSOVERS = 2, 2, 12
# White space of this length is left to the slower library.
LONG_SPACE = 10_000
# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """The function that encodes a text as a tokenizers file with byte-level BPE does.

    Ids come from tiktoken, which is several times faster.  It knows no special
    tokens and fails on very long white space: such texts go to tokenizers.
    """
    content = json.loads(tokenizer)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # The characters that stand for bytes: printable ones for themselves, the others in order from 256.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={}, mergeable_ranks=ranks)
    whole = tokenizers.Tokenizer.from_str(tokenizer)
    blank = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or len(text) >= LONG_SPACE and blank.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_ids(text: Column, tokenizer: str) -> Column:
    """A text's token ids and the end token, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a tokenizers file with byte-level BPE.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer)
        for texts in batches:
            yield pd.Series([np.array([*encode(t), END_TOKEN], "<u4").tobytes() for t in texts], dtype=object)

    return encoded(rows.filled(text))


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, piece (from 0), start, length and ids of each document's pieces.

    All pieces but a document's first have the full sequence length.  A NULL
    or empty text is one piece that holds the end token.
    """
    tokens = docs.select(F.col(id_col), token_ids(F.col(text_col), tokenizer).alias("all")).withColumn(
        "count", (F.octet_length("all") / 4).cast("long"))
    last = F.ceil(F.col("count") / SEQUENCE_TOKENS) - 1
    first = F.col("count") - last * SEQUENCE_TOKENS
    cut = tokens.withColumn("first", first).withColumn("piece", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * SEQUENCE_TOKENS)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(SEQUENCE_TOKENS)
    return (cut.withColumns({"start": start.cast("long"), "length": length.cast("long")})
            .select(id_col, "piece", "start", "length",
                    F.substring("all", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids")))


class Room:
    """Sequences being filled, found by the smallest sufficient rest."""

    def __init__(self, packing: list[list[int]], size: int):
        self.packing, self.size = packing, size
        self.open: dict[int, list[int]] = {}
        self.rests = 0
        for i, lengths in enumerate(packing):
            self._offer(size - sum(lengths), i)

    def _offer(self, rest: int, i: int) -> None:
        if rest:
            self.open.setdefault(rest, []).append(i)
            self.rests |= 1 << rest

    def place(self, length: int) -> None:
        """Add a piece where it fits best, or to a new sequence."""
        fitting = self.rests >> length
        if not fitting:
            self.packing.append([length])
            return self._offer(self.size - length, len(self.packing) - 1)
        rest = length + (fitting & -fitting).bit_length() - 1
        i = self.open[rest].pop()
        if not self.open[rest]:
            self.rests ^= 1 << rest
        self.packing[i].append(length)
        self._offer(rest - length, i)


def best_fit(packing: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """``packing`` with ``lengths`` added in order, each where the least room is left."""
    room = Room(packing, size)
    for length in lengths:
        room.place(length)
    return packing


def crossover(mother: list[list[int]], father: list[list[int]], counts: list[int], size: int,
              random: Random) -> list[list[int]]:
    """A child with well-filled sequences of ``father`` and what ``mother`` has without using a piece twice."""
    left, child = list(counts), []
    filled = sorted(father, key=lambda lengths: size - sum(lengths))
    injected = [x for x in filled[:len(filled) // 2] if random.random() < 0.5]
    for sequence in [*injected, *sorted(mother, key=lambda lengths: size - sum(lengths))]:
        if sum(sequence) < size - size // 64 and random.random() < 0.5:
            continue
        for i, length in enumerate(sequence):
            if not left[length]:
                for used in sequence[:i]:
                    left[used] += 1
                break
            left[length] -= 1
        else:
            child.append(list(sequence))
    displaced = [length for length in range(len(left) - 1, 0, -1) for _ in range(left[length])]
    return best_fit(child, displaced, size)


def fitness(packing: list[list[int]], size: int) -> tuple[int, int]:
    """Fewer sequences are better, then fuller ones (smaller tuples win)."""
    return len(packing), -sum(sum(lengths) ** 2 for lengths in packing)


def evolve(counts: list[int], migrants: list[list[list[int]]], size: int, random: Random) -> list[list[int]]:
    """The best packing found for ``counts`` pieces per length, starting from ``migrants``."""
    lengths = [length for length in range(len(counts) - 1, 0, -1) for _ in range(counts[length])]
    least = -(-sum(lengths) // size)
    population = [*migrants, best_fit([], lengths, size)]
    if len(population[0]) > least:
        population.append(best_fit([], sorted(lengths, key=lambda x: -x * random.uniform(0.8, 1)), size))
    for _ in range(CROSSOVERS):
        population.sort(key=lambda packing: fitness(packing, size))
        if len(population[0]) <= least:
            break
        mother, father = random.sample(population, 2)
        population = [*population[:5], crossover(mother, father, counts, size, random)]
    return min(population, key=lambda packing: fitness(packing, size))


def _flat(packing: list[list[int]]) -> bytes:
    return np.array([x for lengths in packing for x in (*lengths, 0)], "<u4").tobytes()


def _nested(flat: bytes) -> list[list[int]]:
    packing, lengths = [], []
    for x in np.frombuffer(flat, "<u4").tolist():
        if x:
            lengths.append(x)
        else:
            packing.append(lengths)
            lengths = []
    return packing


def _islands(size: int, epoch: int):
    def evolved(batches):
        for islands in batches:
            best = [evolve(counts.tolist(), [_nested(m) for m in migrants], size, Random(f"{batch} {island} {epoch}"))
                    for batch, island, counts, migrants in
                    zip(islands["batch"], islands["island"], islands["counts"], islands["migrants"])]
            yield islands[["batch", "island", "counts"]].assign(
                best=[_flat(b) for b in best], sequences=[len(b) for b in best])

    return evolved


def _slots(batches):
    """Each sequence's slots: which piece of a length (from 1) lies where."""
    for islands in batches:
        out = []
        for batch, flat in zip(islands["batch"], islands["best"]):
            seen: dict[int, int] = {}
            for sequence, lengths in enumerate(_nested(flat)):
                offset = 0
                for length in lengths:
                    seen[length] = seen.get(length, 0) + 1
                    out.append((batch, length, seen[length], sequence, offset))
                    offset += length
        yield pd.DataFrame(out, columns=["_batch", "_length", "_nth", "sequence", "offset"])


def pack_short(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (_row, length below ``size``) with the sequence (from 0) and offset of each."""
    batches = max(1, -(-pieces.count() // BATCH_PIECES))
    dealt = pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(batches)).alias("_batch"))
    counts = dealt.groupBy("_batch", "length").agg(F.count(F.lit(1)).alias("n")).groupBy("_batch").agg(
        F.map_from_entries(F.collect_list(F.struct("length", "n"))).alias("n"))
    per_length = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(
        F.try_element_at("n", i.cast("long")), F.lit(0)).cast("int"))
    islands = counts.select(F.col("_batch").alias("batch"), per_length.alias("counts"),
                            F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
                            F.array().cast("array<binary>").alias("migrants"))
    tasks = min(batches * ISLANDS, 16 * pieces.sparkSession.sparkContext.defaultParallelism)
    for epoch in range(EPOCHS):
        best = workspace.checkpoint(islands.repartition(tasks, "batch", "island").mapInPandas(
            _islands(size, epoch), "batch long, island int, counts array<int>, best binary, sequences int"))
        # Each island goes on with its own best packing and that of the island before it.
        arrived = best.select("batch", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("elite"))
        islands = best.join(arrived, ["batch", "island"]).select(
            "batch", "island", "counts", F.array("best", "elite").alias("migrants"))
    winners = best.groupBy("batch").agg(F.min_by("best", F.struct("sequences", "island")).alias("best"))
    slots = winners.mapInPandas(_slots, "_batch long, _length long, _nth int, sequence long, offset long")
    nth = F.row_number().over(Window.partitionBy("_batch", "length").orderBy("_row"))
    packed = dealt.withColumn("_nth", nth).join(slots.withColumnRenamed("_length", "length"), ["_batch", "length", "_nth"])
    return packed.select("_row", "length", (F.col("_batch") * BATCH_PIECES * 4 + F.col("sequence")).alias("sequence"), "offset")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a length from 1 to ``size``) and their sequence_id and offset.

    Sequences hold at most ``size`` tokens without gaps.  Full pieces have
    ids from 0, packed sequences have negative ids.  Ties between pieces of
    one length do not matter; repeated rows are separate pieces.  The result
    has one row per row of ``pieces``.
    """
    # Numbered before they are stored: every scan then reads the same numbers, however it groups the files.
    numbered = workspace.stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = F.col("length") < size
    packed = workspace.stored(pack_short(numbered.filter(short), size), "packed")
    room = packed.groupBy("sequence").agg(F.sum("length").alias("filled")).filter(F.col("filled") < size).select("sequence")
    again = workspace.checkpoint(packed.join(room, "sequence", "left_semi").select("_row", "length"))
    # Even numbers for sequences that stay, odd ones for those packed again.
    places = (packed.join(room, "sequence", "left_anti").withColumn("sequence", F.col("sequence") * 2)
              .unionByName(pack_short(again, size).withColumn("sequence", F.col("sequence") * 2 + 1))
              .select("_row", (-1 - F.col("sequence")).alias("sequence_id"), "offset"))
    columns = [numbered[f"`{c}`"] for c in pieces.columns]
    return numbered.filter(short).join(places, "_row").select(*columns, "sequence_id", "offset").unionByName(
        numbered.filter(~short).select(*columns, F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its token ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)
