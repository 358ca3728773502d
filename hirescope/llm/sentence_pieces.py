"""Encode texts as ids of a SentencePiece BPE model, and decode them again.

The model's merges never join a letter with a space that follows it, so a text
falls into words that are encoded on their own, each distinct word of a batch
once.  All distinct words lie in one flat numpy array of symbols.  A round
finds the minimum pair rank of every word with one segmented minimum, merges
its leftmost pair in all words at the same time, and compacts the array; words
without a pair left are done and drop out.

A round costs time for every symbol that is left, and a word has as many rounds
as merges.  Words beyond ``LONG_WORD`` characters, such as a million spaces or
encoded data, therefore keep their pairs in a heap; the merges are the same.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm import rows

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LONG_WORD = 256
# Distinct words that are merged at a time: bounds the memory of their symbols.
BLOCK = 1 << 15
BLOCK_CHARACTERS = 1 << 22
NO_PAIR = 1 << 30


def _gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class PieceModel:
    """The pieces of a SentencePiece model file's content, as tables for numpy.

    It must be a BPE model with byte fallback and without user-defined pieces.
    """

    def __init__(self, content: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        sp, size = self.processor, self.processor.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(size)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(sp.is_byte(int(i)) for i in self.bytes) or any(re.search(f"[^{SPACE}]{SPACE}", name) for name in ids):
            raise ValueError("the model needs byte fallback and pieces within words")
        # Each character's piece, or the complement of its code point if it has none.
        self.characters = ~np.arange(0x110000, dtype=np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        # A better score is a smaller rank; pieces of equal score share it, and the leftmost pair then goes first.
        self.rank = np.unique([-sp.get_score(i) for i in range(size)], return_inverse=True)[1].astype(np.int64)
        self.pairs = {(ids[name[:i]], ids[name[i:]]): merged for name, merged in ids.items()
                      for i in range(1, len(name)) if name[:i] in ids and name[i:] in ids}
        keys = np.array([a * size + b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        self.size, self.keys, self.merged = size, keys[order], np.array(list(self.pairs.values()), np.int64)[order]
        surfaces = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else name.replace(SPACE, " ").encode()
                    for i, name in enumerate(names)]
        for byte, i in enumerate(self.bytes):
            surfaces[i] = bytes([byte])
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surfaces])
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.silent = np.array([sp.is_control(i) for i in range(size)])
        self.spaced = np.array([name.startswith(SPACE) for name in names])

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or -1."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)

    def merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``symbols`` merged within each ``word``, whose numbers ascend, and the word of each symbol left."""
        last = np.append(word[1:] != word[:-1], True)
        merged = np.where(last, -1, self._merges(symbols, np.roll(symbols, -1)))
        done_words, done_symbols = [word[:0]], [symbols[:0]]
        while len(symbols):
            place = np.arange(len(symbols))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # Rank and place in one number: the minimum is the leftmost pair of the best rank.
            best = np.minimum.reduceat(np.where(merged < 0, NO_PAIR, self.rank[merged]) << 32 | place, starts)
            ready = best >> 32 == NO_PAIR
            at = (best & 0xFFFFFFFF)[~ready]
            counts = np.diff(np.append(starts, len(symbols)))
            finished = np.repeat(ready, counts)
            done_words.append(word[finished])
            done_symbols.append(symbols[finished])
            symbols[at] = merged[at]
            stays = ~finished
            stays[at + 1] = False
            moved = np.cumsum(stays) - 1
            symbols, word, merged, at = symbols[stays], word[stays], merged[stays], moved[at]
            # Only the pairs on both sides of a merged symbol are new.
            for first in (at, at[at > 0] - 1):
                second = np.minimum(first + 1, len(symbols) - 1)
                joined = (first != second) & (word[first] == word[second])
                merged[first] = np.where(joined, self._merges(symbols[first], symbols[second]), -1)
        return np.concatenate(done_symbols), np.concatenate(done_words)

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, with its pairs in a heap."""
        end = len(symbols)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            merged = self.pairs.get((symbols[left], symbols[right]))
            if merged is not None:
                heapq.heappush(heap, (int(self.rank[merged]), left, symbols[left], symbols[right], merged))

        for i in range(end - 1):
            offer(i, i + 1)
        gone = end + 1
        while heap:
            _, left, a, b, merged = heapq.heappop(heap)
            right = following[left]
            if right >= end or symbols[left] != a or symbols[right] != b:
                continue
            symbols[left], symbols[right] = merged, gone
            following[left] = following[right]
            following[right] = gone
            if following[left] < end:
                previous[following[left]] = left
                offer(left, following[left])
            if previous[left] >= 0:
                offer(previous[left], left)
        kept, i = [], 0
        while i < end:
            kept.append(symbols[i])
            i = following[i]
        return kept

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each of ``words``, one after the other, and how many each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        characters = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        long = lengths > LONG_WORD
        parts = [self.merge_rounds(characters[~long[word]], word[~long[word]])]
        ends = np.cumsum(lengths)
        for i in np.flatnonzero(long):
            merged = np.array(self.merge_long(characters[ends[i] - lengths[i]:ends[i]].tolist()))
            parts.append((merged, np.full(len(merged), i)))
        flat, word = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(word, kind="stable")
        flat, word = flat[order], word[order]
        counts = np.bincount(word, minlength=len(words))
        unknown = np.flatnonzero(flat < 0)
        if len(unknown):
            # Characters without a piece are spelled in bytes.
            spelled = [self.bytes[list(chr(~c).encode())] for c in flat[unknown]]
            sizes = np.array([len(s) for s in spelled])
            counts = counts + np.bincount(word[unknown], sizes - 1, len(counts)).astype(np.int64)
            repeats = np.ones(len(flat), np.int64)
            repeats[unknown] = sizes
            flat = np.repeat(flat, repeats)
            flat[flat < 0] = np.concatenate(spelled)
        return flat.astype(np.int32), counts

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        index: dict[str, int] = defaultdict()
        index.default_factory = index.__len__
        numbers = [np.array([index[w] for w in WORDS.findall(self.processor.normalize(text))], np.int32) for text in texts]
        if not index:
            return [np.zeros(0, np.int32) for _ in texts]
        flat, counts = map(np.concatenate, zip(*map(self.encode_words, batched(index, BLOCK))))
        starts = np.cumsum(counts) - counts
        return [_gathered(flat, starts[n], counts[n]) for n in numbers]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become one replacement character each."""
        # Control pieces say nothing, but bytes on both sides of one do not form a character.
        silent = self.silent[ids]
        text = "".join(map(self._surface, np.split(ids, np.flatnonzero(silent))))
        # Encoding puts a space before every text.
        return text[1:] if self.spaced[ids[~silent][:1]].any() else text

    def _surface(self, ids: np.ndarray) -> str:
        data = _gathered(self.surface, self.surface_starts[ids], self.surface_lengths[ids]).tobytes()
        # A surrogate stands for each single byte that could not be decoded.
        text = data.decode(errors="surrogateescape")
        return text if text.isascii() else re.sub("[\udc80-\udcff]", "�", text)


def encode(text: Column, model: bytes) -> Column:
    """The ids of a text column under a model file's content; NULL counts as empty and has no ids."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceModel(model)
        for texts in batches:
            yield pd.Series(pieces.encode(texts.tolist()), dtype=object)

    return encoded(rows.filled(text))


def decode(ids: Column, model: bytes) -> Column:
    """The text of an id column (an array without NULLs; NULL stays NULL)."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceModel(model)
        for arrays in batches:
            yield pd.Series([None if ids is None else pieces.decode(np.asarray(ids, np.int64)) for ids in arrays], dtype=object)

    return decoded(ids)


def round_trip(docs: DataFrame, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """id_col, ids and decoded: every text encoded and decoded again by the same worker process.

    Texts are taken in blocks of about ``BLOCK_CHARACTERS``, so that memory
    does not grow with their length or with the rows of an Arrow batch.
    """

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = PieceModel(model)
        for batch in batches:
            block = batch["_text"].str.len().cumsum() // BLOCK_CHARACTERS
            for _, part in batch.groupby(block):
                ids = pieces.encode(part["_text"])
                yield pd.DataFrame({id_col: part[id_col].array, "ids": ids, "decoded": [pieces.decode(i) for i in ids]})

    texts = docs.select(F.col(id_col), rows.filled(text_col).alias("_text"))
    return texts.mapInPandas(both, T.StructType([
        docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]))


def piece_report(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` the number of ids, and digests of the ids and of the text that they decode to.

    A NULL text counts as empty.  Repeated rows are encoded each; an empty
    table gives no rows.
    """
    return round_trip(docs, model, id_col, text_col).select(
        id_col, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
