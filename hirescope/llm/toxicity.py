"""Toxicity of texts, read through obfuscation by a noisy-channel decoder.

Abusive words hide as "1d10t", "i d i o t" or "idiooot".  Every disguised word
is a lattice: a character may stand for the letters it resembles, repeat its
predecessor or be a filler.  Viterbi decoding under a character trigram model
restores the likeliest word, and the restored words are scored.

The word weights are learned from labelled documents.  A word's evidence is
the number of different neighbourhoods it occurs in, not the number of
documents, so that many copies of one labelled text count once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import workspace
from hirescope.llm import rows

# Letters that a character stands for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "*": "aeiou",
}
RESEMBLED = "".join(LOOKALIKES.values())
# Log probabilities of the channel: replacing a letter, repeating one, inserting a filler.
REPLACED, REPEATED, FILLED = -1.5, -1.0, -1.0
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?[\\]^_`{|}~«»„“”…–—"
SPACED = re.compile(r"(?<!\S)\S(?:[ .*_-]\S){2,}(?!\S)")
# A lookalike or a doubled letter anywhere, or a filler between letters.
DISGUISED = re.compile(rf"[{re.escape(''.join(LOOKALIKES))}]|([^\W\d_])\1|[^\W\d_][\W_]+[^\W\d_]")
NUMBER = re.compile(r"[\W_]*\d[\d\W_]*")

# A word needs this many toxic neighbourhoods, however many documents are labelled.
MIN_SUPPORT = 5
# Least log ratio between its frequencies in toxic and in other documents.
MIN_WEIGHT = 3.0
# Labels travel to the texts as bitmaps of 4 KB if their ids fall into this many ranges or fewer.
MAX_BITMAPS = 10_000


class CharacterModel:
    """Decoding of disguised words by the character ``trigrams`` of words (^^word$) and their weights."""

    def __init__(self, trigrams: dict[str, float]):
        self.seen, self.context = Counter(trigrams), Counter()
        for trigram, weight in trigrams.items():
            self.context[trigram[:2]] += weight

        self.logs: dict[str, float] = {}

    def log_probability(self, before: str, letter: str) -> float:
        known = self.logs.get(before + letter)
        if known is None:
            known = self.logs[before + letter] = math.log((self.seen[before + letter] + 0.01) / (self.context[before] + 0.5))
        return known

    def restore(self, disguised: str, fillers: str = "".join(LOOKALIKES)) -> str:
        """The likeliest word behind ``disguised`` (lower-case); only those lookalikes in ``fillers`` may be fillers."""
        best = {"^^": (0.0, "")}
        for i, char in enumerate(disguised):
            letters = [(char, 0.0)] if char.isalpha() else [(x, REPLACED) for x in LOOKALIKES.get(char, "")]
            repeats = i > 0 and char == disguised[i - 1]
            silent = REPEATED if repeats else None if char.isalnum() or char in LOOKALIKES and char not in fillers else FILLED
            reached: dict[str, tuple[float, str]] = {}
            for last, (score, word) in best.items():
                options = [(last[1] + x, score + cost + self.log_probability(last, x), word + x) for x, cost in letters]
                if silent is not None:
                    options.append((last, score + silent, word))
                for state, total, path in options:
                    if state not in reached or total > reached[state][0]:
                        reached[state] = (total, path)
            best = reached or best
        return max((score + self.log_probability(last, "$"), word) for last, (score, word) in best.items())[1]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the score of a text without any of them, and the trigrams of the character model."""

    weights: dict[str, float]
    base: float
    trigrams: dict[str, float]


def plain_words(text: str) -> list[str]:
    """Lower-case words without punctuation at their ends."""
    return [w for w in (token.strip(EDGES) for token in text.lower().split()) if w]


def _evidence(batches):
    """(word, toxic, neighbourhood) of each distinct word of labelled texts."""
    for batch in batches:
        words, toxic, around = [], [], []
        for text, label in zip(batch["text"], batch["toxic"]):
            padded = ["", *plain_words(text), ""]
            near = {w: f"{a} {b}" for a, w, b in zip(padded, padded[1:], padded[2:]) if w.isalpha()}
            words += near
            around += near.values()
            toxic += [label] * len(near)
        yield pd.DataFrame({"word": pd.Series(words, dtype=object), "toxic": pd.Series(toxic, dtype=bool),
                            "around": pd.Series(around, dtype=object)})


def _joined_by_id(docs: DataFrame, known: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with the label (toxic) of each document that has one."""
    return docs.join(known, docs[id_col] == known["_labelled"])


def _joined_by_bitmaps(docs: DataFrame, known: DataFrame, id_col: str) -> DataFrame:
    """The same for whole numbers as ids, without a shuffle of the texts; equal labels of a document count once."""
    maps = known.groupBy(F.bitmap_bucket_number("_labelled").alias("_range"), "toxic").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_labelled")).alias("_bits"))
    place = F.bitmap_bit_position(docs[id_col])
    byte = F.conv(F.hex(F.substring(maps["_bits"], (place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return docs.join(F.broadcast(maps), (F.bitmap_bucket_number(docs[id_col]) == maps["_range"])
                     & (F.getbit(byte, (place % 8).cast("int")) == 1))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn word weights from all ``labels`` (id_col, toxic 0 or 1) of documents in ``docs``.

    Labels without a document, a NULL label or id are ignored.  Without labels
    every text gets the same low score.  Words are counted and weighed across
    the cluster; the driver gets those that tell toxic texts, and trigrams.
    """
    known = (labels.filter(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
             .select(F.col(id_col).alias("_labelled"), (F.col("toxic") > 0).alias("toxic")))
    whole = all(isinstance(table.schema[id_col].dataType, T.IntegralType) for table in (docs, labels))
    sizes = known.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"),
                      F.count_distinct(F.bitmap_bucket_number("_labelled") if whole else F.lit(0)).alias("ranges")).first()
    joined = _joined_by_bitmaps if whole and sizes["ranges"] <= MAX_BITMAPS else _joined_by_id
    texts = joined(docs, known, id_col).select(rows.filled(docs[text_col]).alias("text"), "toxic")
    found = workspace.stored(
        texts.mapInPandas(_evidence, "word string, toxic boolean, around string")
        .groupBy("word", "toxic", F.xxhash64("around").alias("around")).agg(F.lit(1).alias("one"))
        .groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
        .filter(F.col("toxic") >= MIN_SUPPORT), "toxic-words")
    p, q = ((F.col(c) + 0.5) / (sizes[c] + 1) for c in ("toxic", "other"))
    weights, base = {}, math.log((sizes["toxic"] + 0.5) / (sizes["other"] + 1))
    for word, p, q in found.select("word", p, q).filter(F.log(p / q) >= MIN_WEIGHT).orderBy("word").collect():
        weights[word] = math.log(p / q)
        base += math.log(max(1 - p, 0.5) / max(1 - q, 0.5))
    padded = F.concat(F.lit("^^"), "word", F.lit("$"))
    trigrams = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substr(padded, i, F.lit(3)))
    counted = found.select(F.explode(trigrams).alias("trigram"), "toxic").groupBy("trigram").agg(F.sum("toxic").cast("double"))
    return ToxicityModel(weights, base, dict(map(tuple, counted.collect())))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; NULL and empty texts get the base score."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, restore = model.weights, lru_cache(1 << 18)(CharacterModel(model.trigrams).restore)
        heard = word_reader(weights, restore)
        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-model.base - sum(weights[w] for w in abusive(t, weights, restore, heard))))
                             for t in texts], dtype=float)

    return scored(rows.filled(text))


def skeleton(word: str, unsure: str = "") -> str:
    """The letters of a word that are not in ``unsure``, repeated ones once."""
    return "".join(letter for letter, _ in groupby(c for c in word if c.isalpha() and c not in unsure))


def word_reader(weights: dict[str, float], restore: Callable[..., str]) -> Callable[[str], frozenset[str]]:
    """A function that finds the weighted words that a lower-case token is or hides; plain numbers hide none.

    Marks at either end may be punctuation or letters in disguise, so the
    token is read with all of them and with none to three next to the word.
    Restoring keeps a token's skeleton, so only tokens that share theirs with
    a weighted word are restored.
    """
    whole, sure = {skeleton(w) for w in weights}, {skeleton(w, RESEMBLED) for w in weights}

    @lru_cache(1 << 18)
    def heard(token: str) -> frozenset[str]:
        plain = token.strip(EDGES)
        found = {plain}
        if DISGUISED.search(token) and not NUMBER.fullmatch(token) and (
                skeleton(token) in whole if LOOKALIKES.keys().isdisjoint(token) else skeleton(token, RESEMBLED) in sure):
            first, last = len(token) - len(token.lstrip(EDGES)), len(token.rstrip(EDGES))
            starts = {0, *range(max(0, first - 3), first + 1)}
            for part in {token[a:b] for a in starts for b in (*range(last, min(last + 4, len(token))), len(token))}:
                found.add(restore(part))
                if not LOOKALIKES.keys().isdisjoint(part):
                    found.add(restore(part, ""))
        return frozenset(found & weights.keys())

    return heard


def abusive(text: str, weights: dict[str, float], restore: Callable[..., str],
            heard: Callable[[str], frozenset[str]]) -> set[str]:
    """The distinct weighted words of a text, disguised ones included; ``heard`` looks at one token."""
    lower = text.lower()
    found = set().union(*map(heard, set(lower.split())))
    for run in SPACED.findall(lower):
        restored = restore(run.replace(" ", "."))
        found.update(w for w in weights if w in restored)
    return found


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; a fifth of the labels is held out.

    A document is held out if the CRC-32 of its id as text is a multiple of 5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``toxicity_report`` predicts as toxic."""
    model = train(docs, labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    return docs.filter(toxicity(F.col("text"), model) < 0.5)
