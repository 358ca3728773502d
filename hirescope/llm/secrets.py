"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

Three patterns find assigned secrets, access keys and long hexadecimal
strings.  A conditional random field finds more by looking at a word's shape,
its neighbours and the kind of file around it.  It tags every word of a text as
begin, inside or outside of a secret and is decoded exactly with Viterbi.

The field is trained with a structured perceptron on words that the patterns
mark, in a bounded sample of documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm import rows

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The same matches as [0-9a-f]+ with 24 characters or more.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "tagged"]

WORD = re.compile(r"\S+")
BEGIN, INSIDE, OUTSIDE = range(3)
MAX_TRAINING_DOCUMENTS, MAX_TRAINING_CHARACTERS, TRAINING_PASSES = 2000, 50_000, 3
# A task forgets the scores of words before the next text when they have this many characters in all.
MAX_REMEMBERED_CHARACTERS = 2_000_000

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns' matches, in code points."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


class _Classes(dict):
    """For ``str.translate``: digits become 0, capitals A, other letters a; all else stays."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = found = "0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        return found


CLASSES = _Classes()


def file_kind(text: str) -> str:
    return "code" if text.count("=") + text.count("{") > len(text) / 200 else "prose"


def own_features(classes: str) -> list[str]:
    """What the ``classes`` of a word's characters tell about it; in its shape, runs are shortened: "ab12" and "xyz7" are both "a0"."""
    core = classes.strip("\"'.,;:!?()[]{}<>#$%&*")
    changes = sum((a == "0") != (b == "0") for a, b in zip(core, core[1:]))
    return ["bias", f"shape={re.sub(r'(.)\1+', r'\1', core)[:4]}", f"length={min(len(core) // 8, 6)}",
            f"changes={min(changes // 3, 5)}", f"marks={sum(not c.isalnum() for c in core) > 1}", f"digits={core.strip('0') == ''}"]


# What a word tells about the next word, about the one after that, and about the word before it.
NEIGHBOURS = ["before=", "second=", "after="]


def known_name(word: str) -> str:
    return word[:20].lower()


class WordScores(dict):
    """For each word the row of ``table`` with what it adds to begin's and inside's scores, relative to outside.

    A row has the word's own scores, then those for each of its NEIGHBOURS.
    """

    def __init__(self, weights: dict[str, list[float]]):
        super().__init__()
        self.weights = weights
        self.forget()

    def forget(self) -> None:
        """Start again, with the weights as they are now."""
        self.clear()
        self.table, self.characters, self.own = np.zeros((1024, 4, 2)), 0, {}
        self.names = {name.partition("=")[2] for name in self.weights if name.startswith(tuple(NEIGHBOURS))}

    def of(self, names: list[str]) -> tuple[float, float]:
        found = [self.weights[name] for name in names if name in self.weights]
        return sum(w[BEGIN] - w[OUTSIDE] for w in found), sum(w[INSIDE] - w[OUTSIDE] for w in found)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        classes = word.translate(CLASSES)
        if classes not in self.own:
            self.own[classes] = self.of(own_features(classes))
        self.table[row, 0] = self.own[classes]
        if (name := known_name(word)) in self.names:
            self.table[row, 1:] = [self.of([place + name]) for place in NEIGHBOURS]
        self.characters += len(word)
        return row


def viterbi(scores: np.ndarray, moves: list[list[float]]) -> bytearray:
    """The best tags of a text's words, by their scores for begin and inside; outside words surround the text."""
    (bb, bi, bo), (ib, ii, io), (ob, _, oo) = moves
    begin = inside = float("-inf")
    outside, back = 0.0, bytearray()
    for to_begin, to_inside in zip(*scores.T.tolist()):
        # Where each tag's best path comes from, as three digits to base 3.
        x, y, z = begin + bb, inside + ib, outside + ob
        best, came = (z, 18) if z >= x and z >= y else (x, 0) if x >= y else (y, 9)
        x, y = begin + bi, inside + ii
        if y > x:
            x, came = y, came + 3
        y, z, outside = begin + bo, inside + io, outside + oo
        if y > outside or z > outside:
            outside, came = (y, came) if y >= z else (z, came + 1)
        else:
            came += 2
        begin, inside = best + to_begin, x + to_inside
        back.append(came)
    ends = [begin + bo, inside + io, outside + oo]
    tag, tags = ends.index(max(ends)), bytearray(len(back))
    for i in range(len(back) - 1, -1, -1):
        tags[i] = tag
        tag = back[i] // (9, 3, 1)[tag] % 3
    return tags


def tag_words(words: list[str], file: str, known: WordScores, moves: list[list[float]]) -> bytearray:
    """The best tags of all ``words`` of a text, each seen with its neighbours and the kind of ``file`` around it."""
    # Two empty words stand before the text and one after it.
    if known.characters > MAX_REMEMBERED_CHARACTERS:
        known.forget()
    at = np.array([known[w] for w in ("", "", *words, "")])
    own, before, second, after = known.table.transpose(1, 0, 2)
    return viterbi(own[at[2:-1]] + before[at[1:-2]] + second[at[:-3]] + after[at[3:]] + known.of([f"file={file}"]), moves)


def train(texts: list[str]) -> tuple[dict[str, list[float]], list[list[float]]]:
    """Averaged feature and transition weights, learned from the words that patterns mark."""
    weights, sums = defaultdict(lambda: [0.0] * 3), defaultdict(lambda: [0.0] * 3)
    moves, move_sums = [[0.0] * 3 for _ in range(3)], [[0.0] * 3 for _ in range(3)]
    step, steps, known = 0, TRAINING_PASSES * len(texts) + 1, WordScores(weights)
    for text in texts * TRAINING_PASSES:
        step += 1
        words, file, tags = text.split(), file_kind(text), marked_words(text)
        guess = tag_words(words, file, known, moves)
        if guess == tags:
            continue
        left, padded = 1 - step / steps, ["", "", *words, ""]
        for i, (right, wrong) in enumerate(zip(tags, guess)):
            if right != wrong:
                near = [padded[i + 1], padded[i], padded[i + 3]]
                names = [f"file={file}", *own_features(padded[i + 2].translate(CLASSES)),
                         *[place + known_name(word) for place, word in zip(NEIGHBOURS, near)]]
                for tag, sign in ((right, 1.0), (wrong, -1.0)):
                    for name in names:
                        weights[name][tag] += sign
                        sums[name][tag] += sign * left
        for path, sign in ((tags, 1.0), (guess, -1.0)):
            for a, b in zip([OUTSIDE, *path], [*path, OUTSIDE]):
                moves[a][b] += sign
                move_sums[a][b] += sign * left
        known.forget()
    return dict(sums), move_sums


def marked_words(text: str) -> bytearray:
    """The tags of a text's words by the patterns' matches."""
    tags, last, at = bytearray(), None, 0
    marked = sorted((a, b) for a, b, _ in pattern_spans(text))
    for m in WORD.finditer(text):
        while at < len(marked) and marked[at][1] <= m.start():
            at += 1
        span = marked[at] if at < len(marked) and marked[at][0] < m.end() else None
        tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
        last = span
    return tags


def tagged_spans(text: str, weights: dict[str, list[float]], moves: list[list[float]],
                 known: WordScores | None = None) -> list[Span]:
    """(start, end, "tagged") of the secrets that the field finds; ``known`` keeps word scores from text to text."""
    tags = tag_words(text.split(), file_kind(text), WordScores(weights) if known is None else known, moves)
    found: list[Span] = []
    if tags.count(OUTSIDE) < len(tags):
        for m, tag in zip(WORD.finditer(text), tags):
            if tag == BEGIN:
                found.append((*m.span(), "tagged"))
            elif tag == INSIDE:
                found[-1] = (found[-1][0], m.end(), "tagged")
    return found


def outside(spans: list[Span], covered: list[Span]) -> list[Span]:
    """Those of ``spans`` (in order, apart from each other) that touch no ``covered`` one."""
    merged: list[list[int]] = []
    for start, end, _ in sorted(covered):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    starts = [start for start, _ in merged]
    return [s for s in spans if not (i := bisect_left(starts, s[1])) or merged[i - 1][1] <= s[0]]


def find_secrets(text: Column, weights: dict[str, list[float]], moves: list[list[float]]) -> Column:
    """An array of (start, end, kind) by start, then kind; tagged spans only where no pattern matched."""

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordScores(weights)
        for texts in batches:
            out = []
            for text in texts:
                spans = pattern_spans(text)
                spans += outside(tagged_spans(text, weights, moves, known), spans)
                out.append([{"start": a, "end": b, "kind": kind} for a, b, kind in
                            sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))])
            yield pd.Series(out, dtype=object)

    return found(rows.filled(text))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every document: counts per pattern, all spans, and a digest of the patterns' spans.

    Spans are written kind:start:end and joined with commas.  The field is
    trained on at most MAX_TRAINING_DOCUMENTS documents with fewer than
    MAX_TRAINING_CHARACTERS characters, chosen by a hash.  A NULL text counts as empty; repeated rows are scanned each.
    """
    texts = docs.select(rows.filled(text_col).alias("text"), F.col(id_col).alias("id"))
    sample = rows.sampled(texts, F.xxhash64("id", "text"), MAX_TRAINING_DOCUMENTS,
                          F.length("text") < MAX_TRAINING_CHARACTERS)
    weights, moves = train([row["text"] for row in sample.collect()])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "tagged")
    return docs.select(F.col(id_col), find_secrets(F.col(text_col), weights, moves).alias("found")).select(
        id_col, *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
