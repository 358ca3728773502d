"""Group spelling variants with a dictionary of trie-node pairs.

Every word is a path through two tries: one of beginnings, one of endings read
backwards.  Their nodes are numbered, so that what a word is without one of its
characters is a pair of integers (the node before it, the node after it), and
the word itself is the pair of nodes at each of its gaps.  Two words meet on
equal pairs exactly if they differ by one replaced character (both skip one) or
by one inserted or deleted character (one skips it, the other has a gap there).
No pair of words has to be verified.

All words that meet on one pair by replacement differ in one character at one
place, so a meeting is never larger than the alphabet, however many words or
copies there are.  Two words never meet twice: of equal neighbouring characters
only the first is skipped for an insertion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Nodes up to this depth are numbered by their characters, of 8 bits each; deeper ones are counted.
SPELLED = 5
GAP, FIRST, REPEATED = range(3)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter[str] = Counter()
        for text in batch["text"]:
            # Bytes lower-case A-Z only.
            found.update(LETTERS.findall(text.encode().lower().decode()))
        yield pd.DataFrame({"word": pd.Series(found.keys(), dtype=object), "n": pd.Series(found.values(), dtype="int64")})


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """word, n: runs of Latin letters in all texts with at least ``shortest`` characters and ``least`` uses.

    Only A-Z are lower-cased.  A NULL text has no words.
    """
    texts = docs.select(F.col(text_col).alias("text")).filter("text IS NOT NULL")
    return (texts.mapInPandas(_counted, "word string, n long").filter(F.length("word") >= shortest)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _nodes(read: Callable[[str], str]) -> Callable:
    """Adds each word's path to rows that come sorted by ``read(word)`` and split by its first characters."""

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = (TaskContext.get().partitionId() + 1) << 40
        word, path = "", [0]
        for batch in batches:
            paths = []
            for following in map(read, batch["word"]):
                # Both words pass through the same nodes as far as they agree.
                path = path[:len(commonprefix((word, following))) + 1]
                for depth in range(len(path), len(following) + 1):
                    if depth <= SPELLED:
                        path.append(-sum(ord(c) << 8 * i for i, c in enumerate(following[:depth])))
                    else:
                        count += 1
                        path.append(count)
                word = following
                paths.append(path)
            yield batch.assign(path=paths)

    return numbered


def trie_paths(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with the nodes ``before`` and ``after`` each of a word's gaps, from left to right.

    Words with the same first characters are numbered by one task; their
    number grows with the vocabulary, not with the texts.
    """
    forward = (words.repartition(F.substring("word", 1, SPELLED)).sortWithinPartitions("word")
               .mapInPandas(_nodes(str), "word string, n long, path array<long>").withColumnRenamed("path", "before"))
    backward = (forward.repartition(F.substring(F.reverse("word"), 1, SPELLED)).sortWithinPartitions(F.reverse("word"))
                .mapInPandas(_nodes(lambda word: word[::-1]), "word string, n long, before array<long>, path array<long>"))
    return backward.select("word", "n", "before", F.reverse("path").alias("after"))


def meetings(paths: DataFrame) -> DataFrame:
    """word, n_near and best (less, word): the near words of each word at each place where it meets some.

    ``best`` is the most frequent one, with its number of uses as ``-less``.
    """

    def place(i: Column, skip: int, kind: Column | int) -> Column:
        return F.struct(F.get("before", i).alias("left"), F.get("after", i + skip).alias("right"),
                        (F.lit(kind) if isinstance(kind, int) else kind).alias("kind"))

    def repeated(i: Column) -> Column:
        return (i > 0) & (F.substr("word", i + 1, F.lit(1)) == F.substr("word", i, F.lit(1)))

    def near(one: Column, other: Column) -> Column:
        return (one["word"] != other["word"]) & (
            (F.least(one["kind"], other["kind"]) > GAP) | (F.greatest(one["kind"], other["kind"]) == FIRST))

    size = F.length("word")
    gaps = F.transform(F.sequence(F.lit(0), size), lambda i: place(i, 0, GAP))
    skips = F.transform(F.sequence(F.lit(0), size - 1), lambda i: place(i, 1, F.when(repeated(i), REPEATED).otherwise(FIRST)))
    met = (paths.select("word", (-F.col("n")).alias("less"), F.inline(F.concat(gaps, skips))).groupBy("left", "right")
           .agg(F.array_sort(F.collect_list(F.struct("less", "word", "kind"))).alias("members")).filter(F.size("members") > 1))
    return (met.select(F.explode("members").alias("one"), "members")
            .select("one.word", F.filter("members", lambda other: near(F.col("one"), other)).alias("near"))
            .filter(F.size("near") > 0)
            .select("word", F.size("near").alias("n_near"), F.col("near")[0].alias("best"))
            .select("word", "n_near", F.struct("best.less", "best.word").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where a chain of ``forms`` (word, form) ends; chains have no circles.

    Every repetition doubles how far a word looks ahead.
    """
    found = workspace.checkpoint(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not found.filter("moved").isEmpty():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = workspace.checkpoint(found.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return found.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3, ratio: float = 2.0) -> DataFrame:
    """The words of all texts, each with the usual form that it is a variant of.

    Columns: word, form, root, n, n_near and form_n.  Near words differ by one
    character.  A word's form is its most frequent near word (ties: the first
    in code-point order) if that is used at least ``ratio`` times as often,
    else NULL; ``ratio`` must exceed 1.  ``root`` follows forms to the last.
    An empty table or texts without words give no rows; see ``word_counts``
    for what is a word.
    """
    paths = workspace.stored(trie_paths(word_counts(docs, text_col, shortest, least)), "paths")
    best = meetings(paths).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    words = workspace.stored(paths.select("word", "n").join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(words.filter("form IS NOT NULL"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
