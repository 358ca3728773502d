"""Log-probabilities of whole texts under a log-bilinear neural language model.

Words fall into classes: each of the most frequent words is one, all others
are grouped by their ending.  The network predicts a word's class from the two
words before it: their vectors, scaled by position, are multiplied with the
vectors of all classes.  Within its class a word has its share of the corpus
counts.

The network grows with the corpus: more text gives more words a class and
vectors of their own, more kinds of context, and more training.  Texts are
dealt into shards of about SHARD_TOKENS words.  Tasks train the network in numpy
with noise-contrastive estimation, each on every class triple of one shard, and
the shards' weights are averaged after each pass.  Batched matrix products
then give the normaliser of every context, so probabilities sum to one.

Word counts cover the whole training corpus and are joined, not collected:
only the most frequent words travel to the tasks that read texts, and the
rest meet their counts in a shuffle of word hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows

HEAD = 100_000
ENDINGS = 128
SHARD_TOKENS = 10_000_000
WIDTH, PASSES, STEPS, BATCH, NOISE, RATE = 24, 2, 400, 4096, 64, 0.1


def own_classes(tokens: int) -> int:
    """How many words have a class of their own after training on ``tokens`` words."""
    return 128 + isqrt(tokens) // 16


class Network:
    """The weights as one flat array and as the parts it consists of."""

    def __init__(self, top: int, values: np.ndarray | None = None):
        self.top, self.classes, self.contexts = top, top + ENDINGS, 5 * isqrt(top)
        shapes = [(self.contexts, WIDTH), (2, WIDTH), (self.classes, WIDTH), (self.classes,)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.values = np.zeros(ends[-1]) if values is None else values
        self.parts = [part.reshape(shape) for part, shape in zip(np.split(self.values, ends[:-1]), shapes)]
        self.near, self.scale, self.out, self.bias = self.parts

    def scores(self, first: np.ndarray, second: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Unnormalised log-probability of each class after the contexts beside it."""
        a, b = self.near * self.scale[0], self.near * self.scale[1]
        found = np.empty(len(classes))
        for at in range(0, len(classes), 1 << 16):  # slices keep the gathered vectors small
            part = slice(at, at + (1 << 16))
            found[part] = np.einsum("ij,ij->i", a[first[part]] + b[second[part]], self.out[classes[part]])
        return found + self.bias[classes]

    def normalisers(self, first: int) -> np.ndarray:
        """The logarithm of all classes' summed scores after ``first`` and each second context."""
        scores = (self.near[first] * self.scale[0] + self.near * self.scale[1]) @ self.out.T + self.bias
        most = scores.max(1)
        return most + np.log(np.exp(scores - most[:, None]).sum(1))


class Words:
    """The words of a batch of texts as numbers, each distinct word looked at once."""

    def __init__(self, texts: pd.Series):
        index: dict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        # The end of a text counts as an empty word.
        numbers = [np.array([index[w] for w in (*t.encode().lower().split(), b"")], np.int32) for t in texts]
        self.lengths = np.array([len(n) for n in numbers], np.int64)
        self.numbers = np.concatenate(numbers) if numbers else np.zeros(0, np.int32)
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in index], np.uint64).view(np.int64)
        self.endings = np.array([xxhash.xxh32_intdigest(w[-2:]) % ENDINGS for w in index], np.int32)

    def classes(self, top: np.ndarray) -> np.ndarray:
        """The class of each distinct word; ``top`` has the hashes of the words with classes of their own."""
        return np.where(*_found(top, self.hashes), len(top) + self.endings)

    def contexts(self, classes: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
        """The context numbers of the two words before each word of the batch."""
        near = (classes[self.numbers] % contexts).astype(np.int32)
        at = np.arange(len(near)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        return (np.where(at > 0, np.roll(near, 1), 0), np.where(at > 1, np.roll(near, 2), 0))


def _found(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is in the table (in any order), and where."""
    if not len(table):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    order = np.argsort(table)
    at = order[np.minimum(np.searchsorted(table, hashes, sorter=order), len(table) - 1)]
    return table[at] == hashes, at


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = Words(batch["text"])
        yield pd.DataFrame({"word": words.hashes, "ending": words.endings,
                            "n": np.bincount(words.numbers, minlength=len(words.hashes))})


def _triples(top: np.ndarray, shards: int) -> Callable:
    size = Network(len(top))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Words(batch["text"])
            classes = words.classes(top)
            first, second = words.contexts(classes, size.contexts)
            # Runs of words are dealt out, so that a very long text meets many shards.
            run = np.arange(len(first)) // 1000 + xxhash.xxh32_intdigest(batch["text"].iloc[0].encode())
            keys = (((run % shards) * size.contexts + first) * size.contexts + second) * size.classes + classes[words.numbers]
            keys, n = np.unique(keys, return_counts=True)
            shard, triple = np.divmod(keys, size.contexts ** 2 * size.classes)
            yield pd.DataFrame({"shard": shard, "triple": triple, "n": n})

    return counted


def _summed(values: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of ``values`` at each index below ``size``."""
    order = np.argsort(index)
    found, starts = np.unique(index[order], return_index=True)
    sums = np.zeros((size, *values.shape[1:]))
    sums[found] = np.add.reduceat(values[order], starts)
    return sums


def train(network: Network, noise: np.ndarray, triples: np.ndarray, counts: np.ndarray, seed: int = 0) -> None:
    """Improve ``network`` by noise-contrastive estimation on every class triple, weighed by its count.

    Few triples are gone through repeatedly, for STEPS steps or more.
    """
    random = np.random.default_rng(seed)
    near, scale, out, bias = network.parts
    squares = [np.full_like(part, 1e-2) for part in network.parts]
    # Frequent triples are split, so that none outweighs the others of its step.
    parts = np.ceil(counts / (4 * counts.mean())).astype(np.int64) if len(counts) else np.zeros(0, np.int64)
    index = np.repeat(np.arange(len(triples), dtype=np.int32), parts)
    starts = range(0, len(index), BATCH)
    for step in range(-(-STEPS // len(starts)) * len(starts) if starts else 0):
        if step % len(starts) == 0:
            random.shuffle(index)
        part = index[starts[step % len(starts)]:][:BATCH]
        weight = counts[part] / parts[part]
        weight /= weight.sum()
        context, target = np.divmod(triples[part], network.classes)
        first, second = np.divmod(context, network.contexts)
        a, b = near[first], near[second]
        hidden = a * scale[0] + b * scale[1]
        wrong = random.choice(network.classes, NOISE, p=noise)
        # How far each score is from telling data and noise apart.
        true = weight / (1 + np.exp((hidden * out[target]).sum(1) + bias[target] - np.log(NOISE * noise[target])))
        false = -weight[:, None] / (1 + np.exp(-(hidden @ out[wrong].T + bias[wrong] - np.log(NOISE * noise[wrong]))))
        to_hidden = true[:, None] * out[target] + false @ out[wrong]
        changes = [_summed(to_hidden * scale[0], first, len(near)) + _summed(to_hidden * scale[1], second, len(near)),
                   np.stack([(to_hidden * a).sum(0), (to_hidden * b).sum(0)]),
                   _summed(true[:, None] * hidden, target, len(out)) + _summed(false.T @ hidden, wrong, len(out)),
                   _summed(true, target, len(out)) + _summed(false.sum(0), wrong, len(out))]
        for value, change, square in zip(network.parts, changes, squares):
            square += change ** 2
            value += RATE * change / np.sqrt(square)


def _trained(network: Network, noise: np.ndarray, seed: int) -> Callable:
    top, start = network.top, network.values

    def trained(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copied, so that no batch stays in memory: a shard has millions of triples.
        parts = [(np.array(batch["triple"]), np.array(batch["n"])) for batch in shard]
        triples, counts = map(np.concatenate, zip(*parts))
        del parts
        order = np.argsort(triples)
        triples, counts = triples[order], counts[order]
        del order
        own = Network(top, start.copy())
        train(own, noise, triples, counts, seed)
        yield pa.RecordBatch.from_pydict({"weights": [own.values], "n": [float(counts.sum())]})

    return trained


def fit(training: DataFrame, top: np.ndarray, mass: np.ndarray, tokens: int) -> Network:
    """The network trained on all texts of ``training``, with shards in parallel.

    ``mass`` holds the smoothed count of each class.  Weights are averaged by
    the shards' numbers of words; what reaches the driver is one network.
    """
    network, noise = Network(len(top)), mass / mass.sum()
    network.near[:], network.scale[:], network.bias[:] = 0, 1, np.log(noise)
    random = np.random.default_rng(0)
    for vectors in (network.near, network.out):
        vectors[:] = random.normal(0, 0.1, vectors.shape)
    triples = workspace.stored(
        training.mapInPandas(_triples(top, -(-tokens // SHARD_TOKENS) or 1), "shard long, triple long, n long")
        .groupBy("shard", "triple").agg(F.sum("n").alias("n")), "triples")
    for number in range(PASSES):
        weights = (triples.groupBy("shard").applyInArrow(_trained(network, noise, number), "weights array<double>, n double")
                   .select(F.posexplode("weights").alias("at", "weight"), "n")
                   .groupBy("at").agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight"))).toArrow()
        if weights.num_rows:
            values = np.empty_like(network.values)
            values[weights["at"].to_numpy()] = weights["weight"].to_numpy()
            network = Network(len(top), values)
    return network


def normalisers(spark: SparkSession, network: Network) -> np.ndarray:
    """The logarithm of each context pair's summed scores, worked out by tasks."""
    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "logs": [network.normalisers(i) for i in batch["id"]]})

    found = spark.range(network.contexts).mapInPandas(rows_of, "id long, logs array<double>").orderBy("id").toArrow()
    return found["logs"].combine_chunks().flatten().to_numpy().reshape(network.contexts, network.contexts)


def _scores(top: np.ndarray, head: np.ndarray, head_counts: np.ndarray, network: Network, norms: np.ndarray,
            mass: np.ndarray) -> Callable:
    """Sums over each text of the network's logs and of the head words' log counts; other words' hashes."""
    log_mass = np.log10(mass)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Words(batch["text"])
            known, at = _found(head, words.hashes)
            logs = np.where(known, np.log10(head_counts[at] + 1.0) if len(head) else 0.0, 0.0)
            classes = words.classes(top)
            first, second = words.contexts(classes, network.contexts)
            classes = classes[words.numbers]
            starts = np.cumsum(words.lengths) - words.lengths
            rest = [words.hashes[n[~known[n]]] for n in np.split(words.numbers, starts[1:])]
            values = (network.scores(first, second, classes) - norms[first, second]) / np.log(10) - log_mass[classes]
            yield pd.DataFrame({
                "id": batch["id"], "held_out": batch["held_out"], "n_tokens": words.lengths,
                "head_known": np.add.reduceat(known[words.numbers].astype(np.int64), starts),
                "head_logs": np.add.reduceat(logs[words.numbers], starts),
                "model": np.add.reduceat(values, starts), "rest": rest})

    return scored


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where the SQL condition ``held_out`` is false.

    Columns: id_col, held_out, n_tokens (words and one end), n_known (those
    seen in training), train_tokens, base_score (smoothed word frequencies)
    and score (the model).  A NULL text counts as empty and a NULL condition as false; repeated rows are
    scored each; without training texts all words are equally unknown.
    """
    texts = docs.select(F.col(id_col).alias("id"), rows.filled(text_col).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    training = texts.filter("NOT held_out").select("text")
    counts = workspace.stored(training.mapInPandas(_counts, "word long, ending int, n long")
                              .groupBy("word", "ending").agg(F.sum("n").alias("n")), "words")
    size = counts.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    own = own_classes(size["tokens"])
    head = counts.orderBy(F.desc("n"), "word").limit(max(HEAD, own)).toArrow()
    words, ns, endings = (head[c].to_numpy() for c in ("word", "n", "ending"))
    top = words[:own]
    # A class holds the smoothed counts of its words; those grouped by ending also one unseen word.
    mass = np.ones(len(top) + ENDINGS)
    mass[:len(top)] = ns[:own] + 1
    for ending, total in counts.groupBy("ending").agg(F.sum(F.col("n") + 1)).collect():
        mass[len(top) + ending] += total - (ns[:own][endings[:own] == ending] + 1).sum()
    network = fit(training, top, mass, size["tokens"])
    norms = normalisers(docs.sparkSession, network)
    # Numbered before they are stored: both sides of the last join then read the same numbers.
    scored = workspace.stored(texts.mapInPandas(
        _scores(top, words, ns, network, norms, mass),
        f"id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, n_tokens long, head_known long, "
        "head_logs double, model double, rest array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count(F.lit(1)).alias("rest_known"), F.sum(F.log10(F.col("n") + 1)).alias("rest_logs")))
    logs = F.col("head_logs") + F.coalesce("rest_logs", F.lit(0.0))
    unit = F.log10(F.lit(float(size["tokens"] + size["distinct"] + 1)))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("head_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * unit).alias("base_score"), (F.col("model") + logs).alias("score"))
