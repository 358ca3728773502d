"""Language identification by Bayesian fusion of several pieces of evidence.

The text speaks through the frequencies of its byte pairs.  The language that
the markup declares and the suffix of the address are weighed by how often
they go with each language, and the host adds a prior: the languages of its
other texts, smoothed by those of its parent domain, and these by those of the
whole table.  All of these are counts from grouped aggregations, so a host
with a third of all texts is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows

PAIRS = 1 << 16
# Byte pairs overlap and depend on each other: each counts as this part of one.
INDEPENDENT = 0.25
# Texts that the parent domain counts for in a host's prior.
SMOOTHING = 10.0


def byte_pairs(text: str) -> np.ndarray:
    """Counts of all pairs of neighbouring bytes of the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.int32)
    return np.bincount(data[:-1] << 8 | data[1:], minlength=PAIRS)


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            total = np.zeros(PAIRS, np.int64)
            for text in texts:
                total += byte_pairs(text)
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"language": np.full(len(seen), language, object), "pair": seen, "n": total[seen]})


def train(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log frequency of every byte pair in each, from ``texts`` (text, language).

    Every labelled language is learned.  Pairs that it lacks have their
    frequency in all texts, scaled by how many different pairs it has for its
    size, so a language with few texts leans on the others.  Without any
    labelled text the only language is "und" (undetermined).
    """
    known = texts.select(rows.filled("text").alias("text"), "language").filter("language IS NOT NULL")
    found = (known.mapInPandas(_pair_counts, "language string, pair int, n long")
             .groupBy("language", "pair").agg(F.sum("n").alias("n")).toArrow())
    labels = found["language"].to_pylist()
    languages = sorted(set(labels)) or ["und"]
    place = {language: i for i, language in enumerate(languages)}
    counts = np.zeros((PAIRS, len(languages)))
    counts[found["pair"].to_numpy(), [place[x] for x in labels]] = found["n"].to_numpy()
    everywhere = counts.sum(1) + 1
    different = np.maximum(np.count_nonzero(counts, 0), 1)
    smoothed = counts + different * (everywhere / everywhere.sum())[:, None]
    return languages, np.log(smoothed / smoothed.sum(0))


def text_evidence(text: Column, logs: np.ndarray) -> Column:
    """The log-likelihood of a text in each language, relative to the best."""

    @F.pandas_udf("array<double>")
    def weighed(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            pairs = byte_pairs(text)
            seen = np.flatnonzero(pairs)
            likelihood = INDEPENDENT * (pairs[seen] @ logs[seen]) if text else np.zeros(logs.shape[1])
            out.append(likelihood - likelihood.max())
        return pd.Series(out, dtype=object)

    return weighed(rows.filled(text))


def _shares(logs: Column) -> Column:
    """Log weights as probabilities."""
    odds = F.transform(logs, lambda x: F.exp(F.greatest(x - F.array_max(logs), F.lit(-700.0))))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def identify(texts: DataFrame, languages: list[str], logs: np.ndarray) -> DataFrame:
    """``texts`` (text, declared, suffix, host, any others) without text, with language and confidence.

    Evidence that is NULL does not count.  Ties go to the first language in
    alphabetical order; an empty text without other evidence gets its host's
    or else the table's most frequent language.  One row per row of ``texts``.
    """
    n = len(languages)
    heard = workspace.stored(texts.withColumn("_text", text_evidence(F.col("text"), logs)).drop("text"), "evidence")
    shared = heard.withColumn("_share", _shares(F.col("_text")))
    sums = F.array(*[F.sum(F.col("_share")[i]) for i in range(n)])
    world = shared.agg(sums.alias("n"), F.count(F.lit(1)).alias("all")).first()
    base = F.array(*[F.lit((x or 0.0) + 1.0) / F.lit(float(world["all"] + n)) for x in world["n"] or [0.0] * n])
    parent = F.when(F.size(F.split("host", r"\.")) > 2, F.regexp_replace("host", r"^[^.]*\.", "")).otherwise(F.col("host"))

    def smoothed(counts: Column, prior: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, prior, lambda x, p: (x + SMOOTHING * p) / (total + SMOOTHING))

    hosts = shared.filter("host IS NOT NULL").groupBy("host").agg(sums.alias("_counts")).withColumn("_parent", parent)
    parents = hosts.groupBy("_parent").agg(F.array(*[F.sum(F.col("_counts")[i]) for i in range(n)]).alias("_above"))
    # Stored tables have a known size: the planner broadcasts small ones, and
    # splits the rows of a frequent host when it has to shuffle.
    priors = workspace.stored(hosts.join(parents, "_parent").select(
        F.col("host").alias("_host"), smoothed(F.col("_counts"), smoothed(F.col("_above"), base)).alias("_prior")), "priors")
    fused = heard.join(priors, F.col("host") == F.col("_host"), "left")
    weight = F.zip_with("_text", F.coalesce("_prior", base), lambda text, prior: text + F.log(prior))
    for name in ("declared", "suffix"):
        # How often this value goes with each language, relative to the language's frequency.
        going = workspace.stored(
            shared.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias(f"_of_{name}")).agg(sums.alias("_with"))
            .select(f"_of_{name}", F.zip_with(smoothed(F.col("_with"), base), base, lambda x, p: F.log(x / p)).alias(f"_{name}")),
            name)
        fused = fused.join(going, F.col(name) == F.col(f"_of_{name}"), "left")
        weight = F.zip_with(weight, F.coalesce(f"_{name}", F.array_repeat(F.lit(0.0), n)), lambda a, b: a + b)
    chosen = fused.withColumn("_fused", _shares(weight))
    best = F.array_position("_fused", F.array_max("_fused")).cast("int")
    return chosen.select(*[c for c in heard.columns if c != "_text"],
                         F.element_at(F.array(*map(F.lit, languages)), best).alias("language"),
                         F.array_max("_fused").alias("confidence"))


def document_languages(docs: DataFrame) -> DataFrame:
    """doc_id, declared, host, language and confidence of every document; its source is its host."""
    model = train(docs.select("text", F.col("lang").alias("language")))
    return identify(docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                                F.col("source").alias("host")), *model).drop("suffix")


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, declared, suffix, host, language and confidence of every page.

    The text model is learned from ``docs``; markup declares a language in the
    html tag, and the suffix is the last label of the host.
    """
    html = rows.filled("html")
    host = F.lower(F.regexp_extract(rows.filled("url"), r"^[^:]*://([^/?#:]+)", 1))
    plain = F.regexp_replace(html, r"(?s)<!--.*?-->|<(script|style)\b.*?</\1>|<[^>]*>", " ")

    def present(value: Column) -> Column:
        return F.when(value != "", value)

    return identify(pages.select(
        "page_id", plain.alias("text"),
        present(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))).alias("declared"),
        present(F.substring_index(host, ".", -1)).alias("suffix"), present(host).alias("host")),
        *train(docs.select("text", F.col("lang").alias("language"))))
