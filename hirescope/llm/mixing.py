"""Mix sources to target weights by temperature, as budgeted block permutations.

Each source weighs its share of all tokens raised to an exponent: 1 keeps the
natural shares, 0 makes all sources equal.  The exponent is bisected to the
lowest value that meets a target entropy and a repetition limit.

The weights are then realised over a budget of tokens.  Every source is
permuted by a hash of its documents and read in that order, as often as its
weight asks: whole passes first, then a part of a pass that ends where its
budget does.  That end is found from summed blocks and inside one block only,
so a source with a third of all documents is never gathered in one task.  All
passes together are cut into training blocks of equal size, in which the
sources stand at their weights in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
# The exponent's interval shrinks by POINTS with each of PASSES over the sources.
POINTS, PASSES = 16, 5


def _place(id_: Column, text: Column) -> Column:
    """A document's position, from 0 to 1, in the permutation of its source."""
    return F.xxhash64(id_, rows.filled(text)) / F.lit(2.0 ** 64) + 0.5


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    words = F.regexp_count(rows.filled(text_col), F.lit(r"\S+")).cast("long")
    return workspace.stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("tokens"),
        _place(F.col(id_col), F.col(text_col)).alias("place")), "measured")


def find_exponent(sources: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """The lowest exponent from 0 to 1 at which ``sources`` (tokens) meet both limits.

    The entropy of the weights (in nats) must not exceed ``target_entropy``;
    no source may repeat more than ``max_repeats`` times as often as the
    largest.  If even the natural shares miss a limit, the result is 1.
    """
    size = sources.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least")).first()
    if not size["all"]:
        return 1.0
    share = F.col("tokens") / F.lit(float(size["all"]))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        powers = [low + (high - low) * k / POINTS for k in range(POINTS + 1)]
        sums = sources.agg(*[F.sum(F.pow(share, F.lit(p))) for p in powers],
                           *[F.sum(F.pow(share, F.lit(p)) * F.log(share)) for p in powers]).first()
        for k, power in enumerate(powers):
            norm, logs = sums[k], sums[k + POINTS + 1]
            entropy, repeats = math.log(norm) - power * logs / norm, (size["most"] / size["least"]) ** (1 - power)
            if (target_entropy is None or entropy <= target_entropy) and (max_repeats is None or repeats <= max_repeats):
                break
        if k == 0:
            return power
        low, high = powers[k - 1], power
    return high


def mixture(measured: DataFrame, target_entropy: float | None, max_repeats: float | None,
            budget: float | None) -> DataFrame:
    """source, tokens, weight, repeats, passes and cut for each source of ``measured``.

    A document is used ``passes`` times, and once more if its place is below ``cut``.
    """
    counted = workspace.checkpoint(measured.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    worded = counted.filter("tokens > 0")
    power = find_exponent(worded, target_entropy, max_repeats)
    total = worded.agg(F.sum(F.pow("tokens", F.lit(power))).alias("norm"), F.max("tokens").alias("most")).first()
    if total["norm"] and budget is None:
        budget = total["norm"] * total["most"] ** (1 - power)
    weight = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(power)) / F.lit(total["norm"] or 1.0)).otherwise(0.0)
    plan = (counted.withColumn("weight", weight)
            .withColumn("repeats", F.when(F.col("tokens") > 0, F.round(
                F.col("weight") * F.lit(float(budget or 0)) / F.greatest("tokens", F.lit(1)), 9)).otherwise(1.0))
            .withColumn("passes", F.floor("repeats").cast("int"))
            .withColumn("part", (F.col("repeats") - F.col("passes")) * F.col("tokens"))
            .withColumn("blocks", F.ceil(F.col("tokens") / BLOCK_TOKENS)))
    # The block of each source in which its last, partial pass ends.
    parts = plan.filter("part > 0").select(F.col("source").alias("_source"), "part", "blocks")
    dealt = (measured.join(parts, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("block", F.least(F.floor(F.col("place") * F.col("blocks")), F.col("blocks") - 1)))
    upto = Window.partitionBy("_source").orderBy("block")
    ends = (dealt.groupBy("_source", "part", "block").agg(F.sum("tokens").alias("tokens"))
            .withColumn("end", F.sum("tokens").over(upto)).withColumn("start", F.col("end") - F.col("tokens"))
            .filter("start <= part AND part < end").select(F.col("_source").alias("_last"), F.col("block").alias("_block"), "start"))
    within = Window.partitionBy("_source").orderBy("place")
    cuts = (dealt.join(ends, F.col("_source").eqNullSafe(F.col("_last")) & (F.col("block") == F.col("_block")))
            .withColumn("end", F.col("start") + F.sum("tokens").over(within))
            .filter("end > part").groupBy("_source").agg(F.min("place").alias("cut")))
    return workspace.checkpoint(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "tokens", "weight", "repeats", "passes", F.coalesce("cut", F.lit(0.0)).alias("cut")))


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
                budget: float | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` with every document repeated as its source's weight asks.

    ``budget`` is the number of words to draw.  By default the largest source
    is read once, so that every document is used; a smaller budget leaves the
    last documents of a source's permutation out.  A NULL source is a source
    of its own.  Sources without any word have no weight and are used once.
    Repeated rows are drawn together.  An empty table stays empty.
    """
    plan = mixture(_measured(docs, id_col, text_col, source_col), target_entropy, max_repeats, budget).select(
        F.col("source").alias("_source"), F.col("passes").alias("_passes"), F.col("cut").alias("_cut"))
    times = plan["_passes"] + (_place(docs[id_col], docs[text_col]) < plan["_cut"]).cast("int")
    columns = [docs[f"`{c}`"] for c in docs.columns]
    return (docs.join(plan, docs[source_col].eqNullSafe(plan["_source"]))
            .select(*columns, F.explode(F.array_repeat(F.lit(1), times)).alias("_use")).select(*columns))


def training_order(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
                   budget: float | None = None) -> DataFrame:
    """Where every use of every document stands in training.

    Columns: doc_id, source, weight, tokens, pass (from 1), block and position
    in the block (from 1).
    """
    measured = _measured(docs, "doc_id", "text", "source")
    plan = mixture(measured, target_entropy, max_repeats, budget)
    drawn = plan.agg(F.sum(F.col("repeats") * F.col("tokens")).alias("tokens")).first()["tokens"] or 0
    blocks = max(1, math.ceil(drawn / BLOCK_TOKENS))
    plan = plan.withColumnsRenamed({"source": "_source", "tokens": "_tokens"})
    times = F.col("passes") + (F.col("place") < F.col("cut")).cast("int")
    used = (measured.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))))
    # A source's passes spread evenly over all blocks.
    at = (F.col("pass") - 1 + F.col("place")) / F.greatest("repeats", F.lit(1e-9))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("id", "place", "pass"), "id")
    return (used.withColumn("block", F.least(F.floor(at * blocks), F.lit(blocks - 1)).cast("int"))
            .select(F.col("id").alias("doc_id"), "source", "weight", "tokens", "pass", "block",
                    F.row_number().over(shuffled).alias("position")))
