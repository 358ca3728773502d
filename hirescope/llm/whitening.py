"""Whiten embeddings with shifted CholeskyQR.

The centred vectors form a tall matrix A with one row per vector.  Each pass
adds up the Gram matrix of the rows as orthogonalised so far: every task sums
over its own rows, so only small square matrices are shuffled.  The Cholesky
factor of a slightly shifted Gram matrix gives the next triangular solve.  The
product R of all factors satisfies A = Q R with orthonormal Q, also where some
dimensions nearly depend on others, and the singular value decomposition of R
has the principal components and variances of A without squaring them.

Vectors are scaled to whole numbers first: their sums are then exact in any
order.  The driver holds square matrices of the vectors' dimension and nothing
else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace

SCALE, OFFSET = 1024, 100_000
PASSES = 3
# Variances below this part of all variance are rounding errors.
NEGLIGIBLE = 1e-20


def whole_numbers(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` with entries scaled to whole numbers; rows with an incomplete vector are dropped.

    A vector is incomplete if it is NULL or has an entry that is NULL or not
    finite.  Of the others, those of the most frequent length are kept (the
    longest such length).
    """
    def scaled(x: Column) -> Column:
        return (F.floor(x.cast("double") * SCALE) + OFFSET).cast("long")

    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    complete = workspace.stored(vectors.filter(finite & (F.size(v) > 0)).withColumn(vector_col, F.transform(v, scaled)), "vectors")
    usual = complete.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return complete.filter(F.size(v) == (usual["length"] if usual else 0))


def added(vectors: DataFrame, vector_col: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The arrays that ``measure`` gives for blocks of rows, added up over all ``vectors``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                flat = batch.column(0).flatten().to_numpy()
                part = measure(flat.reshape(batch.num_rows, -1)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    return (vectors.select(vector_col).mapInArrow(summed, f"entry long, value {kind}")
            .groupBy("entry").agg(F.sum("value").alias("value")).orderBy("entry").toArrow()["value"].to_numpy())


def gram(vectors: DataFrame, vector_col: str, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the outer product of what ``project`` makes of them."""

    def product(x: np.ndarray) -> np.ndarray:
        y = project(x)
        return y.T @ y

    entries = added(vectors, vector_col, product, "double")
    return entries.reshape(int(len(entries) ** 0.5), -1)


@dataclass(frozen=True)
class Whitening:
    """What makes the covariance of the fitted vectors the identity."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray  # one column per component
    explained: np.ndarray  # each component's part of all variance
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity

    def white(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.axes

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Squared distance to the mean, times the squared number of rows: a whole number."""
        return ((self.rows * x - self.sums) ** 2).sum(1)


def fit(vectors: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """The first ``components`` of all ``vectors``, without those that have no variance; None without rows.

    Entries must be whole numbers.  Dimensions may depend on others.
    """
    n = vectors.count()
    if n == 0:
        return None
    sums = added(vectors, vector_col, lambda x: x.sum(0), "long")
    mean, factors = sums / n, []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        y = x - mean
        for factor in factors:
            y = np.linalg.solve(factor.T, y.T).T
        return y

    size = len(sums)
    for _ in range(PASSES):
        squares = gram(vectors, vector_col, orthogonalised)
        if not squares.any():  # all vectors are equal
            return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
        shift = 11 * size * np.finfo(float).eps * np.trace(squares)
        factors.append(np.linalg.cholesky(squares + shift * np.eye(size)).T)
    _, spread, directions = np.linalg.svd(np.linalg.multi_dot(factors[::-1]))
    variances = spread ** 2 / n
    kept = np.flatnonzero(variances[:components] > NEGLIGIBLE * variances.sum())
    model = Whitening(n, sums, directions[kept].T / np.sqrt(variances[kept]), variances[kept] / variances.sum(), 0.0)
    centre = added(vectors, vector_col, lambda x: model.white(x).sum(0), "double") / n
    covariance = gram(vectors, vector_col, lambda x: model.white(x) - centre) / n
    return Whitening(n, sums, model.axes, model.explained, float(np.abs(covariance - np.eye(len(kept))).max()))


def whitened(vector: Column, model: Whitening) -> Column:
    """(deviation, white): the squared distance to the mean and the vector in white components."""

    @F.pandas_udf("struct<deviation:long,white:array<double>>")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors) if len(vectors) else np.zeros((0, len(model.sums)), np.int64)
        return pd.DataFrame({"deviation": model.deviation(x), "white": list(model.white(x))})

    return projected(vector)


def whitening_report(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Columns: id_col, component, n (usable vectors), deviation, whitened,
    explained and identity_error.  Repeated rows count and are returned each.
    Tables without usable vectors, or with equal ones only, give no rows.
    """
    vectors = whole_numbers(embeddings.select(id_col, vector_col), vector_col)
    model = fit(vectors, vector_col, components)
    if model is None:
        return vectors.limit(0).selectExpr(f"`{id_col}`", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                                           "0D AS explained", "0D AS identity_error")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (vectors.select(id_col, whitened(F.col(vector_col), model).alias("of"))
            .select(id_col, "of.deviation", F.posexplode("of.white").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
