"""Whitening of embeddings: uncorrelated components of unit variance.

The principal axes come from an incremental eigendecomposition. Every partition
follows the scatter of its rows, one centred rank-one update for each row. The
partitions' spectra are then combined in groups, again by rank-one updates, until
one is left. A last pass over all rows projects them on these axes and solves the
small problem that remains (Rayleigh-Ritz), which takes the axes to double
precision. No task holds more than one batch of rows and a few square matrices
of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.eigen_update import EPS, add_rank_one
from orderlake.llm.storage import stored

GROUP = 16  # spectra that one task combines
SPECTRUM = "part long, n long, mean array<double>, values array<double>, axes array<double>"


@dataclass(frozen=True)
class Whitening:
    """Fitted statistics of ``count`` vectors and their leading components, one column of ``axes`` each.

    ``sums`` are exact for whole numbers. ``identity_error`` is the largest
    absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def width(self) -> int:
        return len(self.sums)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` less the mean, whose whole and fractional parts are taken off one after the other."""
        whole = [s // self.count for s in self.sums]
        rest = [(s - self.count * w) / self.count for s, w in zip(self.sums, whole)]
        return (rows - np.array(whole, float)) - np.array(rest, float)

    def whitened(self, vector: Column) -> Column:
        """The components of ``vector``, greatest variance first; null for vectors that take no part in a fit."""

        def project(vectors: pa.Array) -> pa.Array:
            rows = self.centred(_matrix(vectors, self.width)) @ self.axes / np.sqrt(self.variances)
            starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            return pa.ListArray.from_arrays(pa.array(starts), pa.array(rows.ravel()))

        project.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
        if not self.axes.size:
            return F.when(usable(vector), F.array().cast("array<double>"))
        filler = F.array_repeat(F.lit(0.0), self.width)
        fits = usable(vector) & (F.size(vector) == self.width)
        held = F.when(fits, vector.cast("array<double>")).otherwise(filler)
        return F.when(fits, F.arrow_udf(project, "array<double>")(held))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it isn't null and holds no null, NaN or infinity."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Fit up to ``components`` principal components to all vectors of ``column`` (arrays of numbers).

    Null vectors, those with null or non-finite entries and those shorter than
    the longest take no part; repeated rows all count. Components without
    variance are left out, so equal vectors, a single one or none have no components.
    """
    rows = vectors.select(F.col(f"`{column}`").alias("vector")).where(usable(F.col("vector")))
    totals = rows.select(F.size("vector").alias("width"), F.posexplode("vector").alias("at", "x"))
    totals = totals.groupBy("width", "at").agg(F.count("x").alias("n"), F.sum("x").alias("total")).collect()
    width = max((r["width"] for r in totals), default=0)
    sums = [r["total"] for r in sorted(totals, key=lambda r: r["at"]) if r["width"] == width]
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    start = Whitening(next(r["n"] for r in totals if r["width"] == width), sums, np.eye(width), np.ones(width), 0.0)
    rows = rows.where(F.size("vector") == width).select(F.col("vector").cast("array<double>"))

    axes = np.linalg.qr(_spectrum(rows, start))[0]
    inner = _products(rows, replace(start, axes=axes)) / start.count
    variances, turn = np.linalg.eigh(inner[:width, :width])
    kept = [i for i in np.argsort(-variances) if variances[i] > 8 * width * EPS * variances[-1]][:components]
    fitted = replace(start, axes=axes @ turn[:, kept], variances=variances[kept], total_variance=float(np.trace(inner[:width, :width])))
    if not kept:
        return fitted
    k = len(kept)
    moments = _products(rows, fitted) / start.count
    covariance = moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k])
    return replace(fitted, identity_error=float(np.abs(covariance - np.eye(k)).max()))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _spectrum(rows: DataFrame, start: Whitening) -> np.ndarray:
    """The axes of all rows' scatter, from the partitions' spectra."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean = 0, np.zeros(start.width)
        values, axes = np.zeros(start.width), np.eye(start.width)
        for batch in batches:
            for row in start.centred(_matrix(batch.column(0), start.width)):
                step = row - mean
                n += 1
                mean = mean + step / n
                values, axes = add_rank_one(values, axes, (n - 1) / n, step)
        if n:
            found = [TaskContext.get().partitionId(), n, mean, values, axes.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], ["part", "n", "mean", "values", "axes"])

    def combine(spectra: pd.DataFrame) -> pd.DataFrame:
        spectra = spectra.sort_values("part")
        first, *others = spectra.itertuples(index=False)
        n, mean, values, axes = first.n, first.mean, first.values, np.reshape(first.axes, (start.width, -1))
        for other in others:
            for value, axis in zip(other.values, np.reshape(other.axes, (start.width, -1)).T):
                values, axes = add_rank_one(values, axes, max(value, 0.0), axis)
            values, axes = add_rank_one(values, axes, n * other.n / (n + other.n), other.mean - mean)
            mean = mean + (other.mean - mean) * (other.n / (n + other.n))
            n += other.n
        return pd.DataFrame({"part": [first.part // GROUP], "n": [n], "mean": [mean], "values": [values], "axes": [axes.ravel()]})

    spectra = stored(rows.mapInArrow(follow, SPECTRUM), "spectra")
    last = spectra.agg(F.max("part")).first()[0]
    while True:
        spectra = spectra.groupBy(F.floor(F.col("part") / GROUP)).applyInPandas(combine, SPECTRUM)
        last //= GROUP
        if last == 0:
            return np.reshape(spectra.first()["axes"], (start.width, -1))


def _products(rows: DataFrame, fitted: Whitening) -> np.ndarray:
    """Sums over all rows of the products of each two whitened components; the last row and column hold the plain sums."""
    size = fitted.axes.shape[1] + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = fitted.centred(_matrix(batch.column(0), fitted.width)) @ fitted.axes / np.sqrt(fitted.variances)
            part = np.column_stack([part, np.ones(len(part))])
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    sums = rows.mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("at", "x"))
    found = sums.groupBy("at").agg(F.sum("x").alias("x")).collect()
    return np.array([r["x"] for r in sorted(found, key=lambda r: r["at"])]).reshape(size, size)
