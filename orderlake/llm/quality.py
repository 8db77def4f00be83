"""Document quality by votes of the nearest labelled documents in a latent-semantic space.

Texts are counted as pairs of neighbouring characters, which tells prose from
lists, shouting, symbols and repetition in any language. A bounded sample of
labelled documents fixes the space; its vectors are sent to every task, and each
document is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that the space is fitted on and that vote.
SAMPLE_PER_CLASS = 1500
DIMENSIONS = 64
NEIGHBOURS = 15
#: One count against thousands of character pairs: it needs this much weight to be seen.
REPETITION_WEIGHT = 10
_PUNCTUATION = " \n\t.,;:!?-_'\"()[]{}<>/\\|@#$%&*+=~"
_KINDS = 64
_TERMS = _KINDS * _KINDS + 1
_ROWS_AT_ONCE = 256


def _character_kinds() -> np.ndarray:
    """Letters by themselves, capitals and digits as one kind each, common marks by themselves."""
    kinds = np.full(256, 63, np.uint16)
    kinds[128:] = 62
    kinds[ord("a") : ord("z") + 1] = np.arange(26)
    kinds[ord("A") : ord("Z") + 1] = 26
    kinds[ord("0") : ord("9") + 1] = 27
    for i, mark in enumerate(_PUNCTUATION):
        kinds[ord(mark)] = 28 + i
    return kinds


_KIND = _character_kinds()


def term_counts(texts: list[str | None]) -> np.ndarray:
    """Damped counts of character pairs, and of words that repeat the word before, one row per text."""
    out = np.zeros((len(texts), _TERMS), np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode()
        kinds = _KIND[np.frombuffer(data, np.uint8)]
        row[:-1] = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_TERMS - 1)
        words = data.split()
        row[-1] = sum(map(bytes.__eq__, words, words[1:]))
    np.log1p(out, out=out)
    out[:, -1] *= REPETITION_WEIGHT
    return out


class NeighbourVote:
    """Scores texts by the labels of their nearest labelled neighbours."""

    def __init__(self, texts: list[str | None], labels: np.ndarray, dimensions: int, neighbours: int):
        counts = term_counts(texts)
        self.labels, self.neighbours = labels.astype(np.float32), neighbours
        self.weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = self._weighted(counts)
        basis = np.random.default_rng(0).standard_normal((weighted.shape[0], dimensions + 16), np.float32)
        for _ in range(4):
            basis = np.linalg.qr(weighted @ (weighted.T @ basis))[0]
        self.axes = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:dimensions].T.astype(np.float32)
        self.vectors = self._unit(weighted @ self.axes)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        return self._unit(counts * self.weights)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest neighbours."""
        near = self._unit(self._weighted(term_counts(texts)) @ self.axes) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        similar = np.take_along_axis(near, at, axis=1).astype(np.float64)
        weight = np.exp(16 * (similar - similar.max(axis=1, keepdims=True)))
        return (weight * self.labels[at]).sum(axis=1) / weight.sum(axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> NeighbourVote | None:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, quality)``; None without labels.

    At most ``per_class`` documents of each class are used, drawn by a hash of
    their id. Null labels and ids are ignored.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    drawn = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").orderBy("doc_id").toPandas()
    if rows.empty:
        return None
    return NeighbourVote(rows.text.tolist(), rows.quality.to_numpy(), DIMENSIONS, NEIGHBOURS)


def score_quality(docs: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely its text has label 1.

    Every text is scored, null and empty ones too; without a model each gets 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(texts[i : i + _ROWS_AT_ONCE].tolist()) for i in range(0, len(texts), _ROWS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("score", scores("text"))
