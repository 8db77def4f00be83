"""Exact nearest vectors by inner product: a Voronoi join with bounds per cell.

Vectors are grouped around pivots. Each cell is summed up by its centre and
radius, from which no inner product with a query can exceed
``query . centre + |query| * radius``. A query is sent only to the cells whose
bound reaches the score it is already sure of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.storage import stored

PIVOTS = 24
#: Real vectors every query is first compared with, for the score it is sure of.
PROBES = 1024
#: A cell with more vectors is dealt out over several tasks.
CELL_ROWS = 50_000
#: So many queries meet a part of a cell in one task; more are dealt out over blocks.
QUERY_ROWS = 50_000
_QUERIES_AT_ONCE = 64


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def nearest(vectors: DataFrame, is_query: str, k: int, cell_rows: int = CELL_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, vector)`` with the highest inner product with each query.

    ``is_query`` is an SQL condition on the columns; a query never finds its
    own vec_id. ``vector`` is an array of whole numbers held as doubles; null
    arrays, and those with null or non-finite components, take no part, and a
    shorter vector counts as ending in zeros. Returns ``query_id, rank, vec_id,
    score``, ties to the smaller vec_id. Scores are exact below 2**53.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and vector is not null").where(finite)
    rows = stored(rows.select("vec_id", "vector", F.expr(is_query).alias("is_query")), "vectors")
    result = "query_id long, vec_id long, score long"
    width, queries = rows.agg(F.max(F.size("vector")), F.count_if("is_query")).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Of equal vectors only the first k + 1 can be among anyone's k nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    data = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).select("vec_id", "vector")
    probes = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    probe_ids, probe = probes.vec_id.to_numpy(), _matrix(probes.vector, width)
    pivots = probe[:PIVOTS]

    @F.pandas_udf("cell int, away double")
    def nearest_pivot(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch, width)
            away = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
            cell = away.argmin(1)
            yield pd.DataFrame({"cell": cell.astype(np.int32), "away": np.linalg.norm(x - pivots[cell], axis=1)})

    celled = stored(data.withColumn("at", nearest_pivot("vector")).select("vec_id", "vector", "at.*"), "cells")
    cells = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas()
    blocks = 1 + queries // query_rows
    parts = {int(c): 1 + int(n) // cell_rows for c, n in zip(cells.cell, cells.n)}
    part_of = spark.createDataFrame(list(parts.items()), "cell int, parts int")
    dealt = celled.join(F.broadcast(part_of), "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector"
    )
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = _matrix(batch.vector, width)
            known = np.where(batch.vec_id.to_numpy()[:, None] == probe_ids, -np.inf, q @ probe.T)
            sure = np.partition(known, -k, axis=1)[:, -k] if known.shape[1] > k else np.full(len(q), -np.inf)
            bound = q @ pivots[cells.cell].T + np.linalg.norm(q, axis=1)[:, None] * cells.radius.to_numpy()
            for i, cell in enumerate(cells.cell):
                reach = bound[:, i] + np.abs(bound[:, i]) * 1e-9 + 1e-6 >= sure
                for part in range(parts[cell]):
                    yield batch.assign(cell=cell, part=part, sure=sure)[reach]

    asking = rows.where("is_query").select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asking.mapInPandas(ask, "cell int, part int, block int, vec_id long, vector array<double>, sure double")

    def solve(there: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, x = there.vec_id.to_numpy(), _matrix(there.vector, width)
        out = []
        for start in range(0, len(queries) if len(ids) else 0, _QUERIES_AT_ONCE):
            some = queries.iloc[start : start + _QUERIES_AT_ONCE]
            for query, sure, scores in zip(some.vec_id, some.sure, _matrix(some.vector, width) @ x.T):
                scores[ids == query] = -np.inf
                least = max(sure, np.partition(scores, -k)[-k]) if len(scores) > k else sure
                at = np.flatnonzero((scores >= least) & (scores > -np.inf))
                at = at[np.lexsort((ids[at], -scores[at]))][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": scores[at].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = dealt.groupBy("cell", "part", "block").cogroup(asked.groupBy("cell", "part", "block")).applyInPandas(solve, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
