"""Approximate nearest neighbours by cosine, over randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and kept as one sign
bit per dimension plus one correction scalar, its inner product with its own
code (Gao and Long, "RaBitQ", 2024).  The bits of a vector and a rotated query
give an unbiased estimate of their inner product whose error is bounded with
high probability, so only vectors whose upper bound reaches a query's k-th best
are compared exactly.

Queries are taken in blocks of bounded size.  A block is shipped to every task
and the whole index is read once for it; a task keeps k results per query and
nothing else, so no group of vectors has to fit one machine.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components take no part; vectors of different length are not compared; rows
with a repeated ``vec_id`` are candidates each, but never of their own id, and
the query is the smallest vector of that id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from chatterlens.sources.store import saved

from chatterlens.sources.tables import read_table

QUERY_BYTES = 16 * 1024 * 1024
# How many standard errors an estimate may be off before a neighbour is missed.
SPREAD = 3.0
_TILE = 1024


@lru_cache(maxsize=4)
def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def usable(vector: Column) -> Column:
    """Finite, not null and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _units(vectors: pd.Series) -> np.ndarray:
    full = np.stack(vectors.to_numpy()).astype(np.float64)
    full /= np.abs(full).max(axis=1, keepdims=True)
    return full / np.sqrt((full * full).sum(axis=1, keepdims=True))


def build_index(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector, code, agree)`` for every usable row of ``vectors(vec_id, vector)``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["vector"].map(len)):
                turned = _units(rows["vector"]) @ rotation(dim)
                codes = np.packbits(turned > 0, axis=1)
                yield rows.assign(code=[c.tobytes() for c in codes],
                                  agree=np.abs(turned).sum(axis=1) / np.sqrt(dim))

    return vectors.filter(usable(F.col("vector"))).select("vec_id", "vector").mapInPandas(
        encode, "vec_id long, vector array<double>, code binary, agree double")


class _Nearest:
    """The k best candidates so far for each query of one block and one vector length."""

    def __init__(self, queries: pd.DataFrame, k: int):
        order = np.argsort(queries["vec_id"].to_numpy())
        self.ids = queries["vec_id"].to_numpy()[order]
        self.unit = _units(queries["vector"])[order]
        self.turned = (self.unit @ rotation(self.unit.shape[1])).astype(np.float32)
        self.k = k
        self.best = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), -1, dtype=np.int64)

    def add(self, rows: pd.DataFrame) -> None:
        ids, unit = rows["vec_id"].to_numpy(), _units(rows["vector"])
        dim = unit.shape[1]
        packed = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(packed, axis=1, count=dim).astype(np.float32) * 2 - 1
        agree = rows["agree"].to_numpy()
        scale = (1 / (np.sqrt(dim) * agree)).astype(np.float32)
        error = SPREAD * np.sqrt(np.maximum(0, 1 - agree ** 2) / agree ** 2 / max(1, dim - 1)) + 1e-6
        for r in range(0, len(rows), _TILE):
            for q in range(0, len(self.ids), _TILE):
                at, to = slice(r, r + _TILE), slice(q, q + _TILE)
                self._tile(ids[at], unit[at], signs[at] * scale[at, None], error[at, None].astype(np.float32), to)

    def _tile(self, ids: np.ndarray, unit: np.ndarray, codes: np.ndarray, error: np.ndarray, to: slice) -> None:
        estimate = codes @ self.turned[to].T
        mine = np.searchsorted(self.ids[to], ids)
        own = np.flatnonzero(self.ids[to][np.minimum(mine, len(self.ids[to]) - 1)] == ids)
        estimate[own, mine[own]] = -np.inf
        least = self.best[to, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(estimate - error, -self.k, axis=0)[-self.k])
        row, query = np.nonzero((estimate + error >= least) & (estimate > -np.inf))
        exact = np.concatenate([(unit[row[i:i + 65536]] * self.unit[to][query[i:i + 65536]]).sum(axis=1)
                                for i in range(0, len(row), 65536)] or [np.zeros(0)])
        n = len(self.best[to])
        query = np.concatenate([np.repeat(np.arange(n), self.k), query])
        score = np.concatenate([self.best[to].ravel(), exact])
        found = np.concatenate([self.found[to].ravel(), ids[row]])
        order = np.lexsort((found, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], np.arange(n))[query[order]]
        top = order[rank < self.k]
        self.best[to], self.found[to] = score[top].reshape(n, self.k), found[top].reshape(n, self.k)

    def result(self) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": np.repeat(self.ids, self.k), "vec_id": self.found.ravel(), "score": self.best.ravel()})
        return out[np.isfinite(out["score"])]


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``index`` for each of ``queries(vec_id, vector)``.

    ``index`` is read once per block of ``QUERY_BYTES`` of queries.
    """
    queries = saved(queries.filter(usable(F.col("vector"))).groupBy("vec_id")
                    .agg(F.min("vector").alias("vector")), "neighbour-queries")
    total = queries.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0] * 8
    blocks = max(1, -(-total // QUERY_BYTES))
    spark = index.sparkSession

    def nearest_to(block: pd.DataFrame) -> DataFrame:
        shipped = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            wanted = {dim: _Nearest(q, k) for dim, q in shipped.value.groupby(shipped.value["vector"].map(len))}
            for batch in batches:
                for dim, rows in batch.groupby(batch["vector"].map(len)):
                    if dim in wanted:
                        wanted[dim].add(rows)
            for nearest in wanted.values():
                yield nearest.result()

        return index.mapInPandas(scan, "query_id long, vec_id long, score double")

    found = [nearest_to(queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toPandas())
             for b in range(blocks)]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    index = saved(build_index(vectors), "neighbour-index")
    return search(index, vectors.filter(F.col("vec_id") % 50 == 0), k=5)
