"""Hard negatives for contrastive training, found with cover trees.

For an anchor and one of its positives, a hard negative has another label and
an inner product inside a window below the positive's.  The largest inner
products are found in trees of nested balls: one more component gives all
candidates the same norm, so that a large inner product means a small angle.
On each level, farthest-first centres halve the radius of the balls below them,
and the angle to a centre, less or more the ball's radius, bounds the inner
products in it.  Balls outside a query's window are skipped with all that they
hold.  The others are visited best first while they can beat what was found, and
their vectors are compared exactly.

Candidates are dealt to trees of bounded size and queries to blocks of bounded
size.  One task searches one tree for one block; it keeps ``k`` results for each
query, so neither queries nor candidates ever meet in one place.

Defined results: rows without a label, and vectors that are null or hold a null
or non-finite component, take no part; vectors of different length are not
compared; zero vectors have inner product 0; rows that share an id are
candidates each, but never for their own id, and as an anchor the least of them
counts; an empty table gives no rows.  Inner products must fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from chatterlens.sources.store import saved

from chatterlens.sources.tables import read_table

TREE_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 14
LEAF_ROWS = 256
CHILDREN = 16
_NONE = np.iinfo(np.int64).min
_FOUND = "query_id long, part long, vec_id long, score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; in floating point where no sum can lose a unit."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class CoverTree:
    """Nested balls over the rows of ``vectors``; the last of each branch are leaves."""

    def __init__(self, vectors: np.ndarray):
        plain = vectors.astype(np.float64)
        squares = (plain * plain).sum(axis=1)
        self.norm = max(1.0, float(np.sqrt(squares.max())))
        self.points = np.column_stack([plain, np.sqrt(np.maximum(0, self.norm ** 2 - squares))]) / self.norm
        self.levels, self.leaves = [], []
        level = [(0, *ball) for ball in self._cover(np.arange(len(vectors)), 1)]
        while level:
            parents, centres, radii, members = zip(*level)
            leaf, below = np.full(len(level), -1), []
            for i, rows in enumerate(members):
                if len(rows) <= LEAF_ROWS or radii[i] == 0:
                    leaf[i] = len(self.leaves)
                    self.leaves.append(rows)
                else:
                    below += [(i, *ball) for ball in self._cover(rows, CHILDREN)]
            self.levels.append((np.array(parents), self.points[list(centres), :-1], np.array(radii), leaf))
            level = below

    def _cover(self, rows: np.ndarray, most: int) -> list[tuple]:
        """Balls ``(centre, radius, rows)`` around rows far from each other, until half the radius or ``most`` of them."""
        centres, owner = [rows[0]], np.zeros(len(rows), dtype=np.int64)
        near = self.points[rows] @ self.points[rows[0]]
        enough = np.cos(np.arccos(np.clip(near.min(), -1, 1)) / 2)
        while len(centres) < most and near.min() < enough:
            centres.append(rows[near.argmin()])
            closer = self.points[rows] @ self.points[centres[-1]]
            owner[closer > near] = len(centres) - 1
            near = np.maximum(near, closer)
        same = (self.points[rows] == self.points[rows[0]]).all()
        return [(c, 0.0 if same else float(np.arccos(np.clip(near[owner == i].min(), -1, 1))) + 1e-7, rows[owner == i])
                for i, c in enumerate(centres) if (owner == i).any()]

    def bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each query in each leaf; leaves that no window meets are left at minus infinity."""
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
        unit, scale = queries / np.maximum(length, 1e-300), length * self.norm
        slack = 1 + 1e-7 * scale
        least = np.full((len(queries), len(self.leaves)), np.inf)
        most = np.full((len(queries), len(self.leaves)), -np.inf)
        met = np.ones(1, dtype=bool)
        for parents, centres, radii, leaf in self.levels:
            open_ = np.flatnonzero(met[parents])
            angle = np.arccos(np.clip(unit @ centres[open_].T, -1, 1))
            upper = scale * np.cos(np.maximum(0, angle - radii[open_])) + slack
            lower = scale * np.cos(np.minimum(np.pi, angle + radii[open_])) - slack
            meets = ((upper >= low[:, None]) & (lower <= high[:, None])).any(axis=0)
            ends = meets & (leaf[open_] >= 0)
            least[:, leaf[open_][ends]], most[:, leaf[open_][ends]] = lower[:, ends], upper[:, ends]
            met = np.zeros(len(parents), dtype=bool)
            met[open_[meets]] = True
        return least, most


def search_tree(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each query: greatest inner product inside the window, ties to the smaller id."""
    vectors, wanted = np.stack(rows["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own, label, same = (queries[c].to_numpy() for c in ("query_id", "label", "same_label"))
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    tree = CoverTree(vectors)
    least, most = tree.bounds(wanted, low, high)
    best, found = np.full((len(queries), k), _NONE), np.zeros((len(queries), k), dtype=np.int64)

    def visit(leaf: int, q: np.ndarray) -> None:
        q = q[(most[q, leaf] >= np.maximum(low[q], best[q, -1])) & (least[q, leaf] <= high[q])]
        for i in range(0, len(tree.leaves[leaf]) if len(q) else 0, 4 * LEAF_ROWS):  # a leaf of equal vectors may be large
            part = tree.leaves[leaf][i:i + 4 * LEAF_ROWS]
            score = products(wanted[q], vectors[part])
            a, b = np.nonzero((score >= np.maximum(low[q], best[q, -1])[:, None]) & (score <= high[q, None]))
            fits = (own[q[a]] != ids[part[b]]) & ((label[q[a]] == labels[part[b]]) == same[q[a]])
            a, b = a[fits], b[fits]
            if len(a):
                _keep_best(best, found, q, a, score[a, b], ids[part[b]])

    first = most.argmax(axis=1)
    for leaf in np.unique(first):  # each query's own best leaf sets what others have to beat
        visit(leaf, np.flatnonzero(first == leaf))
    for leaf in np.argsort(-most.max(axis=0)):
        visit(leaf, np.flatnonzero(first != leaf))
    full = best > _NONE
    return pd.DataFrame({"query_id": np.repeat(own, k), "part": np.repeat(queries["part"].to_numpy(), k),
                         "vec_id": found.ravel(), "score": best.ravel()})[full.ravel()]


def _keep_best(best: np.ndarray, found: np.ndarray, q: np.ndarray, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
    """Merge new scores, of the queries ``q[at]``, into these queries' ``k`` best."""
    k = best.shape[1]
    changed, at = np.unique(at, return_inverse=True)
    q = q[changed]
    at = np.concatenate([np.repeat(np.arange(len(q)), k), at])
    score, ids = np.concatenate([best[q].ravel(), score]), np.concatenate([found[q].ravel(), ids])
    order = np.lexsort((ids, -score.astype(np.float64), at)) if abs(score).max() < 2 ** 53 else np.lexsort((ids, ~score, at))
    rank = np.arange(len(order)) - np.searchsorted(at[order], np.arange(len(q)))[at[order]]
    top = order[rank < k]
    best[q], found[q] = score[top].reshape(-1, k), ids[top].reshape(-1, k)


def search(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, part, rank, vec_id, score)``: for each query the ``k`` candidates of greatest inner product in its window.

    ``candidates`` has ``vec_id``, ``label`` and ``vector`` (whole numbers);
    ``queries`` also has ``query_id`` and ``part`` (its key), ``low`` and
    ``high`` (the window, both ends included) and ``same_label``: whether a
    result must have the query's label or another.  Pass written tables.
    """
    trees = max(candidates.sparkSession.sparkContext.defaultParallelism, -(-candidates.count() // TREE_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"), every(blocks).alias("block"))
    right = queries.select("*", F.pmod(F.xxhash64("query_id", "part"), F.lit(blocks)).cast("int").alias("block"), every(trees).alias("tree"))

    def search_part(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        by_length = dict(list(asked.groupby(asked["vector"].map(len)))) if len(asked) else {}
        found = [search_tree(some, by_length[n], k) for n, some in rows.groupby(rows["vector"].map(len)) if n in by_length] if len(rows) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "part": [], "vec_id": [], "score": []}, dtype=np.int64)

    found = left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInPandas(search_part, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "part", "rank", "vec_id", "score")


def _percent(score: Column, percent: int) -> Column:
    """``percent`` % of a whole number, rounded down."""
    scaled = score * percent
    return F.call_function("div", scaled - F.pmod(scaled, F.lit(100)), F.lit(100))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers).  An
    anchor's positives are the rows of its label with the greatest inner
    product; a negative's lies between the two percentages of the positive's.
    """
    vectors = saved(vectors, "negatives-vectors")
    anchors = vectors.filter(is_anchor).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("label", "vector")).alias("a")).select("query_id", "a.*")
    anchors = saved(anchors, "negatives-anchors")
    any_score = {"low": F.lit(_NONE + 1), "high": F.lit(-(_NONE + 1))}
    first = anchors.withColumns({"part": F.lit(0).cast("long"), "same_label": F.lit(True), **any_score})
    near = saved(search(vectors, first, positives), "negatives-positives")
    pairs = near.groupBy("query_id", F.col("vec_id").alias("part")).agg(F.max("score").alias("positive_score"))
    # 30 % rounded up is -30 % rounded down, negated.
    windows = anchors.join(pairs, "query_id").withColumns({
        "low": -_percent(-F.col("positive_score"), window[0]), "high": _percent(F.col("positive_score"), window[1]), "same_label": F.lit(False)}).filter("low <= high")
    windows = saved(windows.drop("positive_score"), "negatives-windows")
    return search(vectors, windows, negatives).join(pairs, ["query_id", "part"]).select(
        F.col("query_id").alias("anchor_id"), F.col("part").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def finite(vector: Column) -> Column:
    """Not null and without a null or non-finite component."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row's label is moved on by one, so that labels are not quite clean."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).filter(F.col("label").isNotNull() & finite(F.col("vector")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    whole = F.transform("vector", lambda x: F.floor(x * 256))
    return mine(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
