"""Hard negatives against a search of all pairs, on made-up vectors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatterlens.llm import hard_negatives


def plain_search(rows, queries, k):
    found = []
    for q in queries:
        fits = [(-int(np.dot(q["vector"], v)), i) for i, label, v in rows
                if i != q["query_id"] and (label == q["label"]) == q["same_label"] and q["low"] <= int(np.dot(q["vector"], v)) <= q["high"]]
        found += [(q["query_id"], q["part"], i, -s) for s, i in sorted(fits)[:k]]
    return sorted(found)


def clustered(rng, n, dim, spread):
    centres = rng.normal(0, 200, (8, dim))
    return (centres[rng.integers(0, 8, n)] + rng.normal(0, spread, (n, dim))).astype(np.int64)


@pytest.mark.parametrize("spread", [0, 1, 40, 4000])
def test_a_tree_finds_what_a_full_search_finds(spread):
    rng = np.random.default_rng(spread)
    vectors = np.concatenate([clustered(rng, 3000, 12, spread), np.zeros((3, 12), dtype=np.int64)])
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors)]
    queries = []
    for i in range(0, 3003, 91):
        mid = int(np.dot(vectors[i], vectors[rng.integers(0, 3003)]))
        for part, (low, high) in enumerate([(-2 ** 62, 2 ** 62), (mid // 2, mid), (mid, mid), (mid, mid + 10 ** 5)]):
            queries.append({"query_id": i, "part": part, "vector": vectors[i], "label": rows[i][1], "same_label": part % 2 == 0, "low": low, "high": high})
    found = hard_negatives.search_tree(pd.DataFrame(rows, columns=["vec_id", "label", "vector"]), pd.DataFrame(queries), 7)
    assert sorted(found.itertuples(index=False, name=None)) == plain_search(rows, queries, 7)


def test_close_clusters_leave_most_balls_unvisited():
    rng = np.random.default_rng(5)
    tree = hard_negatives.CoverTree(clustered(rng, 6000, 12, 3))
    query = tree.points[:1, :-1] * tree.norm
    own = float((query @ query.T)[0, 0])
    _, most = tree.bounds(query, np.array([0.98 * own]), np.array([np.inf]))
    assert np.isfinite(most).sum() < len(tree.leaves) / 3
    assert sorted(np.concatenate(tree.leaves)) == list(range(6000))


def test_products_beyond_floating_point_are_exact():
    a = np.array([[2 ** 31 + 1, 1], [3, -2 ** 30]], dtype=np.int64)
    assert hard_negatives.products(a, a).tolist() == [[int(x[0]) * int(y[0]) + int(x[1]) * int(y[1]) for y in a] for x in a]


def test_mined_negatives_lie_in_the_window_of_their_positive(table, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), [int(x) for x in v]) for i, v in enumerate(clustered(rng, 300, 6, 90))]
    rows += [(300, 1, [5, 5]), (301, 1, [4, 4]), (302, 2, [3, 3]), (303, 0, [0, 0])]  # another length
    found = hard_negatives.mine(table(rows, "vec_id long, label long, vector array<long>"), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = []
    for i, label, v in rows[::10]:
        score = lambda j: int(np.dot(v, rows[j][2]))
        others = [j for j, _, w in rows if j != i and len(w) == len(v)]
        for p in sorted((j for j in others if rows[j][1] == label), key=lambda j: (-score(j), j))[:3]:
            fits = [j for j in others if rows[j][1] != label and 30 * score(p) <= 100 * score(j) <= 90 * score(p)]
            expected += [(i, p, r + 1, j, score(p), score(j)) for r, j in enumerate(sorted(fits, key=lambda j: (-score(j), j))[:4])]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_unusable_vectors_take_no_part(spark, table, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (3, None, [0.5, 0.0]), (4, 2, None), (5, 2, [nan, 0.0]),
            (6, 2, [0.5, None]), (8, 2, [inf, 0.0]), (9, 2, []), (10, 2, [0.5, 0.0])]
    table(rows, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit(1)).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = hard_negatives.hard_negatives_job(spark, str(tmp_path)).collect()  # the label of 0 becomes 2
    assert sorted(map(tuple, found)) == []
    table([r for r in rows if r[0]] + [(100, 1, [1.0, 0.0])], "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/more/embeddings.parquet")
    found = hard_negatives.hard_negatives_job(spark, f"{tmp_path}/more").collect()
    assert sorted(map(tuple, found)) == [(100, 1, 1, 2, 65536, 32768), (100, 1, 2, 10, 65536, 32768)]
