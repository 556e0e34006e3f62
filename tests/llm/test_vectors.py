"""Vector searches against a comparison of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import neighbour_graph
from tillbook.llm.nearest import build_index, search_index
from tillbook.llm.top_scores import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score string, block string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors, a third of them copies of one."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 12)).astype(np.float32)
    matrix[::3] = matrix[0]
    return np.round(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), 3)


@pytest.fixture(scope="module")
def stored(spark, vectors):
    odd = [None, [], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12]
    rows = [(i, v.tolist(), "s", "b") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + 20 * i, v, "s", "b") for i, v in enumerate(odd)], SCHEMA)


def best(matrix, query, k, ids):
    scores = matrix @ matrix[query]
    order = [i for i in np.lexsort([ids, -scores]) if i != query][:k]
    return [(query, rank + 1, int(ids[i]), scores[i]) for rank, i in enumerate(order)]


def test_highest_scores_are_exact_with_ties_to_smaller_ids(stored, vectors):
    found = exact_top_k(stored.where("size(embedding) > 0"), F.col("vec_id") % 50 == 0, bins=64)
    whole = np.floor(vectors.astype(float) * 256)
    expected = [row for q in range(0, 900, 50) for row in best(whole, q, 5, np.arange(900))]
    assert sorted(map(tuple, found.collect())) == expected


def test_few_candidates_are_all_returned(spark, stored):
    few = stored.where("vec_id IN (0, 1, 50)")
    rows = exact_top_k(few.union(few.where("vec_id = 1")), F.col("vec_id") % 50 == 0).collect()
    assert sorted((r.query_id, r.vec_id) for r in rows) == [(0, 1), (0, 1), (0, 50), (50, 0), (50, 1), (50, 1)]
    assert exact_top_k(stored.limit(0), F.lit(True)).count() == 0
    # An empty vector counts as zeros.
    assert {r.score for r in exact_top_k(stored.where("vec_id IN (1, 1020)"), F.lit(True)).collect()} == {0}


def test_too_long_vectors_are_refused(spark):
    with pytest.raises(ValueError):
        exact_top_k(spark.createDataFrame([(1, [1e9], "s", "b"), (2, [1e9], "s", "b")], SCHEMA), F.lit(True))


def test_graph_search_finds_nearly_all_neighbours(stored, vectors):
    index = build_index(stored, shard_rows=300)
    assert index.count() == 3
    found = search_index(index, stored.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 900, 20):
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        expected = best(vectors.astype(float), q, 20, np.arange(900))
        assert [r.rank for r in rows] == list(range(1, 21)) and q not in {r.vec_id for r in rows}
        hits += len({r.vec_id for r in rows} & {e[2] for e in expected})
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert hits >= 0.95 * 20 * 45 and len(found) == 900
    assert build_index(stored.limit(0)).count() == 0


@pytest.mark.parametrize("clusters", [0, 40])
def test_the_largest_graphs_find_new_vectors_neighbours(clusters):
    """On a shard of the largest size, with queries that are not in it, over random and over clustered vectors."""
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=((1 << 14) + 200, 48))
    if clusters:
        matrix = rng.normal(size=(clusters, 48))[rng.integers(clusters, size=len(matrix))] + 0.3 * matrix
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    matrix, queries = matrix[:-200], matrix[-200:]
    graph = neighbour_graph.build(matrix, 32, 64, 1.2)
    assert neighbour_graph._reached(graph).all()
    found, _ = neighbour_graph.search(graph, queries, 128)
    true = np.argpartition(-queries @ matrix.T, 20, axis=1)[:, :20]
    assert np.mean([len(set(a[:20]) & set(b)) / 20 for a, b in zip(found.tolist(), true.tolist())]) >= 0.9


def test_longer_vectors_win_by_inner_product(spark):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(400, 8)) * rng.uniform(0.1, 5, size=(400, 1))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "s", "b") for i, v in enumerate(matrix)], SCHEMA)
    found = search_index(build_index(rows), rows.where("vec_id < 20"), k=5).collect()
    expected = {(q, e[2]) for q in range(20) for e in best(matrix.astype(float), q, 5, np.arange(400))}
    assert len({(r.query_id, r.vec_id) for r in found} & expected) >= 90
