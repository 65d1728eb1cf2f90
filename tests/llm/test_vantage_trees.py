"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest

from tenantscope.llm import vantage_trees

SCHEMA = "vec_id long, embedding array<double>, id string, score int, rank int"


def brute(vectors, most):
    """vectors: (id, vector) with different ids. Scores are added up in the order of the components."""
    ids = np.array([k for k, _ in vectors])
    table = np.array([v for _, v in vectors], float)
    out = {}
    for query, vector in vectors:
        if query % 20 == 0:
            scores = np.zeros(len(ids))
            for k, x in enumerate(vector):
                scores += x * table[:, k]
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:most]
            out |= {(query, rank): (ids[k], scores[k]) for rank, k in enumerate(order, 1)}
    return out


def found(spark, rows, factor, most=20):
    table = spark.createDataFrame([(k, v, "x", 1, 2) for k, v in rows], SCHEMA).repartition(4)
    vectors, length, count = vantage_trees.usable(table, "vec_id", "embedding")
    queries = vectors.where("id % 20 = 0")
    answers = vantage_trees.nearest(spark, vectors, queries, length, count, most, factor).collect()
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in answers}
    assert len(got) == len(answers)
    return got


def clustered(rng, size, length):
    """Vectors around a few centres, of different lengths, with whole groups of equal ones and ties."""
    centres = rng.normal(size=(12, length)) * 3
    table = centres[rng.integers(12, size=size)] + rng.normal(size=(size, length))
    table[:size // 4] = table[0]
    table[size // 4:size // 3] = np.round(table[size // 4:size // 3])
    return [(int(k), v.tolist()) for k, v in zip(rng.permutation(size * 2)[:size] - size, table)]


@pytest.mark.parametrize(("size", "length"), [(1500, 5), (700, 40), (12, 3)])
def test_factor_one_is_exact(spark, monkeypatch, size, length):
    monkeypatch.setattr(vantage_trees, "SHARD_ROWS", 400)
    rows = clustered(np.random.default_rng(size), size, length)
    assert found(spark, rows, 1.0) == brute(rows, 20)


def test_queries_in_several_turns(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "TASK_QUERIES", 7)
    rows = clustered(np.random.default_rng(3), 600, 4)
    assert found(spark, rows, 1.0, 3) == brute(rows, 3)


def test_default_factor_finds_nearly_all(spark):
    """Unit vectors in random directions are the hardest: no branch is much nearer than another."""
    table = np.random.default_rng(9).normal(size=(4000, 64))
    rows = list(enumerate((table / np.linalg.norm(table, axis=1)[:, None]).tolist()))
    want, got = brute(rows, 20), found(spark, rows, vantage_trees.FACTOR)
    pairs = lambda answers: {(query, near) for (query, _), (near, _) in answers.items()}
    assert len(pairs(want) & pairs(got)) >= 0.97 * len(want) and len(got) == len(want)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (20, [-1.0, 0.0])]
    odd = [(0, [3.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
           (7, [float("inf"), 1.0]), (8, [9.0]), (9, []), (None, [7.0, 7.0]), (1, [2.0, 0.0]), (40, None)]
    assert found(spark, rows + odd, 1.0) == brute(rows, 20)
    assert found(spark, [(0, None)], 1.0) == {} and found(spark, [(0, [1.0])], 1.0) == {}
