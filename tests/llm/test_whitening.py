"""Whitened embeddings against plain covariances in whole numbers."""

from fractions import Fraction

import numpy as np
import pytest

from tenantscope.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, id string, vector int, place int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", 1, 2) for k, v in enumerate(vectors)], SCHEMA)


def exact_covariances(vectors):
    steps = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors]
    n, size = len(steps), len(steps[0])
    means = [Fraction(sum(s[d] for s in steps), n) for d in range(size)]
    centred = [[s[d] - means[d] for d in range(size)] for s in steps]
    out = [[sum(c[a] * c[b] for c in centred) / n for b in range(size)] for a in range(size)]
    return n, centred, out


def whitened(spark, vectors, most=32):
    rows, length = whitening.usable(table(spark, vectors).repartition(3), "vec_id", "embedding")
    found = whitening.fit(rows, length, most)
    return found, {r["id"]: r for r in whitening.whiten(rows, found).collect()}


@pytest.mark.parametrize("scale", [1.0, 3e8])
def test_components_match_plain_covariances(spark, scale):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) * scale + 3).tolist()
    vectors += vectors[:7]
    n, centred, covariances = exact_covariances(vectors)
    found, rows = whitened(spark, vectors, 4)
    values = np.linalg.eigvalsh(np.array(covariances, float))[::-1]
    assert found.rows == n and found.weights.shape == (6, 4)
    assert found.explained == pytest.approx(values[:4] / values.sum(), rel=1e-10)
    assert found.identity_error < 1e-9
    for k, row in rows.items():
        assert row["deviation"] == sum((n * c) ** 2 for c in centred[k])
        assert row["whitened"] == pytest.approx(np.array(centred[k], float) @ found.weights, abs=1e-9)
    # Directions are those of the covariances.
    directions = found.weights * np.sqrt(values[:4])
    assert np.allclose(np.array(covariances, float) @ directions, directions * values[:4], rtol=1e-9, atol=values[0] * 1e-10)


def test_odd_vectors_are_left_out(spark):
    good = [[0.5, 1.0], [1.5, -1.0], [0.25, 3.0], [0.25, 3.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [1.0], [1e30, 0.0]]
    found, rows = whitened(spark, good + odd)
    assert found.rows == 4 and set(rows) == {0, 1, 2, 3}
    assert rows[2]["whitened"] == rows[3]["whitened"]


def test_components_without_variance_are_left_out(spark):
    found, rows = whitened(spark, [[1.0, 2.0, 7.0], [2.0, 4.0, 7.0], [3.0, 6.0, 7.0]])
    assert found.weights.shape == (3, 1) and len(rows[0]["whitened"]) == 1
    found, rows = whitened(spark, [[1.0, 2.0]] * 3)
    assert found.weights.shape == (2, 0) and rows[1]["whitened"] == [] and rows[1]["deviation"] == 0


def test_query_over_tables(spark, scratch_dir):
    rng = np.random.default_rng(1)
    table(spark, rng.normal(size=(50, 40)).tolist()).write.parquet(f"{scratch_dir}/a/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, f"{scratch_dir}/a").collect()
    assert len(rows) == 50 * 32 and {r["component"] for r in rows} == set(range(1, 33))
    assert {(r["n"], type(r["deviation"])) for r in rows} == {(50, int)} and rows[0]["identity_error"] < 1e-4
    table(spark, [None]).write.parquet(f"{scratch_dir}/b/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{scratch_dir}/b").count() == 0
