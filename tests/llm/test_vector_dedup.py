"""Similar vectors against all pairs compared one by one."""

import numpy as np
import pytest

from rcflow.llm import vector_dedup
from rcflow.llm.vector_dedup import expected_recall, similar_vectors


def plain(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    label = np.arange(len(vectors))
    for _ in vectors:
        label = np.array([label[row].min() for row in near])
    return near.sum(1) - 1, label


@pytest.mark.parametrize("group", [1024, 9])
def test_links_and_groups(spark, monkeypatch, group):
    monkeypatch.setattr(vector_dedup, "_GROUP", group)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 12, 150)] + rng.normal(scale=0.08, size=(150, 16))
    vectors = np.concatenate((base, near, base[:5], base[:5], base[5:7] * 3)).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1e-30] * 16, [1.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 7) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: r for r in similar_vectors(table.repartition(5)).collect()}
    n_links, label = plain(vectors.astype(float), 0.9)
    assert len(got) == len(rows) + len(odd)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.97 * n_links.sum() <= found <= n_links.sum()
    assert all(got[i].n_links <= n_links[i] for i in range(len(rows)))
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    assert all(got[i].kept == (label[i] == i) for i in range(len(rows)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1000 + len(odd)))


def test_recall_and_small_tables(spark):
    assert expected_recall(0.9, 24, 10, 2.0) > 0.95 and expected_recall(0.0, 24, 10, 2.0) < 0.05
    schema = "vec_id long, embedding array<double>"
    assert similar_vectors(spark.createDataFrame([], schema)).collect() == []
    got = similar_vectors(spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [(0, 0, 0, True), (5, 1, 5, True), (5, 1, 5, True)]
