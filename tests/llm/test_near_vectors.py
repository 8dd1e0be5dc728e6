"""Groups of near-duplicate embeddings against brute force."""

import numpy as np
import pytest

from oreglint.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, component string"


def table(spark, data, labels):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], c, "clash", "clash")
                                  for i, (v, c) in enumerate(zip(data, labels))], SCHEMA)


def brute(data, labels, least):
    """(vec_id, n_links, component_id, kept), with all pairs compared."""
    unit = [None if v is None or not len(v) or not np.isfinite(np.array(v, float)).all() or not np.any(v)
            else np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for v in data]
    n = len(data)
    near = [[j for j in range(n) if j != i and labels[i] is not None and labels[i] == labels[j] and unit[i] is not None and unit[j] is not None
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least] for i in range(n)]
    group = list(range(n))
    while True:
        after = [min([group[i], *(group[j] for j in near[i])]) for i in range(n)]
        if after == group:
            return [(i, len(near[i]), group[i], group[i] == i) for i in range(n)]
        group = after


def made(seed):
    """Vectors in clusters of different width, a chain of near ones, and copies."""
    rng = np.random.default_rng(seed)
    data = np.repeat(rng.normal(size=(20, 12)), 12, axis=0)
    data += rng.normal(size=data.shape) * np.repeat(rng.choice([0, 0.05, 0.15, 0.3], 20), 12)[:, None]
    turn = np.arange(60) * 0.19
    data[:60] = 0
    data[:60, 0], data[:60, 1] = np.cos(turn), np.sin(turn)
    data[100:130] = data[99] * np.linspace(1, 3, 30)[:, None]
    return data


ODD = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [0] * 12, [1, 2], [1e-30] * 12, [2e-30] * 12]


@pytest.mark.parametrize("seed, block", [(1, 1024), (2, 7), (3, 1)])
def test_groups(spark, monkeypatch, seed, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    data = [*made(seed), *ODD, made(seed)[70], made(seed)[70]]
    labels = [1 if i < 60 else [1, 1, 2, None][i * 7 % 4] for i in range(len(data) - len(ODD) - 2)] + [1] * (len(ODD) + 2)
    got = near_vectors.group_vectors(table(spark, data, labels), "vec_id", "embedding", "label", 0.98)
    assert sorted(map(tuple, got.collect())) == brute(data, labels, 0.98)


@pytest.mark.parametrize("data", [[], [None], [[1, 2]], [[0, 0], [0, 0]]])
def test_nothing_to_link(spark, data):
    got = near_vectors.group_vectors(table(spark, data, [1, 1]), "vec_id", "embedding", "label", 0.98)
    assert sorted(map(tuple, got.collect())) == [(i, 0, i, True) for i in range(len(data))]


def test_distant_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 10)
    rng = np.random.default_rng(4)
    centres = np.repeat(np.eye(16), 40, axis=0)
    known = near_vectors.distinct_vectors(table(spark, centres + rng.normal(size=centres.shape) * 0.01, [1] * len(centres)).selectExpr("vec_id", "cast(embedding as array<double>) vector", "label"))
    blocks = near_vectors.cut(near_vectors.grid_order(known, 0.2))
    n = blocks.count()
    assert n >= 64 and near_vectors.near_blocks(blocks, 0.2).count() < n * n / 6
