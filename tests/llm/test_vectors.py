"""Vector searches against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from oreglint.llm import neighbours, top_k, vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, data, start=0):
    return spark.createDataFrame([(start + i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(data)], SCHEMA)


def made(seed, n, width):
    rng = np.random.default_rng(seed)
    data = rng.normal(size=(n, width)).astype(np.float32)
    data[n // 2: n // 2 + n // 4] = data[0]
    data[-9:-3] = data[5]
    return data


ODD = [None, [], [None, 1, 1, 1, 1, 1], [float("nan")] * 6, [float("inf")] * 6, [1, 2]]


def brute(data, queries, k, score):
    out = []
    for q in queries:
        order = sorted((-score(data[q], data[j]), j) for j in range(len(data)) if j != q)[:k]
        out += [(q, r + 1, j, -s) for r, (s, j) in enumerate(order)]
    return out


@pytest.mark.parametrize("n, broadcast", [(160, 1 << 26), (300, 0), (3, 1 << 26)])
def test_exact_top_k(spark, monkeypatch, n, broadcast):
    monkeypatch.setattr(vectors, "BROADCAST_BYTES", broadcast)
    data = made(n, n, 6) if n > 20 else np.eye(3, 6, dtype=np.float32)
    whole = np.floor(data.astype(np.float64) * 256).astype(np.int64)
    rows = top_k.quantised(table(spark, [*data, *ODD]), "vec_id", "embedding", 256)
    got = top_k.search(rows, F.col("vec_id") % 5 == 0, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute(whole, range(0, n, 5), 5, lambda a, b: int(a @ b))


def test_nothing_to_search(spark):
    for data in ([], [None]):
        assert top_k.search(top_k.quantised(table(spark, data), "vec_id", "embedding", 256), F.lit(True), 5).count() == 0


def cosine(a, b):
    a, b = a.astype(np.float64), b.astype(np.float64)
    return float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))


def test_nearest_neighbours_reach_the_wanted_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 150)
    data = made(3, 1500, 12)
    rows = vectors.usable(table(spark, [*data, *ODD, [0] * 12]), "vec_id", "embedding")
    got = neighbours.search(rows, F.col("vec_id") % 25 == 0, 5).collect()
    want = brute(data, range(0, 1500, 25), 5, cosine)
    scores = {}
    for q, _, _, s in want:
        scores.setdefault(q, []).append(s)
    assert len(got) == len(want)
    for r in got:
        assert r.score == pytest.approx(cosine(data[r.query_id], data[r.vec_id]), abs=1e-12) and r.query_id != r.vec_id
    hits = sum(r.score >= min(scores[r.query_id]) - 1e-12 for r in got)
    assert hits >= 0.9 * len(want)
    copies = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 750]
    assert copies == [0, 751, 752, 753, 754]


def test_few_or_no_vectors(spark):
    for data, n in (([], 0), ([None, [0, 0]], 0), ([[1, 2]], 0), ([[1, 2], [2, 4], [-1, 0]], 6)):
        assert neighbours.search(vectors.usable(table(spark, data), "vec_id", "embedding"), F.lit(True), 5).count() == n


def test_numbering_query_blocks_moves_only_their_ids(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BROADCAST_BYTES", 0)
    blocks = spark.createDataFrame([(i, 1, b"i", b"d") for i in range(5)], "block long, n int, ids binary, data binary")
    pairs = vectors.each_pair(blocks, blocks)
    assert sorted((r.block, r.q_block) for r in pairs.collect()) == [(i, j) for i in range(5) for j in range(5)]
    assert re.search(r"FileScan parquet \[q_block#\d+L?\]", pairs._jdf.queryExecution().executedPlan().toString())
