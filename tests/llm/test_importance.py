"""Importance resampling against a plain computation of every feature, weight and rank."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from oreglint.llm import importance

SCHEMA = "doc_id long, text string, rank string, score string"
TARGET = ["Copper mining output rises", "copper  MINING", None, ""]


def plain(docs, target, percent, least):
    """The draw as its definition says, text by text."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [zlib.crc32(" ".join(words[i: i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    own = {i: features(text) for i, text in docs}
    source, wanted = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = source.total(), wanted.total()
    rows = []
    for i, (n_words, found) in own.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[: percent * len(able) // 100], 1):
        r[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def documents():
    words = "Copper mining gold _under_score état ÉTAT 1984 x-ray 铜 rises".split()
    texts = [" ".join(words[(i * j + i) % len(words)] for j in range(i % 50)) for i in range(200)]
    return list(enumerate([*texts, None, "", " \t", "İstanbul K", "word" * 5000, "two\nlines " * 3000]))


@pytest.mark.parametrize("piece", [1 << 18, 40])
def test_draw(spark, monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    docs = documents()
    made = spark.createDataFrame([(i, text, "clash", "clash") for i, text in docs], SCHEMA).repartition(5)
    got = importance.draw(made, spark.createDataFrame([(t,) for t in TARGET], "text string"), percent=20)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(docs, TARGET, 20, 20)


def test_empty_tables_and_rows_without_an_id(spark):
    nothing = spark.createDataFrame([], "text string")
    assert importance.draw(spark.createDataFrame([], SCHEMA), nothing).count() == 0
    rows = [(None, "a " * 30, "", ""), (1, "a " * 30, "", ""), (1, "a " * 30, "", "")]
    got = importance.draw(spark.createDataFrame(rows, SCHEMA), nothing, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 1), (1, 2)]
