"""Language model scores against plain counting, and on text that the model should find likely."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oreglint.llm import language_model as lm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("known", [1 << 18, 6])
def test_base_scores_and_counts(spark, monkeypatch, known):
    monkeypatch.setattr(lm, "KNOWN_WORDS", known)
    texts = [None, "", " \n", "The the a\x0bB É É é", "x" * 50_000, "a b " * 3000, "rare words here", "the the", "unseen thing"] + ["the same old a"] * 30
    rows = [(i, t, i != 8, 7) for i, t in enumerate(texts)]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, n long").repartition(3), F.col("learn")).collect()
    count = Counter(w for _, t, learn, _ in rows if learn for w in tokens(t))
    total = sum(count.values())
    assert len(got) == len(rows)
    for r in got:
        words = tokens(texts[r.doc_id])
        want = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(want, rel=1e-9) and r.score < 0


def test_order_of_words_is_learned(spark):
    rng = np.random.default_rng(2)
    follow = {w: rng.permutation(20)[:3] for w in range(20)}

    def text(n=120):
        w, out = 0, []
        for _ in range(n):
            w = int(rng.choice(follow[w]))
            out.append(f"w{w}")
        return out

    made = [text() for _ in range(400)]
    rows = [(i, " ".join(t), i >= 40) for i, t in enumerate(made)] + [(1000 + i, " ".join(rng.permutation(t)), False) for i, t in enumerate(made[:40])]
    got = {r.doc_id: r for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    for i in range(40):
        assert got[i].score > 0.7 * got[i].base_score and got[i].score > got[1000 + i].score


@pytest.mark.parametrize("known, bits", [(1 << 18, 1 << 26), (6, 1 << 26), (6, 1 << 16)])
def test_pairs_of_rare_words_count(spark, monkeypatch, known, bits):
    """Against plain counting, also with rare words that aren't broadcast and a filter of many parts."""
    monkeypatch.setattr(lm, "KNOWN_WORDS", known)
    monkeypatch.setattr(lm, "FILTER_BITS", bits)
    monkeypatch.setattr(lm, "_SLICE_BITS", bits // lm.SLICES)
    monkeypatch.setattr(lm, "HASHES", 16)
    monkeypatch.setattr(lm, "PARTS_AT_ONCE", 1)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 40) % 9000) for _ in range(150)]
    rows = [(i, t, i >= 30) for i, t in enumerate([*texts[:20], *texts[40:50], *texts[20:]])]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3), F.col("learn")).collect()
    count, pairs = Counter(), Counter()
    for _, t, learn in rows:
        if learn:
            count.update(tokens(t))
            pairs.update(zip([None, *tokens(t)], tokens(t)))
    smooth = sum(count.values()) + 0.1 * (len(count) + 1)
    typical = lambda n: 1.5 * 2 ** (n.bit_length() - 1) - 0.5 if n else 0
    assert len(got) == len(rows)
    off = []
    for r in got:
        words = tokens(rows[r.doc_id][1])
        want = sum(math.log10((typical(pairs[a, b]) + lm.PRIOR * (count[b] + 0.1) / smooth) / (count[a] + lm.PRIOR)) for a, b in zip([None, *words], words))
        off.append(abs(r.score - want))
    # The filter may take a pair for seen now and then.
    assert np.median(off) < 1e-6 and np.mean(np.array(off) < 1e-6) > 0.8


def test_quantised_counts_come_back(spark):
    rng = np.random.default_rng(0)
    pair = rng.choice(1 << 24, 5000, replace=False)
    level = rng.integers(1, 12, 5000)
    bits = np.zeros(lm.FILTER_BITS, bool)
    for step in range(1, 12):
        held = pair[level >= step]
        bits[lm.slice_of(held) // (65536 // lm.SLICES) * (lm.FILTER_BITS // lm.SLICES) + lm.filter_bits(held, np.full(len(held), step))] = True
    packed = np.packbits(bits, bitorder="little")
    assert np.mean(lm.quantised_counts(packed, pair, 1) == lm.typical_count(level)) > 0.99


def test_no_rows_and_no_training_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(none, F.lit(True)).count() == 0
    one = lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens, one.base_score) == (3, 0, 0, 0.0)
