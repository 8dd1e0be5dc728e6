"""Results don't depend on the size of a lexicon or universe, on freed models, or on constant columns."""

import datetime as dt
import random

import numpy as np
import pytest

from oreglint.operators import models, scoring, texts


@pytest.mark.parametrize("whole_words", [False, True])
@pytest.mark.parametrize("n", [100, 2000, 20_000])
def test_phrase_scores_at_every_lexicon_size(spark, n, whole_words):
    rng = random.Random(n)
    phrases = sorted({"".join(rng.choice("abcde") for _ in range(rng.randrange(2, 9))) for _ in range(4 * n)})[:n]
    entries = [(rng.choice(list(scoring.CATEGORY_COLUMNS)), p, rng.choice([-0.4, -0.05, 0.25, 0.3])) for p in phrases]
    rows = [(None if i % 5 == 0 else dt.datetime(2024, 1, i), " ".join(rng.sample(phrases, 3)).upper() + "x") for i in range(1, 20)]
    rows += [(None, None), (None, ""), rows[4], rows[4]]
    got = scoring.score_texts(spark.createDataFrame(rows, "timestamp timestamp, text string"),
                              spark.createDataFrame(entries, "category string, phrase string, weight double"), whole_words=whole_words).collect()
    assert len(got) == len(rows)
    for r in got:
        low = (r.text or "").lower()
        hits = [(c, w) for c, p, w in entries if (f" {p} " in f" {low} " if whole_words else p in low)]
        for category, (column, (least, most)) in scoring.CATEGORY_COLUMNS.items():
            want = sum(w for c, w in hits if c == category)
            want = max(want, least) if most is None else min(max(want, least), most)
            assert r[column] == pytest.approx(want, abs=1e-9)
        if low:
            up, down = (np.exp(sum(w * sign > 0 for _, w in hits)) for sign in (1, -1))
            assert r.positive == pytest.approx(up / (up + down + np.e))


@pytest.mark.parametrize("n", [100, 5000])
@pytest.mark.parametrize("whole_words", [False, True])
def test_tickers_at_every_universe_size(spark, n, whole_words):
    codes = [f"T{i:05d}" for i in range(n)]
    rows = [(0, "about t00042 and T00007."), (1, "xT00003x"), (2, None), (3, "none")]
    tagged = texts.tag_tickers(spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame([(c,) for c in codes], "ticker string"), ["id"], whole_words=whole_words)
    assert {r.id: r.ticker for r in tagged.collect()} == {0: "T00007", 1: "SECTOR" if whole_words else "T00003", 2: "SECTOR", 3: "SECTOR"}


def test_each_result_comes_from_its_own_model(spark):
    class Fixed:
        def __init__(self, value):
            self.value = value

        def predict_logits(self, batch):
            return [[self.value, 0.0, 0.0]] * len(batch)

    rows = spark.createDataFrame([("a text",)], "text string").coalesce(1)
    for value in range(12):
        got = scoring.classify_sentiment(rows, lambda value=value: Fixed(float(value))).first()
        assert got.positive == pytest.approx(np.exp(value) / (np.exp(value) + 2))


@pytest.mark.parametrize("value", [0.1, 0.7, 5e6])
def test_constant_columns_have_scale_one(value):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=400), np.full(400, value)])
    y = 2 * x[:, 0] + 1
    parts = [models.r_factor(models.design(a, b)) for a, b in zip(np.split(x, 8), np.split(y, 8))]
    fit = models.solve_r(models.r_factor(np.vstack(parts)), 2, 400)
    assert fit["scale"][1] == 1 and fit["scale"][0] == pytest.approx(x[:, 0].std())
    later = (np.array([0.5, value * 1.1]) - fit["mean"]) / fit["scale"]
    assert fit["intercept"] + later @ fit["coef"] == pytest.approx(2.0, abs=1e-6)
