"""Quality scores: held-out accuracy on made-up documents, and what co-training adds."""

import numpy as np
from pyspark.sql import functions as F

from oreglint.llm import quality


def made_documents(n):
    """Plain sentences, and junk of three kinds made up for the test."""
    rng = np.random.default_rng(8)
    parts = ["ar", "el", "ti", "on", "mu", "sé", "ko", "da"]

    def words(k):
        return ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(k)]

    rows = []
    for i in range(n):
        w, kind = words(int(rng.integers(20, 120))), i % 9
        if kind == 0:
            text = " | ".join(w)
        elif kind == 1:
            text = " ".join(x + "###" for x in w)
        elif kind == 2:
            text = " ".join(x for x in w[:6] for _ in range(12))
        else:
            text = ". ".join(" ".join(w[k: k + 9]).capitalize() for k in range(0, len(w), 9)) + ".\n"
        rows.append((i, text, "de", f"s{i % 7}", int(kind > 2)))
    return rows


def test_held_out_documents(spark):
    rows = made_documents(900)
    odd = [(9000, None, None, None), (9001, "", "de", ""), (9002, "Ar el ti. " * 20_000, "de", "s1")]
    docs = spark.createDataFrame([(*r[:4], 1) for r in rows] + [(*r, 1) for r in odd], "doc_id long, text string, lang string, source string, quality int").repartition(4)
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 2] + [(9000, None)], "doc_id long, quality int")
    got = {r.doc_id: r.quality_score for r in quality.score_documents(docs, labels, F.lit(True)).collect()}
    assert len(got) == 903 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[r[0]] >= 0.5) == r[4] for r in rows if r[0] % 2 == 0]) > 0.97


def test_pseudo_labels_teach_the_other_view():
    rng = np.random.default_rng(1)
    y = rng.integers(0, 2, 4000)
    strong = np.column_stack([3 * y + rng.normal(size=4000), rng.normal(size=(4000, 3))])
    weak = np.column_stack([1.5 * y + rng.normal(size=4000), rng.normal(size=(4000, 30))])
    shown = np.where(np.arange(4000) < 60, y, -1)
    before, after = (quality.co_train([strong, weak], shown, rounds) for rounds in (0, 4))
    right = [np.mean((m.metadata.log_odds(weak[60:]) > 0) == y[60:]) for m in (before, after)]
    assert right[1] > right[0] + 0.02
    assert np.mean((after.score(strong[60:], weak[60:]) > 0.5) == y[60:]) > 0.9


def test_missing_classes_and_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x", "y")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.score_documents(docs, labels, F.lit(True)).first().quality_score == 1
    assert quality.score_documents(docs.limit(0), labels, F.lit(True)).count() == 0
