"""Toxic spans: the field's passes against enumeration, and held-out accuracy on made-up documents."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from oreglint.llm import toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    emission, pairs, first = rng.normal(size=(3, 5)), rng.normal(size=(2, 2)), rng.normal(size=2)
    size = [5, 3, 1]
    filled = np.arange(5) < np.array(size)[:, None]
    got = toxicity.marginals(np.where(filled, emission, 0), filled, pairs, first)
    for i, n in enumerate(size):
        weight, hits = 0.0, np.zeros(n)
        for y in product((0, 1), repeat=n):
            w = np.exp(first[y[0]] + sum(emission[i, t] * y[t] for t in range(n)) + sum(pairs[a, b] for a, b in zip(y, y[1:])))
            weight, hits = weight + w, hits + w * np.array(y)
        np.testing.assert_allclose(got[i, :n], hits / weight, rtol=1e-9)


def made_documents(n):
    """Random words; toxic documents also hold words with two made-up beginnings."""
    rng = np.random.default_rng(4)
    parts = ["ar", "el", "ti", "on", "mu", "sé", "ko", "da"]
    word = lambda: "".join(rng.choice(parts, rng.integers(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.integers(5, 80))], int(i % 4 == 0)
        for _ in range(toxic * rng.integers(1, 4)):
            words.insert(rng.integers(0, len(words)), str(rng.choice(["grumpf", "Zwackel"])) + word())
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents_and_spans(spark):
    rows = made_documents(700)
    odd = [(9000, None, 0), (9001, "", 0), (9002, " \n", 1), (9003, "arel " * 60_000, 0), (9004, "mu " * 30_000 + "grumpfti " + "on " * 10, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id long, text string, toxic string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows + odd], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == 705 and all(0 <= r.toxicity.score <= 1 for r in got.values())
    right = [(got[i].toxicity.score >= 0.5) == y for i, _, y in rows if i % 5 == 0]
    assert np.mean(right) > 0.97
    assert max(got[i].toxicity.score for i in (9000, 9001, 9002, 9003)) < 0.5 < got[9004].toxicity.score
    assert [(s.start, s.end) for s in got[9004].toxicity.spans] == [(90_000, 90_008)]
    for i, text, y in rows[::20]:
        for s in got[i].toxicity.spans:
            assert text[s.start:s.end].lower().startswith(("grumpf", "zwackel"))


def test_toxic_words_of_a_language_with_few_labels(spark):
    """Made-up texts: a second language has four toxic documents, and its toxic beginning occurs in clean ones too."""
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(["çi", "lé", "ro", "va", "nu", "pè", "zo", "fa"], rng.integers(1, 4)))
    rows = made_documents(400)
    for i in range(44):
        words, toxic = [word() for _ in range(150)], int(i < 4)
        for _ in range(9 if toxic else i % 8 == 0):
            words.insert(rng.integers(0, len(words)), "bélum" + word())
        text = " ".join(words)
        rows.append((1000 + i, text.upper() if i % 2 else text, toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity.score for r in toxicity.score_documents(docs, labels, F.lit(True)).collect()}
    found = {i for i in range(1000, 1044) if got[i] >= 0.5}
    assert {1000, 1001, 1002, 1003} <= found <= {i for i, t, _ in rows if "bélum" in t.lower()}


def test_lower_case_keeps_places():
    text = "ÉTÉ İẞ Σ \u212a Ж\ud800 Ab"
    got = toxicity.lower_case(toxicity.encode(text)).decode("utf-8", "surrogatepass")
    assert got == "été İẞ σ \u212a ж\ud800 ab"


def test_missing_classes_and_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert [r.toxicity.score for r in toxicity.score_documents(docs, labels, F.lit(True)).collect()] == [0, 0]
    assert toxicity.score_documents(docs.limit(0), labels, F.lit(True)).count() == 0
