"""Near-duplicate groups against comparing all pairs."""

import re

import numpy as np
import pytest

from oreglint.llm import near_duplicates as near


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_documents(docs).collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("seed, longest", [(0, 14), (1, 60), (2, 300)])
def test_groups_equal_comparing_all_pairs(spark, seed, longest):
    """Copies with a few changed, added or dropped words; many documents share a passage."""
    rng = np.random.default_rng(seed)
    word = lambda: f"w{rng.integers(0, 5000)}"
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n\t", "One", "one", "a b c", "a b c d", "a  B c d"]
    while len(texts) < 420:
        base = [word() for _ in range(rng.integers(5, longest))]
        if rng.random() < 0.5:
            base[len(base) // 2: len(base) // 2] = passage
        for _ in range(rng.integers(1, 12)):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + len(base) // 18)):
                at = int(rng.integers(0, len(copy)))
                copy[at: at + int(rng.integers(0, 2))] = [word()] * int(rng.integers(0, 2))
            texts.append(" ".join(copy))
    order = rng.permutation(len(texts))
    check(spark, [(int(i), t) for i, t in zip(order, texts)])


def test_chains_and_long_texts(spark):
    words = [f"x{i}" for i in range(400)]
    rows = [(i, " ".join(words[i * 12: i * 12 + 120])) for i in range(20)]
    rows += [(100, " ".join(f"y{i}" for i in range(60_000))), (101, " ".join(f"y{i}" for i in range(9000, 60_000))), (102, "same " * 50_000)]
    check(spark, rows)


def test_empty_table(spark):
    assert near.group_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
