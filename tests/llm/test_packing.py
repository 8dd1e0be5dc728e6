"""Best-fit packing: every token placed once, sizes permitted, cost near the best possible."""

from itertools import product

import numpy as np
import pytest

from oreglint.llm import packing

SIZES = (8, 16, 32)


def check(rows, lengths, sizes):
    by_bin, by_doc = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        if r.length:
            by_bin.setdefault((r.bin_id, r.bin_size), []).append((r.position, r.length))
    for doc, length in lengths:
        at = 0
        for start, size in sorted(by_doc[doc]):
            assert start == at
            at += size
        assert at == max(0, length or 0)
    assert len({b for b, _ in by_bin}) == len(by_bin)
    for (_, size), parts in by_bin.items():
        at = 0
        for position, length in sorted(parts):
            assert position == at
            at += length
        assert size == min(s for s in sizes if s >= at)


def test_documents_are_packed_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    rng = np.random.default_rng(1)
    lengths = [(i, int(n)) for i, n in enumerate(rng.integers(1, 90, 150))] + [(200, None), (201, 0), (202, -4), (203, 1000), (204, 32)]
    frame = spark.createDataFrame([(*r, "x") for r in lengths], "doc_id long, length int, bin_id string")
    check(packing.pack_documents(frame, SIZES).collect(), lengths, SIZES)


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, length int"), SIZES).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_cost_is_near_the_best_of_all_assignments(seed):
    lengths = np.sort(np.random.default_rng(seed).integers(1, 33, 6))[::-1]
    bins, _, size = packing.pack(lengths, SIZES)
    cost = sum(packing.sequence_cost(s) for s in dict(zip(bins.tolist(), size.tolist())).values())
    best = float("inf")
    for choice in product(range(6), repeat=6):
        sums = np.bincount(choice, lengths, 6)
        if sums.max() <= 32:
            best = min(best, sum(packing.sequence_cost(min(s for s in SIZES if s >= x)) for x in sums if x))
    assert best <= cost <= 1.35 * best
