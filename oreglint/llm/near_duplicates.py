"""Near-duplicate documents by an exact join on the Jaccard similarity of their word shingles.

A document's set holds its distinct runs of five words (all words as one run, if there are
fewer).  Two documents link when their sets overlap by three quarters or more of the union.

Candidates come from the pigeonhole principle over a partitioned universe.  Sets are put
into bands by size.  A band cuts the hash space into segments, and a set's subset in each
segment gets a signature.  Sets of sizes r and s can link only if they differ in at most
(r + s) / 7 shingles, so all but that many of their subsets are equal:

* each set offers one more signature than the shingles that it can differ in.  It takes the
  cheapest ones by how often they occur, in an order that is the same for all sets, so
  linked sets have one in common while passages that many documents share are passed over;
* sets of up to seven shingles can differ in one at most.  They offer the whole set and
  its neighbours with one shingle deleted.

For each set, it is kept which cells of the hash space hold an odd number of its shingles.  Two
sets differ in at least as many shingles as cells, which rules out nearly all pairs that meet under
a signature without being similar enough.  The others are compared exactly, from their texts.  Only what can join two groups is
compared: first one partner of each set, then pairs of sets that are still in different groups.
No pair is left out for the size of a group.

Null and blank texts have empty sets and link with nothing.  Documents with equal sets count
once in all comparisons.  Repeated rows are returned each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from oreglint.llm.storage import keep_keys, stored
from oreglint.llm.words import CHUNK_BYTES, chunks, encode, mix, split_words

SHINGLE = 5
#: Smallest overlap, as a share of the union: LINK[0] / LINK[1].
LINK = (3, 4)
#: Sets up to this size offer one-deletion neighbours; sets from the other on offer segments.
DELETIONS, SEGMENTS_FROM = 7, 6
#: Pairs that each group tries first, of those to other groups.
CLOSEST = 4
#: Parities of more bytes than this are folded before they go to every signature of a set.
COARSER_FROM = 512
#: Cells of the table that estimates how often a signature occurs, and the slices that it is added up in.
CELLS, SLICES = 1 << 23, 64

_ODD = np.uint64(0xD6E8FEB86659FD93)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct shingle, sorted by both."""
    words, _ = split_words(texts)
    of, h = words.text, words.hashes
    count = np.bincount(of, minlength=len(texts))
    full = np.flatnonzero(of[: 1 - SHINGLE] == of[SHINGLE - 1:]) if len(of) >= SHINGLE else np.zeros(0, int)
    run = np.zeros(len(full), np.uint64)
    for k in range(SHINGLE):
        run = mix(run + h[full + k])
    few = np.flatnonzero((count[of] < SHINGLE))
    if len(few):
        first = few[np.diff(of[few], prepend=-1) != 0]
        short = np.zeros(len(first), np.uint64)
        for k in range(SHINGLE - 1):
            more = k < count[of[first]]
            short[more] = mix(short[more] + h[first[more] + k] + _ODD)
        text, value = np.concatenate([of[full], of[first]]), np.concatenate([run, short])
    else:
        text, value = of[full], run
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (value[1:] != value[:-1])
    return text[new], value[new]


def set_keys(text: np.ndarray, value: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's set, and the set's size."""
    size = np.bincount(text, minlength=n_texts)
    key = np.zeros(n_texts, np.uint64)
    if len(text):
        full = np.flatnonzero(size)
        key[full] = mix(np.add.reduceat(mix(value), np.searchsorted(text, full)) + size[full].astype(np.uint64) * _ODD)
    return key, size


def _segments(text: np.ndarray, value: np.ndarray, size: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and signature of each non-empty subset, with the segments of each text's ``band`` (-1: none)."""
    use = band[text] >= 0
    text, value = text[use], value[use]
    if not len(text):
        return text, value
    many = (SEGMENTS_FROM << (band[text] + 1)).astype(np.uint64)
    segment = ((value >> np.uint64(32)) * many) >> np.uint64(32)
    start = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(segment, prepend=segment[:1]) != 0))
    sums = np.add.reduceat(mix(value), start)
    return text[start], mix(sums + mix(segment[start] * _ODD + many[start]))


def signatures(text: np.ndarray, value: np.ndarray, size: np.ndarray, cost: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and signature of what each set offers; without ``cost``, of all its subsets."""
    found = []
    largest = size * LINK[1] // LINK[0]
    own = np.where(size >= SEGMENTS_FROM, np.floor(np.log2(np.maximum(size, 1) / SEGMENTS_FROM)), -1).astype(np.int64)
    above = np.floor(np.log2(np.maximum(largest, 1) / SEGMENTS_FROM)).astype(np.int64)
    for band, most in ((own, np.minimum(largest, (SEGMENTS_FROM << (own.clip(0) + 1)) - 1)), (np.where((own >= 0) & (above > own), above, -1), largest)):
        of, sign = _segments(text, value, size, band)
        differ = (size + most) // 7
        if cost is not None and len(of):
            order = np.lexsort((sign, cost[sign % np.uint64(CELLS)], of))
            of, sign = of[order], sign[order]
            filled = np.bincount(of, minlength=len(size))
            keep = np.arange(len(of)) - np.searchsorted(of, of) <= differ[of]
            # With fewer subsets than possible differences the principle fails: such sets offer every shingle.
            few = (band >= 0) & (filled <= differ)
            of, sign = of[keep], sign[keep]
            if few.any():
                bare = few[text]
                of, sign = np.concatenate([of, text[bare]]), np.concatenate([sign, mix(value[bare] + _ODD)])
        found.append((of, sign))
    small = (size[text] >= 3) & (size[text] <= DELETIONS)
    if small.any():
        t, v = text[small], mix(value[small])
        start = np.flatnonzero(np.diff(t, prepend=-1))
        total = np.add.reduceat(v, start)
        left = np.repeat(total, np.diff(np.append(start, len(t)))) - v
        found += [(t[start], mix(total ^ _ODD)), (t[size[t] > 3], mix(left[size[t] > 3] ^ _ODD))]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def parities(text: np.ndarray, value: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set, a bit for every cell of the hash space: whether it holds an odd number of shingles.

    There are eight to sixteen cells for each shingle.
    """
    power = np.maximum(6, np.ceil(np.log2(8 * size + 1))).astype(np.int64)
    end = np.cumsum(1 << power)
    start = end - (1 << power)
    cell = start[text] + (value & ((np.uint64(1) << power.astype(np.uint64)) - np.uint64(1))[text]).astype(np.int64)
    data = np.packbits(np.bincount(cell, minlength=int(end[-1]) if len(end) else 0) & 1 == 1, bitorder="little").tobytes()
    return [data[a:b] for a, b in zip((start // 8).tolist(), (end // 8).tolist())]


def least_difference(cells: list[bytes], size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many cells sets ``a`` and ``b`` (places in ``cells``) differ; -1 where sizes or parities rule out that they link."""
    keep = np.maximum(size[a], size[b]) * LINK[0] <= np.minimum(size[a], size[b]) * LINK[1]
    found = np.full(len(a), -1)
    width = np.array([len(c) // 8 for c in cells])
    swap = width[a] < width[b]
    wide, narrow = np.where(swap, b, a), np.where(swap, a, b)
    table, row = {}, np.zeros(len(cells), np.int64)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        row[own] = np.arange(len(own))
        table[w] = np.frombuffer(b"".join([cells[i] for i in own]), np.uint64).reshape(len(own), w)
    for w, v in {*zip(width[wide[keep]].tolist(), width[narrow[keep]].tolist())}:
        these = np.flatnonzero(keep & (width[wide] == w) & (width[narrow] == v))
        for at in np.array_split(these, 1 + len(these) * w * 8 // CHUNK_BYTES):
            # Cells whose numbers end alike are one cell where the other set has fewer of them.
            folded = np.bitwise_xor.reduce(table[w][row[wide[at]]].reshape(len(at), w // v, v), axis=1)
            differ = np.bitwise_count(folded ^ table[v][row[narrow[at]]]).sum(axis=1, dtype=np.int64)
            found[at] = np.where(differ * 7 <= size[a[at]] + size[b[at]], differ, -1)
    return found


def profile(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, key, size, cells) of every document's set, and about how often signatures occur by cell.

    Counts are given as eight times their binary logarithm, in a byte each.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cost = np.zeros(CELLS, np.uint32)
        for rows in batches:
            for first, run in chunks(rows["text"].to_list()):
                text, value = shingles(run)
                key, size = set_keys(text, value, len(run))
                np.add.at(cost, (signatures(text, value, size, None)[1] % np.uint64(CELLS)).astype(np.int64), np.uint32(1))
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[first: first + len(run)], "key": key.view(np.int64), "size": size,
                                    "cells": parities(text, value, size), "slice": None, "cost": None})
        if cost.any():
            for i, counts in enumerate(np.minimum(cost, 0xFFFF).astype(np.uint16).reshape(SLICES, -1)):
                yield pd.DataFrame({"doc_id": [None], "key": [None], "size": [None], "cells": [None], "slice": [i], "cost": [zlib.compress(counts.tobytes(), 1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for rows in batches:
            for i, data in zip(rows["slice"], rows["cost"]):
                total[i] = total.get(i, 0) + np.frombuffer(zlib.decompress(data), np.uint16).astype(np.int64)
        for i, counts in total.items():
            yield pd.DataFrame({"slice": [i], "cost": [np.minimum(255, np.round(8 * np.log2(1.0 + counts))).astype(np.uint8).tobytes()]})

    out = stored(docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, key long, size long, cells binary, slice int, cost binary"), "sets")
    total = np.zeros((SLICES, CELLS // SLICES), np.uint8)
    for r in out.where("cost is not null").select("slice", "cost").repartition("slice").mapInPandas(add, "slice int, cost binary").toLocalIterator():
        total[r["slice"]] = np.frombuffer(r["cost"], np.uint8)
    return out.where("size is not null").drop("slice", "cost"), total.ravel()


def rarity(text: np.ndarray, value: np.ndarray, size: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How rare each set's subsets are on average; of near copies, their common original has the lowest value."""
    of, sign = signatures(text, value, size, None)
    common = np.bincount(of, cost[sign % np.uint64(CELLS)] / 8, len(size)) / np.maximum(1, np.bincount(of, minlength=len(size)))
    return np.round(-1000 * common).astype(np.int32)


def offers(docs: DataFrame, cost: np.ndarray) -> DataFrame:
    """(sign, rarity, key, size): the signatures that each set offers."""
    shared = docs.sparkSession.sparkContext.broadcast(cost)

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, run in chunks(rows["text"].to_list()):
                text, value = shingles(run)
                key, size = set_keys(text, value, len(run))
                of, sign = signatures(text, value, size, shared.value)
                yield pd.DataFrame({"sign": sign.view(np.int64), "rarity": rarity(text, value, size, shared.value)[of],
                                    "key": key[of].view(np.int64), "size": size[of].astype(np.int32)})

    return docs.select("text").mapInPandas(offer, "sign long, rarity int, key long, size int")


def meetings(offered: DataFrame) -> DataFrame:
    """Pairs of sets under one signature, and members of signatures with more than two sets.

    Rows (sign, a, b): with sign null, a pair of each set with the least rare one under its
    signature; otherwise b is a member of ``sign`` of size a.
    """

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"sign": [], "key": [], "size": []}, dtype=np.int64)
        count = 0
        for rows in batches:
            # ``held`` has the first two sets of the last signature, and the last one seen.
            past = len(held)
            sign, key, size = (np.concatenate([held[c].to_numpy(np.int64), rows[c].to_numpy(np.int64)]) for c in ("sign", "key", "size"))
            new = np.ones(len(sign), bool)
            new[1:] = (np.diff(sign) != 0) | (np.diff(key) != 0)
            new[:past] = True
            sign, key, size = sign[new], key[new], size[new]
            start = np.flatnonzero(np.diff(sign, prepend=sign[:1] - 1))
            length = np.diff(np.append(start, len(sign)))
            first = np.repeat(start, length)
            rank = np.arange(len(sign)) - first
            fresh = np.arange(len(sign)) >= past
            b = np.flatnonzero(fresh & (rank > 0))
            a = first[b]
            near = np.maximum(size[a], size[b]) * LINK[0] <= np.minimum(size[a], size[b]) * LINK[1]
            a, b = key[a[near]], key[b[near]]
            pair = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            total = np.repeat(length, length)
            # Members that an earlier batch has listed aren't listed again.
            member = (total > 2) & (fresh | (count <= 2))
            yield pd.DataFrame({"sign": None, "a": pair[0], "b": pair[1]})
            yield pd.DataFrame({"sign": sign[member], "a": size[member], "b": key[member]})
            if len(sign):
                last = start[-1]
                count = length[-1] if last >= past or not past else max(count, length[-1])
                keep = np.unique([*range(last, min(last + 2, len(sign))), len(sign) - 1])
                held = pd.DataFrame({"sign": sign[keep], "key": key[keep], "size": size[keep]})

    together = offered.repartition("sign").sortWithinPartitions("sign", "rarity", "key")
    return together.mapInPandas(meet, "sign long, a long, b long")


def linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose sets overlap enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            left, right = [encode(t) for t in rows["text_a"]], [encode(t) for t in rows["text_b"]]
            part = np.cumsum([len(x) + len(y) for x, y in zip(left, right)]) // CHUNK_BYTES
            keep = np.zeros(len(rows), bool)
            for p in np.unique(part):
                at = np.flatnonzero(part == p)
                (a_text, a), (b_text, b) = (shingles([side[i] for i in at]) for side in (left, right))
                both = np.isin(mix(a + mix(a_text.astype(np.uint64) + _ODD)), mix(b + mix(b_text.astype(np.uint64) + _ODD)))
                shared = np.bincount(a_text, both, len(at))
                union = np.bincount(a_text, minlength=len(at)) + np.bincount(b_text, minlength=len(at)) - shared
                keep[at] = (shared * LINK[1] >= union * LINK[0]) & (shared > 0)
            yield rows.loc[keep, ["a", "b"]]

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = keep_keys(docs.select("doc_id", "text"), ids, "doc_id").dropDuplicates(["doc_id"])
    side = {c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")}
    return stored(pairs.select("a", "b").join(side["a"], "a").join(side["b"], "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that can be reached over ``links`` (a, b)."""
    both = stored(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "edges")
    label = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        # Each node takes the smallest label around it, then the label of that label.
        near = both.join(label.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        near = label.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        up = label.select(F.col("node").alias("component"), F.col("component").alias("top"))
        step = stored(near.join(up, "component", "left").select("node", F.least("component", F.coalesce("top", "component")).alias("component"), "old"), "labels")
        label = step.drop("old")
        if step.where("component != old").isEmpty():
            return label


@F.pandas_udf(BinaryType())
def coarser(cells: pd.Series) -> pd.Series:
    """Parities of large sets in a quarter of the cells; those of others as they are."""

    def fold(data: bytes) -> bytes:
        return np.bitwise_xor.reduce(np.frombuffer(data, np.uint64).reshape(4, -1), axis=0).tobytes() if len(data) > COARSER_FROM else data

    return cells.map(fold)


def possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes that sizes and parities don't rule out; ``sets`` has node, size and cells."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n = np.arange(len(rows))
            differ = least_difference([*rows["cells_a"], *rows["cells_b"]], np.concatenate([rows["size_a"], rows["size_b"]]), n, n + len(rows))
            yield rows.loc[differ >= 0, ["a", "b"]]

    side = {c: sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("cells").alias(f"cells_{c}")) for c in ("a", "b")}
    return pairs.join(side["a"], "a").join(side["b"], "b").mapInPandas(check, "a long, b long")


def across(members: DataFrame, closest: int | None) -> DataFrame:
    """Pairs of nodes under one signature that are in different components and can link.

    ``members`` has sign, node, component, size and cells.  With ``closest``, each component
    gives only so many of its closest pairs at a time; without, all are returned.
    """

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for rows in batches:
            if held and rows["sign"].iloc[-1] == held[0]["sign"].iloc[0]:
                held.append(rows)
                continue
            rows = pd.concat([*held, rows], ignore_index=True)
            last = rows["sign"] == rows["sign"].iloc[-1]
            held = [rows[last]]
            yield from pairs_of(rows[~last])
        if held:
            yield from pairs_of(pd.concat(held))

    def pairs_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sign, node, component, size = (rows[c].to_numpy() for c in ("sign", "node", "component", "size"))
        # Rows are sorted by sign and size, so a row's possible partners follow it without a gap.
        later = np.searchsorted(sign, sign, "right") - np.arange(len(rows)) - 1
        cells, total = rows["cells"].to_list(), np.cumsum(later)
        for at in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(total // 200_000)) + 1):
            a = np.repeat(at, later[at])
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[at]) - later[at], later[at])
            apart = component[a] != component[b]
            a, b = a[apart], b[apart]
            if len(a):
                differ = least_difference(cells, size, a, b)
                order = np.argsort(differ, kind="stable")[np.count_nonzero(differ < 0):]
                a, b = a[order], b[order]
                if closest:
                    ends = pd.Series(np.stack([component[a], component[b]], axis=1).ravel())
                    first = (ends.groupby(ends).cumcount() < closest).to_numpy().reshape(-1, 2).any(axis=1)
                    a, b = a[first], b[first]
                a, b = node[a], node[b]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return members.repartition("sign").sortWithinPartitions("sign", "size").mapInPandas(pair, "a long, b long").distinct()


def group_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; the component is the smallest id that links lead to."""
    sets, cost = profile(docs)
    first = stored(sets.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("node")), "first-documents")
    known = stored(first.join(sets.select(F.col("doc_id").alias("node"), "size", "cells").dropDuplicates(["node"]), "node"), "first-sets")
    met = stored(meetings(offers(docs, cost)), "meetings")

    name = {c: first.select(F.col("key").alias(c), F.col("node").alias(f"node_{c}")) for c in ("a", "b")}
    pairs = met.where("sign is null").select("a", "b").distinct().join(name["a"], "a").join(name["b"], "b")
    pairs = stored(possible(pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")), known), "pairs")

    tried = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = linked(docs, tried)
    label = components(links)

    def apart(pairs: DataFrame) -> DataFrame:
        group = {c: label.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}")) for c in ("a", "b")}
        pairs = pairs.join(group["a"], "a", "left").join(group["b"], "b", "left")
        return pairs.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")

    rest = stored(apart(pairs).join(tried, ["a", "b"], "left_anti"), "pairs-apart")
    links = links.union(linked(docs, rest))
    label = components(links)

    # One row for each set, however many signatures it shares, wherever its group or cells are looked up.
    members = met.where("sign is not null").groupBy(F.col("b").alias("key")).agg(F.collect_set("sign").alias("signs"))
    members = stored(members.join(first, "key").select("node", "signs"), "members")

    def by_signature(*columns: str) -> DataFrame:
        placed = members.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if columns:
            placed = placed.join(known.select("node", "size", coarser("cells").alias("cells")), "node")
        return placed.select(F.explode("signs").alias("sign"), "node", "component", *columns)

    def mixed() -> DataFrame:
        """Signatures with sets of several components; of those with the same sets, one."""
        held = by_signature().groupBy("sign").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                                  F.bit_xor(F.xxhash64("node")).alias("nodes"))
        return held.where("low != high").groupBy("low", "high", "n", "nodes").agg(F.min("sign").alias("sign")).select("sign")

    # The closest pairs join nearly all groups, so that few pairs are left when all are looked at.
    for closest in (CLOSEST, None):
        members = stored(by_signature().join(mixed(), "sign", "left_semi").groupBy("node").agg(F.collect_list("sign").alias("signs")), "members-apart")
        rest = stored(across(by_signature("size", "cells"), closest).join(pairs, ["a", "b"], "left_anti"), "pairs-across")
        more = linked(docs, stored(possible(rest, known), "pairs-possible"))
        if not more.isEmpty():
            links = links.union(more)
            label = components(links)

    found = sets.join(first, "key", "left").join(label, "node", "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"),
                        F.when(F.col("size") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id")).alias("component_id"))
