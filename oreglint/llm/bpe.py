"""Byte-level BPE encoding and decoding of text columns.

A vocabulary gives every token's bytes a rank, which is also its id.  Texts are
split by a pattern; each piece starts as single bytes and repeatedly joins its
leftmost pair of neighbours of the lowest rank until no pair is in the vocabulary.

Pieces of similar length form one padded matrix, and each round joins one pair in
every row at once.  Pairs are looked up in an open-addressing hash table.

Null texts count as empty and give no ids.  Texts of any length are encoded whole.
Special tokens are ordinary text.  Ids are stored as little-endian unsigned 32-bit
integers in one binary value a text, since lists of a billion boxed integers would
not fit in the tasks' memory.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Longer pieces are joined with a heap: the matrix takes a round for each join.
MATRIX_BYTES = 256
#: Pieces whose ids a task remembers.
REMEMBERED = 150_000
#: Characters of text whose new pieces are encoded together.
GROUP_CHARACTERS = 1_000_000
_ROWS = 1 << 14
_SLOTS = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - 21)


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank) in order of rank.

    Files that Spark can read at ``path`` are read by Spark; the vocabulary's size is
    bounded by the model that it belongs to.
    """
    url = path if "://" in path else f"file://{path}"
    rows = [r.value.split() for r in spark.read.text(url).collect() if r.value.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in rows))
    for token, rank in rows:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Hash table from a pair of neighbouring ids to the id of both joined."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens) if t}
        pairs = [(rank[t[:k]] << 32 | rank[t[k:]], i) for t, i in rank.items()
                 for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank]
        keys = np.array([p[0] for p in pairs], np.int64)
        joined = np.array([p[1] for p in pairs], np.int32)
        self.keys = np.full(_SLOTS, -1, np.int64)
        self.joined = np.full(_SLOTS, np.iinfo(np.int32).max, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            _, first = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            put = first[free[first]]
            self.keys[slot[put]], self.joined[slot[put]] = keys[put], joined[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, joined, slot = keys[left], joined[left], (slot[left] + 1) % _SLOTS

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> _SHIFT).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Joined ids; the largest integer where a pair isn't in the vocabulary."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        out = self.joined[slot]
        held = self.keys[slot]
        ask = np.flatnonzero((held != keys) & (held != -1))
        while len(ask):
            slot[ask] = (slot[ask] + 1) % _SLOTS
            held = self.keys[slot[ask]]
            out[ask] = self.joined[slot[ask]]
            ask = ask[(held != keys[ask]) & (held != -1)]
        out[keys < 0] = np.iinfo(np.int32).max
        return out.reshape(left.shape)


def merge_matrix(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Join pairs in each row of ``ids`` (padded with -1 on the right) until none is left."""
    none = np.iinfo(np.int32).max
    done = ids.copy()
    row = np.arange(len(ids))
    while ids.shape[1] > 1 and len(row):
        rank = pairs.find(ids[:, :-1], ids[:, 1:])
        rank[ids[:, 1:] < 0] = none
        at = rank.argmin(axis=1)
        best = rank[np.arange(len(row)), at]
        open_ = best != none
        done[row[~open_], : ids.shape[1]] = ids[~open_]
        done[row[~open_], ids.shape[1]:] = -1
        row, ids, at, best = row[open_], ids[open_], at[open_], best[open_]
        ids[np.arange(len(row)), at] = best
        keep = np.arange(ids.shape[1]) != (at + 1)[:, None]
        ids = ids[keep].reshape(len(row), ids.shape[1] - 1)
    done[row, : ids.shape[1]] = ids
    done[row, ids.shape[1]:] = -1
    return done


def merge_long(piece: list[int], pairs: PairTable) -> list[int]:
    """The same joins for one long piece, with the pairs in a heap by (rank, position)."""
    none = np.iinfo(np.int32).max
    ids, n = list(piece), len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    first = pairs.find(np.array(ids[:-1]), np.array(ids[1:]))
    heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != none]
    heapq.heapify(heap)

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            r = int(pairs.find(np.array([ids[i]]), np.array([ids[after[i]]]))[0])
            if r != none:
                heapq.heappush(heap, (r, i, ids[i], ids[after[i]]))

    while heap:
        r, i, left, right = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j >= n or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = r, -1, after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [x for x in ids if x >= 0]


def encode_pieces(pieces: list[bytes], rank: dict[bytes, int], pairs: PairTable) -> list[bytes]:
    """The ids of each piece as little-endian unsigned 32-bit integers."""
    out: list[bytes] = [b""] * len(pieces)
    by_width: dict[int, list[int]] = {}
    byte_ids = np.array([rank[bytes([b])] for b in range(256)], np.int32)
    for i, piece in enumerate(pieces):
        if piece in rank:
            out[i] = rank[piece].to_bytes(4, "little")
        elif len(piece) > MATRIX_BYTES:
            out[i] = np.array(merge_long(byte_ids[np.frombuffer(piece, np.uint8)].tolist(), pairs), "<u4").tobytes()
        else:
            by_width.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
    for width, members in by_width.items():
        for k in range(0, len(members), _ROWS):
            part = members[k: k + _ROWS]
            size = np.array([len(pieces[i]) for i in part])
            raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in part), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < size[:, None], byte_ids[raw], -1).astype(np.int32)
            ids = merge_matrix(ids, pairs)
            used = (ids >= 0).sum(axis=1) * 4
            data = ids.astype("<u4").tobytes()
            for n, i in enumerate(part):
                out[i] = data[n * width * 4: n * width * 4 + used[n]]
    return out


def _encoding(vocabulary: list[bytes], pattern: str) -> Callable[[pd.Series], list[bytes]]:
    """What gives the ids of a batch of texts; it remembers pieces from batch to batch."""
    import regex

    rank = {t: i for i, t in enumerate(vocabulary) if t}
    pairs, split = PairTable(vocabulary), regex.compile(pattern).findall
    known: dict[str, bytes] = {}

    def encode(texts: pd.Series) -> list[bytes]:
        found: list[bytes] = []
        # New pieces of many texts are encoded together: short matrices cost as much as long ones.
        group = np.cumsum([len(t or "") for t in texts]) // GROUP_CHARACTERS
        for g in np.unique(group):
            pieces = [split(t) if t else [] for t in texts[group == g]]
            new = list(set().union(*pieces).difference(known))
            known.update(zip(new, encode_pieces([p.encode("utf-8", "surrogatepass") for p in new], rank, pairs)))
            found += [b"".join([known[p] for p in own]) for own in pieces]
            if len(known) > REMEMBERED:
                known.clear()
        return found

    return encode


def _decoded(ids: bytes | None, vocabulary: list[bytes]) -> bytes:
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encoder(spark: SparkSession, tokens: list[bytes], pattern: str):
    """A column function from text to its ids."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoding(shared.value, pattern)
        for texts in batches:
            yield pd.Series(encode(texts), dtype=object)

    return lambda text: ids(text)


def decoder(spark: SparkSession, tokens: list[bytes]):
    """A column function from ids back to the text's bytes."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series([_decoded(v, shared.value) for v in values], dtype=object)

    return lambda ids: data(ids)


def round_trip(spark: SparkSession, tokens: list[bytes], pattern: str):
    """A column function from text to its ``ids`` and the bytes that they decode to, ``data``.

    Encoder and decoder share a Python process and its vocabulary.
    """
    shared = spark.sparkContext.broadcast(tokens)

    @F.pandas_udf("ids binary, data binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = _encoding(shared.value, pattern)
        for texts in batches:
            ids = encode(texts)
            yield pd.DataFrame({"ids": ids, "data": [_decoded(v, shared.value) for v in ids]}, dtype=object)

    return lambda text: both(text)


def n_ids(ids: Column) -> Column:
    """How many ids a value of the encoder holds."""
    return (F.octet_length(ids) / 4).cast("long")
