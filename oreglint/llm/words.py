"""Vectorised word hashing for batches of texts.

A word is a maximal run of bytes other than space and the control characters tab
to carriage return; A-Z count as a-z.  Every word becomes a 64-bit hash, so that
counting and comparing work on numpy arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Bytes of text that are hashed together; bounds the working arrays of a task.
CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of some texts: hash, text index, and first and end byte in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: First byte of each text in the joined data.
    offset: np.ndarray


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) in runs of about CHUNK_BYTES."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = encode(text)
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def split_words(texts: list[bytes], heads: tuple[int, ...] = ()) -> tuple[Words, list[np.ndarray]]:
    """Words of ``texts``, and for each length in ``heads`` the hashes of the words' first bytes."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    offset = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    inside = ~_IS_SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        none = np.zeros(0, np.uint64)
        return Words(none, np.zeros(0, np.int64), start, end, offset), [none for _ in heads]
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    power = np.cumprod(np.full(length.max(), _BASE))
    value = _BYTE_VALUE[data[inside]] * power[place]
    hashes = mix(np.add.reduceat(value, first))
    short = [mix(np.add.reduceat(np.where(place < k, value, np.uint64(0)), first)) for k in heads]
    return Words(hashes, np.searchsorted(offset, start, "right") - 1, start, end, offset), short
