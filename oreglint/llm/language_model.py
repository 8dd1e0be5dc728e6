"""Scores of texts under a word-pair language model held in a log-frequency Bloom filter.

Tokens are words in lower case, and one end after each text.  The base model gives
every token its smoothed share of all training tokens, from exact counts.  The full
model mixes that share with how often the token followed the one before it in training:
(pairs + PRIOR * share) / (count of the token before + PRIOR).

All pairs of neighbouring tokens are counted.  Their counts are quantised to powers of two,
so the probabilities after a token add up to one only nearly.  A pair of level q is put into
the filter q times, with each level from 1 to q; its level is read back by asking for 1, 2, 3
and so on until the filter says no.  The filter has as many parts of fixed size as the pairs
need.  Workers get at most PARTS_AT_ONCE of them at a time; with more, the texts are read
again for the next ones and the results added up per text.

Counts cover all training texts.  Frequent words' exact counts are broadcast (at most
KNOWN_WORDS); the rare words of all texts meet their counts in a join, which has no hot
keys for that reason.  Null and empty texts have one token, the end.  Without training
texts, every token has the same share.  Rows that repeat are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.llm.storage import stored
from oreglint.llm.words import chunks, mix, split_words

#: Words whose exact counts are broadcast.
KNOWN_WORDS = 1 << 18
#: Size of a part of the filter (2**26 bits: 8 MB), its slices, and bits set for an entry.
FILTER_BITS, SLICES, HASHES = 1 << 26, 64, 8
#: Parts that workers hold together.
PARTS_AT_ONCE = 8
#: Added to every count of the base model, and weight of the base share in the full one.
SMOOTHING, PRIOR = 0.1, 200.0
END = np.uint64(1)

_SLICE_BITS = FILTER_BITS // SLICES


class Model(NamedTuple):
    """What workers need to score texts."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1)))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every token, in order, ends included."""
    words, _ = split_words(texts)
    last = np.searchsorted(words.text, np.arange(len(texts)), "right")
    return np.insert(words.hashes, last, END), np.insert(words.text, last, np.arange(len(texts)))


def token_pairs(hashes: np.ndarray) -> np.ndarray:
    """A 47-bit hash of every token and the one before it; a text's first token follows an end."""
    before = np.concatenate([hashes[-1:], hashes[:-1]])
    return (mix(before * np.uint64(3) + hashes) >> np.uint64(17)).astype(np.int64)


def part_of(pair, parts: int):
    """The filter's part for a pair, from bits that ``slice_of`` doesn't use; works on columns and arrays alike."""
    return (pair - pair % 65536) / 65536 % parts


def slice_of(pair):
    """The filter's slice for a pair; works on columns and arrays alike."""
    return pair * 40503 % 65536


def filter_bits(pair: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Bit positions, within the pair's slice, of an entry: a row for each hash."""
    first = mix(pair.astype(np.uint64) * np.uint64(64) + level.astype(np.uint64))
    step = mix(first) | np.uint64(1)
    return np.stack([(first + step * np.uint64(i)) % np.uint64(_SLICE_BITS) for i in range(HASHES)]).astype(np.int64)


def quantised_counts(bits: np.ndarray, pair: np.ndarray, lowest: int) -> np.ndarray:
    """Counts of pairs, asked of the filter level by level; 0 where it has none."""
    start = slice_of(pair) // (65536 // SLICES) * _SLICE_BITS
    level, ask = np.zeros(len(pair), np.int64), np.arange(len(pair))
    # Pairs below the lowest level kept were left out, so the first question is for that one.
    step = lowest
    while len(ask):
        at = start[ask] + filter_bits(pair[ask], np.full(len(ask), step))
        held = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)
        ask = ask[held]
        level[ask] = step
        step += 1
    return typical_count(level)


def typical_count(level):
    """The count that stands for a level: 1, 2.5, 5.5, 11.5 and so on; 0 for level 0."""
    return np.where(level > 0, 1.5 * 2.0 ** (level - 1) - 0.5, 0.0)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, added up in each batch before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [token_hashes(run)[0] for _, run in chunks(rows["text"].to_list())]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """All words from a certain count on, the lowest at which no more than ``most`` qualify."""
    step = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).toPandas().sort_values("step", ascending=False)
    fit = sizes[sizes["words"].cumsum() <= most]
    if fit.empty:
        return pd.DataFrame({"word": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
    return counts.where(F.col("n") >= int(fit["least"].min())).toPandas()


def fit(counts: DataFrame) -> Model:
    """The base model of the training texts whose words ``counts`` has."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    known = most_frequent(counts, KNOWN_WORDS)
    words = known["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Model(words[order], known["n"].to_numpy(np.int64)[order], total["n"], total["words"])


def build_filter(texts: DataFrame) -> tuple[DataFrame, int]:
    """Slices (part, slice, bits) of a filter that holds all pairs of ``texts``, and its number of parts."""

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [token_pairs(token_hashes(run)[0]) for _, run in chunks(rows["text"].to_list())]
            if found:
                pair, times = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"pair": pair, "n": times})

    def build_slice(key, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(_SLICE_BITS, bool)
        pair, level = rows["pair"].to_numpy(), rows["level"].to_numpy()
        for step in range(1, int(level.max()) + 1):
            held = pair[level >= step]
            bits[filter_bits(held, np.full(len(held), step))] = True
        return pd.DataFrame({"part": [key[0]], "slice": [key[1]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    pairs = texts.select("text").mapInPandas(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.select("pair", (1 + F.floor(F.log2("n"))).cast("int").alias("level")), "pairs")
    # An entry for each level of a pair; the filter is at most half full.
    entries = pairs.agg(F.sum("level")).first()[0] or 0
    parts = max(1, int(np.ceil(entries * HASHES / (0.69 * FILTER_BITS))))
    part = part_of(F.col("pair"), parts).cast("int")
    of = F.floor(slice_of(F.col("pair")) / (65536 // SLICES)).cast("int")
    slices = pairs.groupBy(part.alias("part"), of.alias("slice")).applyInPandas(build_slice, "part int, slice int, bits binary")
    return stored(slices, "filter"), parts


def read_parts(slices: DataFrame, first: int) -> np.ndarray:
    """The bits of up to PARTS_AT_ONCE parts from ``first`` on, a row for each."""
    rows = slices.where(F.col("part").between(first, first + PARTS_AT_ONCE - 1)).collect()
    bits = np.zeros((max((r["part"] - first + 1 for r in rows), default=1), SLICES, _SLICE_BITS // 8), np.uint8)
    for row in rows:
        bits[row["part"] - first, row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(len(bits), -1)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows under a model of the rows for which ``training`` holds.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score: log10 probabilities of the whole text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(count_words(rows.where("training")), "words")
    model = fit(counts)
    slices, parts = build_filter(rows.where("training"))
    smooth = model.tokens + SMOOTHING * (model.distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    if parts > PARTS_AT_ONCE:
        # Row numbers must be the same each time the texts are read.
        rows = stored(rows, "texts")

    def scorer(first_part: int):
        held_parts = docs.sparkSession.sparkContext.broadcast(read_parts(slices, first_part))

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            m: Model = shared.value
            bits = held_parts.value
            for rows in batches:
                for first, run in chunks(rows["text"].to_list()):
                    hashes, text = token_hashes(run)
                    at = np.minimum(np.searchsorted(m.words, hashes), max(0, len(m.words) - 1))
                    found = m.words[at] == hashes if len(m.words) else np.zeros(len(hashes), bool)
                    n = np.where(found, m.counts[at] if len(m.words) else 0, 0)
                    pair, back = np.unique(token_pairs(hashes), return_inverse=True)
                    part, seen = part_of(pair, parts).astype(np.int64) - first_part, np.zeros(len(pair))
                    for k in range(len(bits)):
                        here = np.flatnonzero(part == k)
                        seen[here] = quantised_counts(bits[k], pair[here], 1)
                    seen = seen[back]
                    lift = np.where(found, np.log10(1 + seen * smooth / (PRIOR * (n + SMOOTHING))), 0.0)
                    base = np.zeros(len(hashes))
                    if first_part == 0:
                        base = np.where(found, m.base(n), 0.0)
                        # Every token stands once before another one, the end before its text's first.
                        lift -= np.log10(1 + n / PRIOR)
                    size = len(run)
                    some = rows.iloc[first: first + size]
                    rare = np.flatnonzero(~found & ((seen > 0) | (first_part == 0)))
                    edge = np.searchsorted(text[rare], np.arange(1, size))
                    yield pd.DataFrame({
                        "row": some["row"].to_numpy(), "doc_id": some["doc_id"].to_numpy(), "training": some["training"].to_numpy(),
                        "n_tokens": np.bincount(text, minlength=size), "n_known": np.bincount(text, found, size).astype(np.int64),
                        "base_score": np.bincount(text, base, size), "lift": np.bincount(text, lift, size),
                        "rare": np.split(hashes[rare].view(np.int64), edge), "seen": np.split(seen[rare], edge)})

        return score

    schema = f"row long, doc_id {id_type}, training boolean, n_tokens long, n_known long, base_score double, lift double, rare array<long>, seen array<double>"
    scored = stored(rows.mapInPandas(scorer(0), schema), "scores")
    later = [stored(rows.mapInPandas(scorer(k), schema).select("row", "lift", "rare", "seen"), "scores") for k in range(PARTS_AT_ONCE, parts, PARTS_AT_ONCE)]
    # What rare words add: their share and what follows them once, and each pair that the filter holds.
    n, once = F.coalesce("n", F.lit(0)), F.col("once")
    pairs = F.when(F.col("n") > 0, F.log10(1 + F.col("seen") * smooth / (PRIOR * (n + SMOOTHING)))).otherwise(0.0)
    rare = None
    for k, part in enumerate([scored, *later]):
        words = part.select("row", F.lit(int(k == 0)).alias("once"), F.explode(F.arrays_zip("rare", "seen")).alias("x")).select("row", "once", F.col("x.rare").alias("word"), "x.seen")
        rare = words if rare is None else rare.unionAll(words)
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(once * F.log10((n + SMOOTHING) / F.lit(smooth))).alias("rare_score"), F.sum(F.when(F.col("n") > 0, once).otherwise(0)).alias("rare_known"),
        F.sum(pairs - once * F.log10(1 + n / PRIOR)).alias("rare_lift"))
    scored = scored.drop("rare", "seen").join(rare, "row", "left")
    lift = F.col("lift") + F.coalesce("rare_lift", F.lit(0.0))
    for k, part in enumerate(later):
        scored = scored.join(part.select("row", F.col("lift").alias(f"lift_{k}")), "row")
        lift += F.col(f"lift_{k}")
    base = F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + lift).alias("score"))
