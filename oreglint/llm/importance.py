"""Documents drawn by how much more likely their words are in a target text collection.

Texts are split into words by the pre-tokeniser of the ``tokenizers`` library, which returns
the words' offsets.  Windows over one to three neighbouring offset pairs are a text's
features; each falls into a bucket by its CRC-32.  Counts by bucket over all documents and
over all target texts give each bucket a gain: the log of how much more frequent it is in
the target.  A document's weight is the sum of its features' gains.

The draw takes a share of the documents, without replacement and with odds by weight: noise
from a Gumbel distribution, fixed by the document's id and a seed, is added to the weights,
and the highest sums win.

Only the words' ASCII letters are lower-cased.  Null and blank texts have no features and
weight 0.  Rows that repeat a document count each.  Rows without an id get no score and
are never drawn.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from oreglint.functions.stats import running_total
from oreglint.llm.storage import stored
from oreglint.llm.words import encode

#: A word has letters, digits and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in the longest feature.
LONGEST = 3
BUCKETS = 10_000
#: Characters that are split at once; the splitter keeps notes on each of them.
PIECE = 1 << 18

_BREAK = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def splitter() -> Split:
    return Split(Regex(WORD), "removed", invert=True)


def _words(text: str, split: Split) -> list[bytes]:
    """The words of a lower-cased text; long texts are split in pieces that end between words."""
    found, start = [], 0
    while start < len(text):
        end = _BREAK.search(text, start + PIECE)
        piece = text[start: end.start() if end else len(text)]
        start += len(piece)
        whole = PreTokenizedString(piece)
        split.pre_tokenize(whole)
        data = piece.encode()
        found += [data[a:b] for _, (a, b), _ in whole.get_splits("original", "byte")]
    return found


def feature_buckets(text: str | None, split: Split) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of one to three words joined by a space."""
    words = _words(encode(text).lower().decode("utf-8", "replace"), split)
    runs, found = [crc32(w) for w in words], []
    spaced = [b" " + w for w in words]
    for k in range(1, LONGEST + 1):
        found += runs
        # A run's checksum goes on from that of the run without its last word.
        runs = list(map(crc32, spaced[k:], runs))
    return len(words), (np.array(found, np.uint32) % BUCKETS).astype("<u2")


def featurize(texts: DataFrame) -> DataFrame:
    """``texts`` with the number of words and the features' buckets (two bytes each) in place of ``text``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        for rows in batches:
            found = [feature_buckets(text.as_py(), split) for text in rows.column("text")]
            rows = rows.drop_columns(["text"]).append_column("n_words", pa.array([n for n, _ in found], pa.int64()))
            yield rows.append_column("buckets", pa.array([b.tobytes() for _, b in found], pa.binary()))

    kept = [f"`{c}` {t}" for c, t in texts.dtypes if c != "text"]
    return texts.mapInArrow(features, ", ".join([*kept, "n_words long", "buckets binary"]))


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in batches:
            total += np.bincount(np.frombuffer(b"".join(rows.column("buckets").to_pylist()), "<u2"), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for r in features.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, rounded down."""
    sources, targets = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * sources / ((s + 1) * targets))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the gains of each document's features, added up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = [np.frombuffer(data, "<u2") for data in rows.column("buckets").to_pylist()]
            rows = rows.drop_columns(["buckets"]).append_column("n_features", pa.array([len(a) for a in at], pa.int64()))
            yield rows.append_column("weight", pa.array([int(gain[a].sum()) for a in at], pa.int64()))

    return features.select("doc_id", "n_words", "buckets").mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of (doc_id, text), towards the texts of ``target``.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down;
    rank is their order by score, ties to the smaller id, and null for the others.
    """
    features = stored(featurize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "features")
    weighed = weigh(features, gains(bucket_counts(features), bucket_counts(featurize(target.select("text")))))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scores")

    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    ranked = running_total(scored.where(able), [], [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")], {"rank": F.lit(1)})
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).select("doc_id", "n_features", "weight", "score", "rank")
