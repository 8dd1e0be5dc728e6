"""Quality scores of documents by co-training two classifiers on different views.

One view is the text's content: how kinds of characters follow each other, and how often
words and word pairs repeat.  The other is the page's metadata and layout: its columns
such as language and source, its length, and its lines.  In each round both
classifiers label the unlabelled documents of which they are most sure, and the other one
learns from them too.  At the end each view is calibrated on labelled documents that it
didn't learn from, and both together score all documents.

The classifiers are fitted on at most LABELLED labelled and POOL other documents, chosen by
the hash of their ids.  All texts are scored whole.

Null and empty texts, and nulls in metadata columns, are values of their own.  Without
labels of both classes every document scores 1, so that a filter keeps it.  Null labels
count as none.  Repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.llm.storage import stored
from oreglint.llm.words import chunks, mix, split_words

#: Documents that the classifiers are fitted on: labelled ones, and others for pseudo-labels.
LABELLED, POOL = 20_000, 20_000
#: Rounds of co-training, and the share of the other documents that a view labels in each.
ROUNDS, SHARE = 4, 0.1
#: Probability that a view must give a document before it labels it.
SURE = 0.95
#: Buckets for the values of a metadata column.
BUCKETS = 32

# Kinds of bytes: lower case, upper case, digit, beyond ASCII, blank, line end, sentence marks, other signs.
_KIND = np.full(256, 7)
_KIND[ord("a"): ord("z") + 1], _KIND[ord("A"): ord("Z") + 1], _KIND[ord("0"): ord("9") + 1] = 0, 1, 2
_KIND[128:], _KIND[[9, 32]], _KIND[[10, 13]] = 3, 4, 5
_KIND[[ord(c) for c in ".,;:?!'\"-()"]] = 6


class View(NamedTuple):
    """A standardised logistic classifier."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -8, 8) @ self.weights[:-1] + self.weights[-1]


class Model(NamedTuple):
    content: View
    metadata: View
    both: View

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.column_stack([self.content.log_odds(content), self.metadata.log_odds(metadata)])
        return _probability(self.both.log_odds(np.clip(views, -12, 12)))


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def content_features(texts: list[bytes]) -> np.ndarray:
    """How often each kind of byte follows each other kind, and shares of repeated words and word pairs."""
    n = len(texts)
    words, _ = split_words(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    size = np.array([len(t) for t in texts])
    of = np.repeat(np.arange(n), size + 1)
    kind = _KIND[data]
    follows = np.bincount(of[:-1] * 64 + kind[:-1] * 8 + kind[1:], minlength=n * 64).reshape(n, 64)
    follows = np.sqrt(follows / np.maximum(1, size)[:, None])

    same = np.diff(words.text) == 0
    count = np.bincount(words.text, minlength=n)
    again = np.bincount(words.text[1:][same & (np.diff(words.hashes) == 0)], minlength=n)
    pair = mix(words.hashes[:-1] + mix(words.hashes[1:]))[same]
    found = np.unique(np.stack([words.text[1:][same].astype(np.uint64), pair]), axis=1)[0] if len(pair) else np.zeros(0)
    distinct = np.bincount(found.astype(np.int64), minlength=n)
    pairs = np.maximum(1, count - 1)
    return np.column_stack([follows, again / pairs, np.where(count > 1, 1 - distinct / pairs, 0), np.log1p(count)])


def metadata_features(texts: list[bytes], columns: Sequence[Sequence]) -> np.ndarray:
    """One-hot buckets of the metadata columns' values, the length, and the number, length and repetition of lines."""
    parts = []
    for values in columns:
        bucket = np.array([0 if v is None else 1 + sum(str(v).encode()) % (BUCKETS - 1) for v in values], np.int64)
        parts.append(np.eye(BUCKETS)[bucket])
    lines = [t.split(b"\n") for t in texts]
    layout = [(np.log1p(len(t)), np.log1p(len(x)), np.log1p(len(t) / len(x)), 1 - len(set(x)) / len(x)) for t, x in zip(texts, lines)]
    return np.column_stack([*parts, np.array(layout).reshape(len(texts), 4)])


def fit_view(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> View:
    """Logistic regression with classes weighted alike, by damped Newton steps."""
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.column_stack([np.clip((x - centre) / spread, -8, 8), np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))

    def loss(b: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (z @ b)) + penalty / 2 * b @ b)

    b = np.zeros(z.shape[1])
    for _ in range(30):
        p = _probability(z @ b)
        slope = z.T @ (weight * (p - y)) + penalty * b
        step = np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + penalty * np.eye(len(b)), slope)
        rate, now = 1.0, loss(b)
        while rate > 1e-4 and loss(b - rate * step) > now:
            rate /= 2
        b = b - rate * step
        if rate * np.abs(step).max() < 1e-5:
            break
    return View(centre, spread, b)


def co_train(views: Sequence[np.ndarray], y: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Two views of the same documents; ``y`` is 0 or 1 where known and -1 elsewhere."""
    known = np.flatnonzero(y >= 0)
    # Every fourth labelled document of each class is kept for calibration.
    place = np.empty(len(known), int)
    for label in (0, 1):
        own = y[known] == label
        place[own] = np.arange(own.sum())
    kept = known[place % 4 == 3]
    if len(np.unique(y[kept])) < 2:
        kept = known
    taught = [y.copy(), y.copy()]
    for own in taught:
        if len(kept) < len(known):
            own[kept] = -1
    free = y < 0
    for turn in range(rounds + 1):
        fitted = [fit_view(x[own >= 0], own[own >= 0]) for x, own in zip(views, taught)]
        if turn == rounds:
            break
        for own, other in ((0, 1), (1, 0)):
            p = _probability(fitted[own].log_odds(views[own]))
            for label, sure in ((1, p), (0, 1 - p)):
                ask = np.flatnonzero(free & (taught[other] < 0) & (sure >= SURE))
                most = ask[np.argsort(-sure[ask], kind="stable")][: int(1 + SHARE * free.sum() / 2)]
                taught[other][most] = label
    odds = np.column_stack([v.log_odds(x[kept]) for v, x in zip(fitted, views)])
    return Model(*fitted, fit_view(np.clip(odds, -12, 12), y[kept]))


def _views(rows: pd.DataFrame, metadata: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, run in chunks(rows["text"].to_list()):
        part = rows.iloc[first: first + len(run)]
        columns = [part[c].where(part[c].notna(), None).to_list() for c in metadata]
        yield first, first + len(run), content_features(run), metadata_features(run, columns)


def fit(docs: DataFrame, labels: DataFrame, metadata: Sequence[str]) -> Model | None:
    """A model from ``docs`` (doc_id, text, metadata) and ``labels`` (doc_id, quality); None without both classes."""
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    parts = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    some = labels.where(parts < 1_000_000 * min(1.0, LABELLED / max(1, labels.count())))
    rows = docs.join(F.broadcast(some), "doc_id", "left")
    rows = rows.where(F.col("quality").isNotNull() | (parts >= 1_000_000 * (1 - min(0.5, POOL / max(1, docs.count())))))

    def view(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, content, page in _views(batch, metadata):
                yield pd.DataFrame({"quality": batch["quality"].to_numpy()[a:b], "content": [x.tobytes() for x in content], "page": [x.tobytes() for x in page]})

    columns = ["text", *metadata, F.coalesce("quality", F.lit(-1)).alias("quality")]
    sample = stored(rows.select(*columns).mapInPandas(view, "quality int, content binary, page binary"), "views").toPandas()
    y = sample["quality"].to_numpy()
    if not {0, 1} <= set(y.tolist()):
        return None
    return co_train([np.frombuffer(b"".join(sample[c]), np.float64).reshape(len(y), -1) for c in ("content", "page")], y)


def score_documents(docs: DataFrame, labels: DataFrame, training: Column, metadata: Sequence[str] = ("lang", "source")) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1, learned from the labels that ``training`` holds for."""
    model = fit(docs.select("doc_id", "text", *metadata), labels.where(training), metadata)
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            rows = pd.DataFrame(dict(zip(["text", *metadata], columns)))
            yield pd.Series(np.concatenate([np.zeros(0), *(shared.value.score(a, b) for _, _, a, b in _views(rows, metadata))]))

    return docs.withColumn("quality_score", score("text", *metadata))
