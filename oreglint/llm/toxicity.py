"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic.  Words and word beginnings that make up a far
larger share of the words of toxic than of clean documents, and more than chance allows, mark
the toxic tokens of the toxic documents.  Occurrences count, not documents, so that a language
with a handful of labelled documents has its toxic words found too.  The field learns from runs of tokens so labelled, with the word, its
beginnings and its length as features and a score for each pair of neighbouring states.
For every text, forward and backward passes give each token's probability of lying in a
toxic span.  The highest of these and their sum over the spans, through a logistic curve fitted on the
labelled documents, make the document's score.

The field is fitted on at most LABELLED documents of each class, chosen by the hash of
their ids.  All texts are scored whole, in runs of RUN tokens.

Null, empty and blank texts score as a document without toxic tokens.  Without toxic or
without clean labelled texts, every score is 0.  Null labels count as none.  Repeated rows
are scored each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.llm.storage import keep_keys, stored
from oreglint.llm.words import Words, chunks, encode, mix, split_words

#: Labelled documents of each class that the field is fitted on.
LABELLED = 5_000
#: Tokens that form one chain, and runs that one document gives for fitting.
RUN, RUNS_OF_DOCUMENT = 32, 3
#: Lengths in bytes of the word beginnings that are features; size of the weight table.
HEADS, WEIGHTS = (3, 4, 5, 6, 7, 8), 1 << 18
#: How many times larger a telling feature's share of the words of toxic documents is, the toxic documents that
#: hold it at least, and the occurrences that one document counts for, so that no repeated line decides.
TIMES, HOLDERS, OCCURRENCES = 20, 3, 8
#: Probability from which a token is reported as part of a span.
SPAN = 0.5

#: Runs of characters that take as many bytes in lower case.
_SAME_SIZE = re.compile("[^" + "".join(c for c in map(chr, range(128, 1 << 17)) if len(encode(c.lower())) != len(encode(c))) + "]+")

SCHEMA = "score double, spans array<struct<start:long,end:long,probability:double>>"


class Field(NamedTuple):
    """Weights of the toxic state's features, scores of state pairs and of the first state, and the document curve."""

    weights: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    curve: np.ndarray


def lower_case(text: bytes) -> bytes:
    """The text in lower case, with every character in its place; words in A-Z are left to ``split_words``."""
    return text if text.isascii() else encode(_SAME_SIZE.sub(lambda run: run[0].lower(), text.decode("utf-8", "surrogatepass")))


def token_features(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Words, and for each its features: word, beginnings and length, as 64-bit hashes."""
    words, heads = split_words([lower_case(text) for text in texts], HEADS)
    length = np.minimum(words.end - words.start, 20).astype(np.uint64)
    kinds = [words.hashes, *heads, length]
    return words, np.stack([mix(h + np.uint64(i)) for i, h in enumerate(kinds)], axis=1)


def runs(words: Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Run and place in it of each token; runs don't cross texts."""
    begin = np.searchsorted(words.text, np.arange(n_texts))
    at = np.arange(len(words.text)) - begin[words.text]
    starts = at % RUN == 0
    return np.cumsum(starts) - 1, at % RUN


def passes(emission: np.ndarray, filled: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages, each scaled to sum 1, of chains as rows."""
    n, length = emission.shape
    local = np.stack([np.ones((n, length)), np.exp(np.clip(emission, -30, 30))], axis=2)
    step = np.exp(pairs)
    ahead, back = np.empty((n, length, 2)), np.empty((n, length, 2))
    message = local[:, 0] * np.exp(first)
    ahead[:, 0] = message / message.sum(axis=1, keepdims=True)
    for t in range(1, length):
        message = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = message / message.sum(axis=1, keepdims=True)
    back[:, -1] = 0.5
    for t in range(length - 2, -1, -1):
        message = (back[:, t + 1] * local[:, t + 1]) @ step.T
        # What follows the end of a text says nothing about it.
        message = np.where(filled[:, t + 1, None], message / message.sum(axis=1, keepdims=True), 0.5)
        back[:, t] = message
    return ahead, back


def marginals(emission: np.ndarray, filled: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    ahead, back = passes(emission, filled, pairs, first)
    both = ahead * back
    return both[:, :, 1] / both.sum(axis=2)


def fit_field(features: np.ndarray, states: np.ndarray, filled: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, pair scores and first scores of largest penalised likelihood, by adaptive gradient steps."""
    weights, pairs, first = np.zeros(WEIGHTS), np.zeros((2, 2)), np.zeros(2)
    moved = [np.full(x.shape, 1e-6) for x in (weights, pairs, first)]
    rng = np.random.default_rng(3)
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(len(features)), max(1, len(features) // 1024)):
            f, y, m = features[part], states[part], filled[part]
            emission = np.where(m, weights[f].sum(axis=2), 0.0)
            ahead, back = passes(emission, m, pairs, first)
            p = ahead * back
            p = p[:, :, 1] / p.sum(axis=2)
            local = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=2)
            joint = ahead[:, :-1, :, None] * np.exp(pairs) * (local * back)[:, 1:, None, :]
            joint /= joint.sum(axis=(2, 3), keepdims=True)
            both = m[:, 1:]
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
            miss = np.where(m, y - p, 0.0)
            slope = np.zeros(WEIGHTS)
            np.add.at(slope, f[m].ravel(), np.repeat(miss[m], f.shape[2]))
            start = np.array([(1 - y[:, 0]).sum() - (1 - p[:, 0]).sum(), y[:, 0].sum() - p[:, 0].sum()])
            for value, gain, sums in ((weights, slope, moved[0]), (pairs, seen - joint[both].sum(axis=0), moved[1]), (first, start, moved[2])):
                gain = (gain - 1e-3 * value) / len(part)
                sums += gain ** 2
                value += 0.3 * gain / np.sqrt(sums)
    return weights, pairs, first


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic curve over documents' evidence; more evidence never lowers a score.

    Documents count alike, not classes: where some toxic labels are wrong, equal classes would
    turn texts without toxic spans into toxic ones.
    """
    centre, spread = evidence.mean(axis=0), evidence.std(axis=0) + 1e-9
    x = np.column_stack([(evidence - centre) / spread, np.ones(len(evidence))])
    b = np.zeros(x.shape[1])
    for _ in range(1000):
        p = 1 / (1 + np.exp(-x @ b))
        b += x.T @ (toxic - p) / len(x) - 1e-3 * b
        b[:-1] = np.maximum(b[:-1], 0)
    slope = b[:-1] / spread
    return np.append(slope, b[-1] - slope @ centre)


def evidence_of(texts: list[bytes], field: Field) -> tuple[np.ndarray, Words, np.ndarray]:
    """Per text: log odds of the most toxic token and log of the sum over toxic spans; and every token's probability."""
    words, features = token_features(texts)
    most, total = np.full(len(texts), 1e-6), np.zeros(len(texts))
    p = np.zeros(len(words.text))
    if len(p):
        run, place = runs(words, len(texts))
        emission, filled = np.zeros((run[-1] + 1, RUN)), np.zeros((run[-1] + 1, RUN), bool)
        emission[run, place] = field.weights[features % np.uint64(WEIGHTS)].sum(axis=1)
        filled[run, place] = True
        p = marginals(emission, filled, field.pairs, field.first)[run, place]
        np.maximum.at(most, words.text, p)
        total += np.bincount(words.text, np.where(p >= SPAN, p, 0), len(texts))
    most = np.clip(most, 1e-6, 1 - 1e-6)
    return np.column_stack([np.log(most / (1 - most)), np.log1p(total)]), words, p


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text, toxic) of a bounded share of the labelled documents of each class."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    count = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = [min(1.0, LABELLED / max(1, count.get(k, 0))) for k in (0, 1)]
    limit = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * 1_000_000
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    texts = keep_keys(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")), some.select("doc_id"), "doc_id")
    return texts.join(F.broadcast(some), "doc_id")


def telling_features(texts: DataFrame) -> np.ndarray:
    """Word and beginning hashes that are more frequent in toxic documents, word for word, than chance allows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            label = rows["toxic"].to_numpy()
            for first, run in chunks(rows["text"].to_list()):
                words, features = token_features(run)
                if len(words.text):
                    found = []
                    for kind in range(features.shape[1] - 1):
                        pair, times = np.unique(np.stack([words.text.astype(np.uint64), features[:, kind]]), axis=1, return_counts=True)
                        times, toxic = np.minimum(times, OCCURRENCES), label[first + pair[0].astype(np.int64)]
                        found.append(pd.DataFrame({"feature": pair[1].view(np.int64), "toxic": times * toxic, "clean": times * (1 - toxic), "holders": toxic}))
                    # Every word counts once more under 0, for the totals.
                    found.append(found[0].assign(feature=0, holders=0))
                    yield pd.concat(found).groupby("feature", as_index=False).sum()

    counts = texts.select("text", "toxic").mapInPandas(count, "feature long, toxic long, clean long, holders long")
    counts = stored(counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "holders")]), "feature-counts")
    total = counts.where("feature = 0").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return np.zeros(0, np.uint64)
    share = total["toxic"] / (total["toxic"] + total["clean"])
    n = F.col("toxic") + F.col("clean")
    # Chernoff's bound on the chance that so many of n occurrences fall into toxic documents.
    surprise = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0)
    telling = counts.where((F.col("holders") >= HOLDERS) & (F.col("clean") * float(total["toxic"]) * TIMES <= F.col("toxic") * float(total["clean"]))
                           & (surprise >= float(np.log(2.0 * counts.count()))))
    return np.sort(telling.select("feature").toPandas()["feature"].to_numpy(np.int64).view(np.uint64))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Field | None:
    """A field from the documents that ``labels`` (doc_id, toxic) names; None without both classes."""
    texts = stored(labelled_texts(docs, labels, doc_id, text), "labelled")
    count = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(count) < 2:
        return None
    telling = telling_features(texts)
    if not len(telling):
        return None

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            label = rows["toxic"].to_numpy()
            for first, run in chunks(rows["text"].to_list()):
                words, features = token_features(run)
                if not len(words.text):
                    continue
                state = np.isin(features[:, :-1], telling).any(axis=1) & (label[first + words.text] == 1)
                number, place = runs(words, len(run))
                ids, states = np.full((number[-1] + 1, RUN, features.shape[1]), -1, np.int32), np.zeros((number[-1] + 1, RUN), np.int8)
                ids[number, place], states[number, place] = features % np.uint64(WEIGHTS), state
                of = words.text[place == 0]
                # Runs with toxic tokens first, the others in an order that looks random.
                order = np.lexsort((mix(np.arange(len(of), dtype=np.uint64)), ~states.any(axis=1), of))
                rank = np.arange(len(of)) - np.searchsorted(of[order], of[order])
                keep = order[(rank < RUNS_OF_DOCUMENT) & ((label[first + of[order]] == 0) | states[order].any(axis=1))]
                yield pd.DataFrame({"ids": [x.tobytes() for x in ids[keep]], "states": [x.tobytes() for x in states[keep]]})

    sample = texts.select("text", "toxic").mapInPandas(cut, "ids binary, states binary").toPandas()
    ids = np.frombuffer(b"".join(sample["ids"]), np.int32).reshape(len(sample), RUN, -1)
    states = np.frombuffer(b"".join(sample["states"]), np.int8).reshape(len(sample), RUN).astype(np.int64)
    field = Field(*fit_field(np.maximum(ids, 0), states, ids[:, :, 0] >= 0), np.zeros(3))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first, run in chunks(rows["text"].to_list()):
                evidence, _, _ = evidence_of(run, field)
                yield pd.DataFrame({"most": evidence[:, 0], "total": evidence[:, 1], "toxic": rows["toxic"].to_numpy()[first: first + len(run)]})

    seen = texts.select("text", "toxic").mapInPandas(weigh, "most double, total double, toxic int").toPandas()
    return field._replace(curve=fit_curve(seen[["most", "total"]].to_numpy(), seen["toxic"].to_numpy()))


def scorer(spark, field: Field | None):
    """A column function from text to its score and toxic spans (first and end character, probability)."""
    if field is None:
        return lambda text: F.struct(F.lit(0.0).alias("score"), F.array().cast("array<struct<start:long,end:long,probability:double>>").alias("spans"))
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf(SCHEMA)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = shared.value
        for texts in batches:
            scores, spans = [np.zeros(0)], []
            for _, run in chunks(texts.to_list()):
                evidence, words, p = evidence_of(run, field)
                scores.append(1 / (1 + np.exp(-np.clip(evidence @ field.curve[:-1] + field.curve[-1], -30, 30))))
                found: list[list[dict]] = [[] for _ in run]
                for i in np.flatnonzero(p >= SPAN):
                    k = words.text[i]
                    start, end = words.start[i] - words.offset[k], words.end[i] - words.offset[k]
                    before = len(run[k][:start].decode("utf-8", "replace"))
                    found[k].append({"start": before, "end": before + len(run[k][start:end].decode("utf-8", "replace")), "probability": float(p[i])})
                spans += found
            yield pd.DataFrame({"score": np.concatenate(scores), "spans": spans})

    return lambda text: score(text)


def score_documents(docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``toxicity`` (score, spans), learned from the labelled rows that ``training`` holds for."""
    field = fit(docs, labels.where(training), doc_id, text)
    return docs.withColumn("toxicity", scorer(docs.sparkSession, field)(F.col(text)))
