"""Text scoring: domain lexicon scores, the sentiment classifier and their blend.

Lexicon scores count each phrase once if it occurs as a substring of the
lower-cased text.  A lexicon of bounded size becomes a constant array inside a
single projection (no shuffle), from which each text picks the phrases that it
contains.  A larger lexicon takes an exact join path: texts are cut into their
substrings of the lengths the phrases have and equi-joined to the phrases.
"""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.functions.formatting import sql_literal, sql_name
from oreglint.functions.matching import stands_alone, substrings_of_lengths

# Lexicon category -> output column, with the clamp applied to the summed weights.
CATEGORY_COLUMNS = {
    "supply_risk": ("supply_risk_score", (-1.0, None)),
    "demand": ("demand_score", (-1.0, 1.0)),
    "cost_pressure": ("cost_pressure_score", (-1.0, None)),
    "regulatory": ("regulatory_risk_score", (-1.0, None)),
    "production": ("production_sentiment", (-1.0, 1.0)),
}
SCORE_COLUMNS = [c for c, _ in CATEGORY_COLUMNS.values()]

# Lexicons up to this size become inline tests; larger ones are joined.
MAX_INLINE_PHRASES = 300
# Phrases that the stand-in model may hold in a worker.
MAX_MODEL_PHRASES = 200_000
# Weights are summed as whole numbers of this unit, so that their order doesn't matter.
WEIGHT_UNIT = 10_000

# Class probabilities given to blank text (no evidence either way).
BLANK_PROBABILITIES = (0.33, 0.33, 0.34)

_BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"


def _entries(lexicon: DataFrame) -> DataFrame:
    """(category, phrase, units): lower-cased phrases with their weights in whole units."""
    return lexicon.select("category", F.lower("phrase").alias("phrase"),
                          F.round(F.col("weight") * WEIGHT_UNIT).cast("long").alias("units")).distinct()


def lexicon_entries(lexicon: DataFrame, limit: int = MAX_MODEL_PHRASES) -> list[tuple[str, str, int]] | None:
    """The lexicon as (category, lower-cased phrase, weight in units), or None beyond ``limit``."""
    rows = _entries(lexicon).limit(limit + 1).collect()
    return None if len(rows) > limit else [tuple(r) for r in rows]


def _clamp(col: Column, lo: float | None, hi: float | None) -> Column:
    if lo is not None:
        col = F.greatest(col, F.lit(lo))
    if hi is not None:
        col = F.least(col, F.lit(hi))
    return col


def _phrase_table(entries: list[tuple[str, str, int]]) -> Column:
    """A constant array with an entry for each phrase: its weight in each category, and whether any is above or below 0."""
    found: dict[str, dict] = {}
    for category, phrase, units in entries:
        e = found.setdefault(phrase, dict.fromkeys([*CATEGORY_COLUMNS, "_p", "_n"], 0))
        if category in CATEGORY_COLUMNS:
            e[category] += units
        if units:
            e["_p" if units > 0 else "_n"] = 1
    rows = (", ".join([f"{sql_literal(p)} AS phrase", *(f"{v}L AS {sql_name(k)}" for k, v in e.items())]) for p, e in sorted(found.items()))
    return F.expr(f"array({', '.join(f'struct({r})' for r in rows)})")


def _sums_inline(texts: DataFrame, entries, text_col: str, whole_words: bool) -> DataFrame:
    """Phrase sums from a constant table of phrases, of which each text keeps those it contains.

    The test is one small expression for all phrases.  One expression for each phrase would
    make a method so long that the JVM never compiles it.
    """
    sums = {**{c: f"_t_{c}" for c in CATEGORY_COLUMNS}, "_p": "_p", "_n": "_n"}
    if not entries:
        return texts.select("*", *[F.lit(0).alias(name) for name in sums.values()])

    def contained(low: Column) -> Column:
        def test(e: Column) -> Column:
            hit = F.contains(low, e["phrase"])
            return hit & stands_alone(low, e["phrase"]) if whole_words else hit
        return F.filter(_phrase_table(entries), test)

    # The array of one element lower-cases a text once for all phrases.
    hits = F.transform(F.array(F.lower(F.col(text_col))), contained)[0]

    def total(key: str) -> Column:
        return F.aggregate("_hits", F.lit(0).cast("long"), lambda acc, e: acc + e[key])

    return texts.withColumn("_hits", hits).select(*texts.columns, *[total(k).alias(name) for k, name in sums.items()])


def _sums_joined(texts: DataFrame, lexicon: DataFrame, text_col: str, whole_words: bool) -> DataFrame:
    """The same sums for a lexicon of any size: substrings of each distinct text meet the phrases.

    The text itself, never null, is the key on which the sums come back.
    """
    lex = _entries(lexicon).where(F.length("phrase") > 0).withColumnRenamed("phrase", "_k")
    lengths = [r[0] for r in lex.select(F.length("_k")).distinct().collect()]
    keyed = texts.withColumn("_low", F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    grams = keyed.select("_low").distinct().select("_low", F.explode(substrings_of_lengths(F.col("_low"), lengths)).alias("_k"))
    hits = grams.join(lex, "_k")
    if whole_words:
        hits = hits.where(stands_alone(F.col("_low"), F.col("_k")))
    sums = hits.groupBy("_low").agg(
        *[F.sum(F.when(F.col("category") == c, F.col("units"))).alias(f"_t_{c}") for c in CATEGORY_COLUMNS],
        F.count_distinct(F.when(F.col("units") > 0, F.col("_k"))).alias("_p"),
        F.count_distinct(F.when(F.col("units") < 0, F.col("_k"))).alias("_n"))
    added = [c for c in sums.columns if c != "_low"]
    return keyed.join(sums, "_low", "left").select(*texts.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in added])


def _phrase_sums(texts: DataFrame, lexicon: DataFrame, text_col: str, whole_words: bool) -> DataFrame:
    """``texts`` with the summed weights by category and the numbers of positive and negative phrases."""
    entries = lexicon_entries(lexicon, MAX_INLINE_PHRASES)
    if entries is None:
        return _sums_joined(texts, lexicon, text_col, whole_words)
    return _sums_inline(texts, entries, text_col, whole_words)


def _score_columns() -> list[Column]:
    return [_clamp(F.col(f"_t_{cat}").cast("double") / F.lit(float(WEIGHT_UNIT)), lo, hi).alias(name)
            for cat, (name, (lo, hi)) in CATEGORY_COLUMNS.items()]


def _probability_columns(text: Column) -> list[Column]:
    """Softmax of the logits (positive phrases, negative phrases, 1)."""
    ep, en, eu = F.exp(F.col("_p").cast("double")), F.exp(F.col("_n").cast("double")), F.lit(float(np.e))
    return [F.when(is_blank(text), F.lit(blank)).otherwise(e / (ep + en + eu)).alias(name)
            for name, e, blank in zip(("positive", "negative", "neutral"), (ep, en, eu), BLANK_PROBABILITIES)]


def is_blank(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(_BLANK_PATTERN)


def lexicon_scores(texts: DataFrame, lexicon: DataFrame, text_col: str = "text", whole_words: bool = False) -> DataFrame:
    """Append the five lexicon score columns to ``texts``."""
    return _phrase_sums(texts, lexicon, text_col, whole_words).select(*texts.columns, *_score_columns())


def stand_in_probabilities(texts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Deterministic stand-in classifier as built-in expressions.

    Its logits count the distinct lexicon phrases present with positive and with negative weight.
    """
    out = _phrase_sums(texts, lexicon, text_col, False).select(*texts.columns, *_probability_columns(F.col(text_col)))
    return out.withColumn("sentiment_score", F.col("positive") - F.col("negative"))


def combined_sentiment(scored: DataFrame) -> DataFrame:
    """Blend of model score and lexicon scores; the regulatory score is not part of it."""
    return scored.withColumn(
        "combined_sentiment",
        0.5 * F.col("sentiment_score") + 0.2 * F.col("demand_score")
        + 0.1 * (F.col("supply_risk_score") + F.col("cost_pressure_score")
                 + F.col("production_sentiment")))


def score_texts(texts: DataFrame, lexicon: DataFrame, text_col: str = "text",
                whole_words: bool = False) -> DataFrame:
    """Texts with stand-in class probabilities, lexicon scores and the combined sentiment.

    Each phrase is tested once per text; both the lexicon scores and the stand-in
    model's counts read the same test results.
    """
    summed = _phrase_sums(texts, lexicon, text_col, whole_words)
    out = summed.select(*texts.columns, *_score_columns(), *_probability_columns(F.col(text_col)))
    return combined_sentiment(out.withColumn("sentiment_score", F.col("positive") - F.col("negative")))


# ---------------------------------------------------------------------------
# Pluggable classifier: any model exposing ``predict_logits(list[str]) -> (n, 3)``
# for (positive, negative, neutral), created once per Python worker.

class PhraseCountModel:
    """Stand-in model: logits are the counts of positive and negative phrases present, and 1.

    It reads the whole text; it has no token limit.
    """

    max_tokens = None

    def __init__(self, positive: list[str], negative: list[str]):
        self.positive = [p.lower() for p in positive if p]
        self.negative = [p.lower() for p in negative if p]

    def predict_logits(self, texts: list[str]) -> np.ndarray:
        out = np.ones((len(texts), 3), dtype=float)
        for i, t in enumerate(texts):
            low = (t or "").lower()
            out[i, 0] = sum(1 for p in self.positive if p in low)
            out[i, 1] = sum(1 for p in self.negative if p in low)
        return out


# Models that a worker keeps; the oldest goes first.
WORKER_MODELS = 2
_CACHE_MODULE = "_oreglint_worker_models"


def _worker_models() -> dict:
    """A model cache that lives as long as the Python worker process.

    Worker code is shipped by value, so its own globals are rebuilt for every task;
    the cache hangs off ``sys.modules`` instead, which a reused worker keeps.
    """
    holder = sys.modules.get(_CACHE_MODULE)
    if holder is None:
        holder = types.ModuleType(_CACHE_MODULE)
        holder.models = {}
        sys.modules[_CACHE_MODULE] = holder
    return holder.models


def _worker_model(key: str, factory: Callable[[], object]):
    models = _worker_models()
    model = models.get(key)
    if model is None:
        while len(models) >= WORKER_MODELS:
            models.pop(next(iter(models)))
        model = models[key] = factory()
    return model


def truncate_tokens(text: str, max_tokens: int | None) -> str:
    if max_tokens is None:
        return text
    return " ".join(text.split()[:max_tokens])


def classify_sentiment(texts: DataFrame, model_factory: Callable[[], object],
                       text_col: str = "text", batch_rows: int = 256) -> DataFrame:
    """Class probabilities from a pluggable model, Arrow-batched; the model loads once per worker.

    Blank text gets 0.33, 0.33, 0.34.  Each row's result depends only on its text.
    """
    key = uuid.uuid4().hex

    @F.pandas_udf("positive double, negative double, neutral double")
    def _classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _worker_model(key, model_factory)
        limit = getattr(model, "max_tokens", None)
        for s in batches:
            vals = s.fillna("").tolist()
            probs = np.tile(np.array(BLANK_PROBABILITIES), (len(vals), 1))
            idx = [i for i, v in enumerate(vals) if v.strip()]
            for lo in range(0, len(idx), batch_rows):
                part = idx[lo:lo + batch_rows]
                logits = np.asarray(model.predict_logits(
                    [truncate_tokens(vals[i], limit) for i in part]), dtype=float)
                logits = logits - logits.max(axis=1, keepdims=True)
                e = np.exp(logits)
                probs[part] = e / e.sum(axis=1, keepdims=True)
            yield pd.DataFrame(probs, columns=["positive", "negative", "neutral"])

    out = texts.withColumn("_probs", _classify(F.col(text_col)))
    return (out.withColumns({"positive": F.col("_probs.positive"),
                             "negative": F.col("_probs.negative"),
                             "neutral": F.col("_probs.neutral")}).drop("_probs")
            .withColumn("sentiment_score", F.col("positive") - F.col("negative")))


def phrase_count_factory(lexicon: DataFrame) -> Callable[[], PhraseCountModel]:
    """A factory for the stand-in model built from a (size-checked) lexicon."""
    entries = lexicon_entries(lexicon)
    if entries is None:
        raise ValueError(f"the stand-in model holds at most {MAX_MODEL_PHRASES} phrases")
    pos = sorted({p for _, p, w in entries if w > 0})
    neg = sorted({p for _, p, w in entries if w < 0})
    return lambda: PhraseCountModel(pos, neg)
