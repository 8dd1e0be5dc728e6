"""Ticker-day sentiment rollup and the per-ticker time-series features built on it.

The rollup is a partial-plus-final hash aggregation, so a heavily covered ticker
is combined map-side.  Features are row-framed windows over the rollup (one row
per ticker-day); every window shares one ``partitionBy('ticker').orderBy('date')``
specification so Spark sorts the panel once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreglint.operators.scoring import SCORE_COLUMNS

S = "sentiment_score_mean"

MEAN_INPUTS = ["positive", "negative", "neutral", *SCORE_COLUMNS, "combined_sentiment"]


def by_ticker():
    return Window.partitionBy("ticker").orderBy("date")


def frame(n: int):
    """The current row and up to ``n - 1`` earlier rows of the same ticker."""
    return by_ticker().rowsBetween(-(n - 1), 0)


def bucket_date(ts_col: str, time_window: str):
    """Calendar bucket of a UTC timestamp: the day, or the Monday starting its week."""
    if time_window in ("1D", "day", "1 day"):
        return F.to_date(F.col(ts_col))
    if time_window in ("1W", "week", "1 week"):
        return F.to_date(F.date_trunc("week", F.col(ts_col)))
    raise ValueError(f"unsupported time window {time_window!r}")


def daily_sentiment(scored: DataFrame, time_window: str = "day") -> DataFrame:
    """One row per ticker and day (or week) of scored texts."""
    s = scored.where(F.col("timestamp").isNotNull()) \
        .withColumn("date", bucket_date("timestamp", time_window))
    agg = s.groupBy("ticker", "date").agg(
        F.avg("sentiment_score").alias("sentiment_score_mean"),
        F.stddev_samp("sentiment_score").alias("sentiment_score_std"),
        F.min("sentiment_score").alias("sentiment_score_min"),
        F.max("sentiment_score").alias("sentiment_score_max"),
        *[F.avg(c).alias(f"{c}_mean") for c in MEAN_INPUTS],
        F.count(F.lit(1)).alias("num_texts"),
    )
    return agg.withColumns({"sentiment_volatility": F.col("sentiment_score_std"),
                            "negative_ratio": F.col("negative_mean")})


def lexicon_daily_scores(scored_lexicon: DataFrame) -> DataFrame:
    """Per ticker-day means of the five lexicon scores and the text count."""
    s = scored_lexicon.where(F.col("timestamp").isNotNull()) \
        .withColumn("date", F.to_date("timestamp"))
    return s.groupBy("ticker", "date").agg(
        *[F.avg(c).alias(f"{c}_mean") for c in SCORE_COLUMNS],
        F.count(F.lit(1)).alias("num_texts"))


ROLLING_NAMES = [f"sentiment_{k}_{n}d" for n in (1, 5, 21)
                 for k in ("rolling", "std", "min", "max")]
CHANGE_NAMES = [f"sentiment_{k}_{n}d" for n in (1, 5, 21) for k in ("pct_change", "change")]
VOLUME_WEIGHTED_NAMES = [f"volume_weighted_sentiment_{n}d" for n in (1, 5, 21)] + ["log_num_texts"]
SPIKE_NAMES = ["sentiment_zscore", "sentiment_spike_positive", "sentiment_spike_negative",
               "high_negative_flag"]


def momentum_columns(periods=(1, 5)) -> dict:
    return {f"sentiment_momentum_{p}d": F.col(S) - F.lag(S, p).over(by_ticker()) for p in periods}


def rolling_columns(windows=(1, 5, 21)) -> dict:
    cols = {}
    for n in windows:
        w = frame(n)
        cols[f"sentiment_rolling_{n}d"] = F.avg(S).over(w)
        cols[f"sentiment_std_{n}d"] = F.stddev_samp(S).over(w)
        cols[f"sentiment_min_{n}d"] = F.min(S).over(w)
        cols[f"sentiment_max_{n}d"] = F.max(S).over(w)
    return cols


def change_columns(periods=(1, 5, 21)) -> dict:
    cols = {}
    for n in periods:
        base = F.lag(S, n).over(by_ticker())
        cols[f"sentiment_pct_change_{n}d"] = F.try_divide(F.col(S), base) - 1
        cols[f"sentiment_change_{n}d"] = F.col(S) - base
    return cols


def spike_columns(threshold: float = 2.0) -> dict:
    whole = Window.partitionBy("ticker")
    z = (F.col(S) - F.avg(S).over(whole)) / (F.stddev_samp(S).over(whole) + F.lit(1e-8))
    return {"sentiment_zscore": z}


def spike_flags(threshold: float = 2.0) -> dict:
    return {
        "sentiment_spike_positive": F.when(F.col("sentiment_zscore") > threshold, 1).otherwise(0),
        "sentiment_spike_negative": F.when(F.col("sentiment_zscore") < -threshold, 1).otherwise(0),
        "high_negative_flag": F.when(F.col("negative_ratio") > 0.5, 1).otherwise(0),
    }


def volume_weighted_columns(windows=(1, 5, 21)) -> dict:
    cols = {}
    for n in windows:
        w = frame(n)
        full = F.count(F.lit(1)).over(w) == n
        ratio = F.sum(F.col(S) * F.col("num_texts")).over(w) / (
            F.sum("num_texts").over(w) + F.lit(1e-8))
        cols[f"volume_weighted_sentiment_{n}d"] = F.when(full, ratio)
    cols["log_num_texts"] = F.log1p(F.col("num_texts"))
    return cols


def sentiment_momentum(daily: DataFrame) -> DataFrame:
    return daily.withColumns(momentum_columns())


def sentiment_rolling(daily: DataFrame) -> DataFrame:
    return daily.withColumns(rolling_columns())


def sentiment_change(daily: DataFrame) -> DataFrame:
    return daily.withColumns(change_columns())


def sentiment_spikes(daily: DataFrame) -> DataFrame:
    return daily.withColumns(spike_columns()).withColumns(spike_flags())


def volume_weighted_sentiment(daily: DataFrame) -> DataFrame:
    return daily.withColumns(volume_weighted_columns())


def sentiment_panel(daily: DataFrame) -> DataFrame:
    """The daily rollup with all sentiment features, in one sort of the panel."""
    return (daily.withColumns(momentum_columns()).withColumns(rolling_columns())
            .withColumns(change_columns()).withColumns(spike_columns())
            .withColumns(spike_flags()).withColumns(volume_weighted_columns()))


def forward_fill(panel: DataFrame, columns: list[str], keys=("ticker",), order="date") -> DataFrame:
    """Replace each null with the ticker's latest earlier non-null value, else 0."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    types = dict(panel.dtypes)
    return panel.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(0).cast(types[c]))
        for c in columns})


def sentiment_leaders(daily: DataFrame, k: int = 10, exclude: str = "SECTOR") -> DataFrame:
    """The ``k`` tickers with the best five-row mean sentiment on the latest date."""
    roll = daily.select("ticker", "date", F.avg(S).over(frame(5)).alias("sentiment_rolling_5d"))
    latest = daily.agg(F.max("date").alias("date"))
    day = roll.join(F.broadcast(latest), "date").where(F.col("ticker") != exclude)
    order = [F.round("sentiment_rolling_5d", 9).desc(), F.col("ticker").asc()]
    top = day.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ticker", "sentiment_rolling_5d")
