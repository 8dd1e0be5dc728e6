"""Price panel and technical features.

The panel has one row per ticker and trading day, so it is small next to the raw
feeds; all features are row-framed windows sharing one per-ticker date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ["Open", "High", "Low", "Close", "Volume"]


def by_ticker():
    return Window.partitionBy("ticker").orderBy("date")


def frame(n: int):
    return by_ticker().rowsBetween(-(n - 1), 0)


def ingest_prices(bars: DataFrame, tickers: list[str] | None = None, start=None,
                  end=None) -> DataFrame:
    """One bar per (ticker, date) in range: the latest delivery wins, values untouched.

    Bars are partitioned by ticker once: the choice (the first row per ticker-day
    by descending ``ingested_at``) and every later per-ticker window reuse that
    partitioning and sort, so the panel costs one shuffle, and columns a query does
    not use are pruned from the scan.  A ticker has at most one bar per day and
    delivery, so no partition grows beyond one ticker's history.
    """
    b = bars
    if tickers is not None:
        b = b.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        b = b.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        b = b.where(F.col("date") <= F.lit(end).cast("date"))
    newest = Window.partitionBy("ticker", "date").orderBy(F.col("ingested_at").desc())
    latest = (b.repartition("ticker").withColumn("_rn", F.row_number().over(newest))
              .where(F.col("_rn") == 1))
    return latest.select("ticker", "date", *BAR_VALUES, "ingested_at")


def weekday_filter(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows dated Monday to Friday (holidays are not known)."""
    return df.where(~F.dayofweek(date_col).isin(1, 7))


def price_panel(bars: DataFrame) -> DataFrame:
    """Latest bar per ticker-day, weekends removed."""
    return weekday_filter(ingest_prices(bars))


def ratio_minus_one(num, den):
    return F.try_divide(num, F.when(den != 0, den)) - 1


def forward_return_columns(periods=(1, 5, 21)) -> dict:
    return {f"forward_return_{p}d": ratio_minus_one(F.lead("Close", p).over(by_ticker()),
                                                     F.col("Close")) for p in periods}


def historical_return_columns(periods=(1, 5, 21)) -> dict:
    return {f"historical_return_{p}d": ratio_minus_one(F.col("Close"),
                                                        F.lag("Close", p).over(by_ticker()))
            for p in periods}


def volatility_columns(windows=(5, 21)) -> dict:
    cols = {"daily_return": ratio_minus_one(F.col("Close"), F.lag("Close", 1).over(by_ticker()))}
    return cols, {f"volatility_{n}d": F.stddev_samp("daily_return").over(frame(n)) for n in windows}


def moving_average_columns(windows=(5, 21, 50)) -> tuple[dict, dict]:
    sma = {f"sma_{n}": F.avg("Close").over(frame(n)) for n in windows}
    ratios = {f"price_to_sma_{n}": F.try_divide(F.col("Close"), F.when(F.col(f"sma_{n}") != 0,
                                                                         F.col(f"sma_{n}")))
              for n in windows if n != 5}
    return sma, ratios


def rsi_columns(period: int = 14) -> tuple[dict, dict]:
    change = F.coalesce(F.col("Close") - F.lag("Close", 1).over(by_ticker()),
                        F.when(F.lag("Close", 1).over(by_ticker()).isNull(), F.lit(0.0)))
    step = {"_change": change}
    w = frame(period)
    gain = F.avg(F.when(F.col("_change") > 0, F.col("_change")).otherwise(0.0)).over(w)
    loss = F.avg(F.when(F.col("_change") < 0, -F.col("_change")).otherwise(0.0)).over(w)
    return step, {"rsi": F.lit(100.0) - F.lit(100.0) / (1 + gain / (loss + F.lit(1e-8)))}


def forward_returns(panel: DataFrame) -> DataFrame:
    return panel.withColumns(forward_return_columns())


def historical_returns(panel: DataFrame) -> DataFrame:
    return panel.withColumns(historical_return_columns())


def price_volatility(panel: DataFrame) -> DataFrame:
    first, second = volatility_columns()
    return panel.withColumns(first).withColumns(second)


def moving_averages(panel: DataFrame) -> DataFrame:
    sma, ratios = moving_average_columns()
    return panel.withColumns(sma).withColumns(ratios)


def rsi(panel: DataFrame) -> DataFrame:
    step, out = rsi_columns()
    return panel.withColumns(step).withColumns(out).drop("_change")


def relative_strength(panel_with_returns: DataFrame, benchmark: str = "MXB") -> DataFrame:
    """Five-row return minus the benchmark's on the same date.

    The benchmark series has one row per date, so it is broadcast into the join.
    """
    bench = (panel_with_returns.where(F.col("ticker") == benchmark)
             .select("date", F.col("historical_return_5d").alias("benchmark_return_5d")))
    out = panel_with_returns.join(F.broadcast(bench), "date", "left")
    return out.withColumn("relative_strength_5d",
                          F.col("historical_return_5d") - F.col("benchmark_return_5d"))


TECHNICAL_FEATURES = [
    "historical_return_1d", "historical_return_5d", "historical_return_21d", "daily_return",
    "volatility_5d", "volatility_21d", "sma_5", "sma_21", "sma_50", "price_to_sma_21",
    "price_to_sma_50", "rsi", "benchmark_return_5d", "relative_strength_5d",
]
LABELS = ["forward_return_1d", "forward_return_5d", "forward_return_21d"]


def technical_features(panel: DataFrame, benchmark: str = "MXB") -> DataFrame:
    """OHLCV with labels and all technical features; features forward-filled per ticker, labels not."""
    vol1, vol2 = volatility_columns()
    sma, ratios = moving_average_columns()
    step, r = rsi_columns()
    p = (panel.withColumns(forward_return_columns()).withColumns(historical_return_columns())
         .withColumns(vol1).withColumns(vol2).withColumns(sma).withColumns(ratios)
         .withColumns(step).withColumns(r).drop("_change"))
    p = relative_strength(p, benchmark)
    w = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(0.0))
              for c in TECHNICAL_FEATURES}
    return p.withColumns(filled).select("ticker", "date", *BAR_VALUES, *LABELS,
                                        *TECHNICAL_FEATURES)
