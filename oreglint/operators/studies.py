"""Studies of what moves returns: text scores by feed and horizon, and earnings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreglint.functions.stats import spearman
from oreglint.operators import ingest, prices
from oreglint.operators.scoring import SCORE_COLUMNS

SIGNALS = ["sentiment_score", *SCORE_COLUMNS, "combined_sentiment"]
HORIZONS = [1, 5, 21]
FEEDS = 4

#: An array as long as a landed payload can be.
ALL = 2 ** 31 - 1


def signal_study(scored: DataFrame, forward: DataFrame) -> DataFrame:
    """Rank correlation of each feed's daily mean scores with later returns, for all signals and horizons at once.

    ``scored`` has texts with feed_rank, ticker, timestamp and scores, ``forward`` the returns by
    ticker and date.  Every feed, signal and horizon has a row, with ic 0 where there are
    no pairs.  Values count as equal if they agree to nine decimals.
    """
    daily = scored.where(F.col("timestamp").isNotNull()).groupBy("feed_rank", "ticker", F.to_date("timestamp").alias("date")) \
        .agg(*(F.round(F.avg(c), 9).alias(c) for c in SIGNALS))
    returns = {f"forward_return_{h}d": h for h in HORIZONS}
    pairs = daily.join(forward.select("ticker", "date", *(F.round(c, 9).alias(c) for c in returns)), ["ticker", "date"])
    found = spearman(pairs, ["feed_rank"], SIGNALS, list(returns)).withColumnsRenamed({"x": "signal", "y": "return"})
    every = scored.sparkSession.createDataFrame([(f, s, c, h) for f in range(1, FEEDS + 1) for s in SIGNALS for c, h in returns.items()],
                                                "feed_rank int, signal string, return string, horizon int")
    return every.join(found, ["feed_rank", "signal", "return"], "left").select(
        "feed_rank", "signal", "horizon", F.coalesce("ic", F.lit(0.0)).alias("ic"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def reports(payloads: DataFrame) -> DataFrame:
    """(ticker, reported_date, surprise_pct) of every report with EPS numbers and a date; of repeats, the newest fetch's first."""
    fetched = payloads.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    quarters = ingest.earnings_surprise(ingest.ingest_earnings(payloads, ALL)).join(fetched, "fetch_id")
    newest = F.struct("fetched_at", "fetch_id", -F.col("quarter_pos"))
    return quarters.where(F.col("reported_date").isNotNull()).groupBy("ticker", "reported_date") \
        .agg(F.max_by("surprise_pct", newest).alias("surprise_pct"))


def _days(first: int, last: int):
    """The days from ``first`` to ``last`` days after the report, one row each."""
    return F.explode(F.sequence(F.date_add("reported_date", first), F.date_add("reported_date", last)))


def earnings_reaction(payloads: DataFrame, panel: DataFrame, scored: DataFrame, benchmark: str = "MXB") -> DataFrame:
    """Returns and mean text sentiment before and after each earnings report, beside its surprise.

    Trading rows count from the ticker's first bar within a week of the report: the return
    before goes from row -3 to row -1, the one after from row -1 to row 5.  ``excess_return`` takes
    off what the benchmark made between the same two dates.
    """
    events = reports(payloads)
    order = Window.partitionBy("ticker").orderBy("date")
    around = panel.select("ticker", "date", *(f(c, k).over(order).alias(f"{c.lower()}_{name}") for f, k, name in (
        (F.lag, 3, "start"), (F.lag, 1, "before"), (F.lead, 5, "after")) for c in ("Close", "date")))
    bars = events.select("ticker", "reported_date", _days(0, 6).alias("date")).join(around, ["ticker", "date"])
    rest = [c for c in around.columns if c not in ("ticker", "date")]
    bars = bars.groupBy("ticker", "reported_date").agg(F.min(F.struct("date", *rest)).alias("r")).select("ticker", "reported_date", "r.*")
    index = panel.where(F.col("ticker") == benchmark)
    for name in ("before", "after"):
        bars = bars.join(index.select(F.col("date").alias(f"date_{name}"), F.col("Close").alias(f"index_{name}")), f"date_{name}", "left")
    post = prices.ratio_minus_one(F.col("close_after"), F.col("close_before"))
    moves = bars.select("ticker", "reported_date", prices.ratio_minus_one(F.col("close_before"), F.col("close_start")).alias("pre_return"),
                        post.alias("post_return"), (post - prices.ratio_minus_one(F.col("index_after"), F.col("index_before"))).alias("excess_return"))

    daily = scored.where(F.col("timestamp").isNotNull()).groupBy("ticker", F.to_date("timestamp").alias("date")) \
        .agg(F.sum("sentiment_score").alias("total"), F.count("sentiment_score").alias("n"))
    near = events.select("ticker", "reported_date", _days(-2, 5).alias("date")).join(daily, ["ticker", "date"])
    early = F.col("date") < F.col("reported_date")
    tone = near.groupBy("ticker", "reported_date").agg(*(
        F.try_divide(F.sum(F.when(side, F.col("total"))), F.sum(F.when(side, F.col("n")))).alias(name)
        for name, side in (("pre_sentiment", early), ("post_sentiment", ~early))))
    keys = ["ticker", "reported_date"]
    return events.join(moves, keys, "left").join(tone, keys, "left").select(
        *keys, "surprise_pct", "pre_return", "post_return", "excess_return", "pre_sentiment", "post_sentiment")
