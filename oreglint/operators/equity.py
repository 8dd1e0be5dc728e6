"""The value of a portfolio day by day, with the costs of its trades.

Between two rebalances every position grows with its price, so the portfolio's growth is a
weighted sum of price ratios.  What a rebalance trades is a share of the value at that time.
The value is thus a running product over the rebalance dates, and no step has to wait for the
one before: prices, weights and trades are joined and summed for all dates at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dollars below which nothing counts as traded.
LEAST_TRADE = 0.01


def latest_prices(panel: DataFrame, wanted: DataFrame) -> DataFrame:
    """(ticker, date, price) for every (ticker, date) of ``wanted``: the latest Close above 0 by that date."""
    known = panel.where(F.col("Close") > 0).select("ticker", "date", F.col("Close").alias("price"), F.lit(False).alias("_asked"))
    asked = wanted.distinct().select("ticker", "date", F.lit(None).cast("double").alias("price"), F.lit(True).alias("_asked"))
    rows = known.unionByName(asked).groupBy("ticker", "date").agg(F.max("price").alias("price"), F.max("_asked").alias("_asked"))
    last = F.last("price", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("date"))
    return rows.withColumn("price", last).where("_asked").drop("_asked")


def equity_curve(book: DataFrame, rebalances: DataFrame, panel: DataFrame, capital: float = 10_000_000.0,
                 cost_rate: float = 0.001, benchmark: str = "MXB") -> DataFrame:
    """One row per trading or rebalance date from the first rebalance on.

    ``book`` has (date, ticker, weight), the weights of a date adding up to 1; ``rebalances``
    has every rebalance date, also those with an empty book, which means all cash.
    A position without a price keeps its value.
    """
    calendar = Window.orderBy("date")  # one row for each date
    starts = rebalances.select("date").distinct()
    dates = panel.select("date").unionByName(starts).distinct().join(starts.withColumn("start", F.col("date")), "date", "left")
    dates = dates.withColumn("start", F.last("start", ignorenulls=True).over(calendar)).where(F.col("start").isNotNull())
    # A period ends with the date on which the next one starts.
    ends = starts.select(F.lag("date").over(calendar).alias("start"), "date").where(F.col("start").isNotNull())
    periods = dates.select("start", "date", F.lit(False).alias("ends")).unionByName(ends.withColumn("ends", F.lit(True)))

    held = periods.join(book.select(F.col("date").alias("start"), "ticker", "weight"), "start")
    held = held.join(latest_prices(panel, held.select("ticker", "date")), ["ticker", "date"])
    first = F.first("price", ignorenulls=True).over(Window.partitionBy("start", "ticker").orderBy("date"))
    held = held.withColumn("value", F.col("weight") * F.coalesce(F.col("price") / first, F.lit(1.0)))
    growth = held.groupBy("start", "date", "ends").agg(F.sum("value").alias("growth"), F.count(F.lit(1)).alias("positions"))
    growth = periods.join(growth, ["start", "date", "ends"], "left").fillna({"growth": 1.0, "positions": 0})

    # Shares held on a rebalance date before its trades, against those wanted.
    before = held.where("ends").join(growth.where("ends").select("date", "growth"), "date") \
        .select("date", "ticker", (F.col("value") / F.col("growth")).alias("had"))
    moved = before.join(book.select("date", "ticker", "weight"), ["date", "ticker"], "full").fillna(0.0, ["had", "weight"])
    moved = moved.groupBy("date").agg(F.sum(F.abs(F.col("weight") - F.col("had"))).alias("share"))
    steps = starts.join(moved, "date", "left").join(growth.where("ends").select("date", "growth"), "date", "left") \
        .fillna({"share": 0.0, "growth": 1.0})
    upto = calendar.rowsBetween(Window.unboundedPreceding, 0)
    after = F.lit(capital) * F.product(F.col("growth") * (1 - cost_rate * F.col("share"))).over(upto)
    steps = steps.withColumn("after", after).withColumn("traded", F.col("after") / (1 - cost_rate * F.col("share")) * F.col("share"))
    steps = steps.withColumn("traded", F.when(F.col("traded") >= LEAST_TRADE, F.col("traded")).otherwise(F.lit(0.0)))

    rows = growth.where(~F.col("ends")).join(steps.select(F.col("date").alias("start"), "after", "traded"), "start")
    index = latest_prices(panel, rows.select(F.lit(benchmark).alias("ticker"), "date")).select("date", F.col("price").alias("index"))
    traded = F.when(F.col("date") == F.col("start"), F.col("traded")).otherwise(F.lit(0.0))
    return rows.join(index, "date").select(
        "date", (F.col("after") * F.col("growth")).alias("equity"), traded.alias("traded"), (traded * cost_rate).alias("cost"),
        F.col("positions").cast("long").alias("num_positions"),
        (F.lit(capital) * F.col("index") / F.first("index").over(calendar)).alias("benchmark_equity"))
