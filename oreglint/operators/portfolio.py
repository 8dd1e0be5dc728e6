"""Cross-sectional ranking, book selection, position weights, capital and trades.

Every per-date step is a window or aggregate partitioned by ``(model, date)``: a
date's cross-section is bounded by the traded universe, not by the history, so
these steps spread over as many tasks as there are dates.  Trades compare a book
with its predecessor through equi-joins on ``(model, date, side, ticker)`` after
re-keying the previous book to the date that follows it; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreglint.functions.stats import average_rank

MAX_POSITIONS = 15
PERCENTILE = 0.7
CAPITAL = 10_000_000.0
SIGNAL_SHARE = 0.7
RANK_DECAY = 0.4
MIN_WEIGHT = 0.01

BOOK_KEYS = ["model", "date", "side", "ticker"]


def signal_set(signals: DataFrame, model: str | None = "ridge_v1") -> DataFrame:
    """Signals of one model (all models when ``model`` is None): exact repeats once, no null predictions."""
    s = signals.where(F.col("predicted_return").isNotNull())
    if model is not None:
        s = s.where(F.col("model") == model)
    return s.select("model", "date", "ticker", "predicted_return").distinct()


def latest_signals(signals: DataFrame, model: str) -> DataFrame:
    """The signal set of the model's largest date; earlier dates are left out by the scan."""
    known = signals.where((F.col("model") == model) & F.col("predicted_return").isNotNull())
    last = known.agg(F.max("date")).first()[0]
    return signal_set(signals.where(F.col("date") == F.lit(last)), model)


def cross_sectional_rank(sig: DataFrame) -> DataFrame:
    """Descending average rank and ascending percentile of each prediction within its date."""
    by_date = ["model", "date"]
    n = F.count(F.lit(1)).over(Window.partitionBy(*by_date))
    ranked = sig.withColumns({
        "rank": average_rank("predicted_return", by_date, descending=True),
        "_n": n.cast("double"),
    })
    return ranked.select("model", "date", "ticker", "predicted_return", "rank",
                         ((F.col("_n") + 1 - F.col("rank")) / F.col("_n")).alias("percentile"))


def top_predictions(sig: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest predictions on the latest date, numbered from 1."""
    latest = sig.agg(F.max("date").alias("date"))
    day = sig.join(F.broadcast(latest), "date")
    w = Window.partitionBy("date").orderBy(F.col("predicted_return").desc(), F.col("ticker"))
    return (day.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("position", "ticker", "date", "predicted_return"))


def with_cutoff(sig: DataFrame, pct: float = PERCENTILE) -> DataFrame:
    """Each row with its date's interpolated ``pct`` percentile prediction as ``cutoff``."""
    cut = sig.groupBy("model", "date").agg(
        F.percentile("predicted_return", F.lit(pct)).alias("cutoff"))
    return sig.join(cut, ["model", "date"])


def select_books(sig: DataFrame, long_only: bool = True, max_positions: int = MAX_POSITIONS,
                 pct: float = PERCENTILE) -> DataFrame:
    """Longs strictly above the date's cutoff (best first) and, unless long-only, shorts
    strictly below minus the cutoff (worst first), at most ``max_positions`` per side."""
    c = with_cutoff(sig, pct)
    by_date = ["model", "date"]
    longs = (c.where(F.col("predicted_return") > F.col("cutoff"))
             .withColumn("_k", F.row_number().over(Window.partitionBy(*by_date).orderBy(
                 F.col("predicted_return").desc(), F.col("ticker"))))
             .where(F.col("_k") <= max_positions).withColumn("side", F.lit("long")))
    out = longs
    if not long_only:
        shorts = (c.where(F.col("predicted_return") < -F.col("cutoff"))
                  .withColumn("_k", F.row_number().over(Window.partitionBy(*by_date).orderBy(
                      F.col("predicted_return").asc(), F.col("ticker"))))
                  .where(F.col("_k") <= max_positions).withColumn("side", F.lit("short")))
        out = longs.unionByName(shorts)
    return out.drop("_k")


def weight_cap(n):
    """Largest weight for a side of ``n`` positions."""
    return (F.when(n <= 5, 0.30).when(n <= 10, 0.20).when(n <= 20, 0.15).otherwise(0.10))


def position_weights(book: DataFrame) -> DataFrame:
    """0.7 x signal share + 0.3 x rank-decay share, clipped to [0.01, cap], renormalised once."""
    side = ["model", "date", "side"]
    strength = F.when(F.col("side") == "short", F.abs("predicted_return")) \
        .otherwise(F.col("predicted_return"))
    s = book.withColumn("_s", strength)
    grp = Window.partitionBy(*side)
    s = s.withColumns({
        "_rank": F.row_number().over(grp.orderBy(F.col("_s").desc(), F.col("ticker"))),
        "_n": F.count(F.lit(1)).over(grp),
        "_ssum": F.sum("_s").over(grp),
    })
    s = s.withColumn("_r", F.exp(F.lit(-RANK_DECAY) * (F.col("_rank") - 1) / F.col("_n")))
    s = s.withColumn("_rsum", F.sum("_r").over(grp))
    share = F.when(F.col("_ssum") == 0, F.lit(1.0) / F.col("_n")) \
        .otherwise(F.col("_s") / F.col("_ssum"))
    raw = F.lit(SIGNAL_SHARE) * share + F.lit(1 - SIGNAL_SHARE) * F.col("_r") / F.col("_rsum")
    s = s.withColumn("_w", F.least(F.greatest(raw, F.lit(MIN_WEIGHT)), weight_cap(F.col("_n"))))
    s = s.withColumn("weight", F.col("_w") / F.sum("_w").over(grp))
    return s.drop("_s", "_rank", "_n", "_ssum", "_r", "_rsum", "_w")


def capital_allocation(weighted: DataFrame, capital: float = CAPITAL,
                       long_only: bool = True) -> DataFrame:
    """Dollars and percent per position; cash is what long-only books leave uninvested."""
    w = weighted.where(F.col("side") == "long") if long_only else weighted
    dollars = F.col("weight") * F.lit(capital if long_only else capital / 2)
    out = w.withColumns({"dollars": dollars, "percent": F.col("weight") * 100.0})
    if long_only:
        invested = out.groupBy("model", "date").agg(F.sum("dollars").alias("_inv"))
        out = out.join(invested, ["model", "date"]).withColumn(
            "cash", F.lit(capital) - F.col("_inv")).drop("_inv")
    else:
        out = out.withColumn("cash", F.lit(0.0))
    return out


def books(sig: DataFrame, long_only: bool = True, capital: float = CAPITAL) -> DataFrame:
    """The book of every signal date: selection, weights and capital."""
    return capital_allocation(position_weights(select_books(sig, long_only)), capital, long_only)


def rebalance_calendar(sig: DataFrame) -> DataFrame:
    """Every signal date with the previous signal date of the same model (null for the first).

    One row per (model, date), so an empty book still has its place in the sequence.
    """
    dates = sig.select("model", "date").distinct()
    return dates.withColumn("prev_date", F.lag("date").over(
        Window.partitionBy("model").orderBy("date")))


def previous_books(book: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each book re-keyed to the date that follows it, so it lines up with its successor."""
    nxt = calendar.where(F.col("prev_date").isNotNull()).select(
        "model", F.col("prev_date").alias("date"), F.col("date").alias("_next"))
    return (book.join(nxt, ["model", "date"])
            .select("model", F.col("_next").alias("date"), "side", "ticker"))


def trade_list(book: DataFrame, calendar: DataFrame, incremental: bool = True) -> DataFrame:
    """Per date and side: 'close' for positions gone since the previous book, 'open' for new ones.

    Weight changes make no trade.  Without ``incremental`` every position opens each date.
    """
    cols = ["model", "date", "side", "action", "ticker", "dollars", "percent", "predicted_return"]
    if not incremental:
        return book.withColumn("action", F.lit("open")).select(*cols)
    prev = previous_books(book, calendar)
    opens = (book.join(prev, BOOK_KEYS, "left_anti").withColumn("action", F.lit("open"))
             .select(*cols))
    closes = (prev.join(book.select(*BOOK_KEYS), BOOK_KEYS, "left_anti")
              .select("model", "date", "side", F.lit("close").alias("action"), "ticker",
                      F.lit(None).cast("double").alias("dollars"),
                      F.lit(None).cast("double").alias("percent"),
                      F.lit(None).cast("double").alias("predicted_return")))
    return opens.unionByName(closes)


def trade_counts(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Number of trades per (model, date), 0 for dates without any."""
    n = trades.groupBy("model", "date").agg(F.count(F.lit(1)).alias("turnover"))
    return (calendar.select("model", "date").join(n, ["model", "date"], "left")
            .withColumn("turnover", F.coalesce("turnover", F.lit(0)).cast("long")))


def turnover_rate(book: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per model: mean of |symmetric difference| / |union| over consecutive books.

    Set sizes come from counts and a join of each book with its predecessor, so no
    book is gathered into an array.  Pairs of two empty books are skipped.
    """
    sizes = book.groupBy("model", "date").agg(F.count(F.lit(1)).alias("_cur"))
    prev = previous_books(book, calendar)
    common = (book.select(*BOOK_KEYS).join(prev, BOOK_KEYS)
              .groupBy("model", "date").agg(F.count(F.lit(1)).alias("_both")))
    prev_sizes = sizes.select("model", F.col("date").alias("prev_date"),
                              F.col("_cur").alias("_prev"))
    pairs = (calendar.where(F.col("prev_date").isNotNull())
             .join(sizes, ["model", "date"], "left")
             .join(prev_sizes, ["model", "prev_date"], "left")
             .join(common, ["model", "date"], "left")
             .fillna(0, subset=["_cur", "_prev", "_both"]))
    union = F.col("_cur") + F.col("_prev") - F.col("_both")
    pairs = pairs.where(union > 0).withColumn("_share", (union - F.col("_both")) / union)
    models = calendar.select("model").distinct()
    rate = pairs.groupBy("model").agg(F.avg("_share").alias("turnover_rate"),
                                      F.count(F.lit(1)).alias("pairs"))
    return (models.join(rate, "model", "left")
            .select("model", F.coalesce("turnover_rate", F.lit(0.0)).alias("turnover_rate"),
                    F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")))


def _sorted_tickers(cond) -> F.Column:
    return F.array_sort(F.collect_list(F.when(cond, F.col("ticker"))))


def position_history(book: DataFrame, trades: DataFrame, calendar: DataFrame,
                     capital: float = CAPITAL, long_only: bool = True) -> DataFrame:
    """One row per rebalance date: holdings, counts, trade lists, turnover, value and cash.

    Lists are collected per date from a book of at most ``MAX_POSITIONS`` per side.
    """
    side = F.col("side")
    held = book.groupBy("model", "date").agg(
        _sorted_tickers(side == "long").alias("long"),
        _sorted_tickers(side == "short").alias("short"),
        F.count_if(side == "long").alias("num_long"),
        F.count_if(side == "short").alias("num_short"),
        F.sum("dollars").alias("_invested"))
    act = F.col("action")
    moved = trades.groupBy("model", "date").agg(
        _sorted_tickers((side == "long") & (act == "open")).alias("long_to_buy"),
        _sorted_tickers((side == "long") & (act == "close")).alias("long_to_sell"),
        _sorted_tickers((side == "short") & (act == "open")).alias("short_to_buy"),
        _sorted_tickers((side == "short") & (act == "close")).alias("short_to_sell"),
        F.count(F.lit(1)).alias("turnover"))
    empty = F.array().cast("array<string>")
    out = calendar.select("model", "date").join(held, ["model", "date"], "left") \
        .join(moved, ["model", "date"], "left")
    invested = F.coalesce("_invested", F.lit(0.0))
    cash = (F.lit(capital) - invested) if long_only else F.lit(0.0)
    return out.select(
        "model", "date",
        *[F.coalesce(c, empty).alias(c) for c in ("long", "short")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("num_long", "num_short")],
        *[F.coalesce(c, empty).alias(c) for c in ("long_to_buy", "long_to_sell",
                                                  "short_to_buy", "short_to_sell")],
        F.coalesce("turnover", F.lit(0)).cast("long").alias("turnover"),
        F.lit(capital).alias("total_value"),
        cash.alias("cash_position"),
        (cash * 100.0 / F.lit(capital)).alias("cash_percent"))


def latest_book(book: DataFrame, calendar: DataFrame) -> DataFrame:
    """The book of each model's largest signal date (empty when that book is empty)."""
    last = calendar.groupBy("model").agg(F.max("date").alias("date"))
    return book.join(F.broadcast(last), ["model", "date"])


def position_report(book_now: DataFrame, daily: DataFrame) -> DataFrame:
    """Current positions with the ticker's latest daily sentiment on or before the book date.

    The as-of lookup keeps, per held ticker, the newest rollup row not after the
    book date: a semi-join to the (small) book and one grouped max, no range join.
    """
    held = book_now.select("ticker", F.col("date").alias("_book_date")).distinct()
    cand = (daily.join(F.broadcast(held), "ticker")
            .where(F.col("date") <= F.col("_book_date")))
    last = cand.groupBy("ticker", "_book_date").agg(
        F.max(F.struct("date", "sentiment_score_mean", "num_texts")).alias("_s"))
    rep = (book_now.join(last, (book_now["ticker"] == last["ticker"])
                         & (book_now["date"] == last["_book_date"]), "left")
           .select(book_now["ticker"], "side", "weight", "dollars", "predicted_return",
                   F.col("_s.date").alias("sentiment_date"),
                   F.col("_s.sentiment_score_mean").alias("sentiment_score_mean"),
                   F.col("_s.num_texts").alias("num_texts")))
    w = Window.orderBy(F.col("weight").desc(), F.col("ticker"), F.col("side"))
    return rep.select(F.row_number().over(w).cast("int").alias("position"), *rep.columns)
