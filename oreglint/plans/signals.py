"""Signal jobs: ranks, books, weights, trades, backtests and evaluation of stored predictions.

Each job reads the stored ``signals`` table (and ``bars`` for realised returns)
from a data folder; the default model is ``ridge_v1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreglint.operators import backtest, metrics, portfolio, prices
from oreglint.plans import texts as text_jobs
from oreglint.sources import sinks
from oreglint.sources.tables import read_table
from oreglint.session import materialize, run_folder

DEFAULT_MODEL = "ridge_v1"
BENCHMARK = "MXB"


def signal_set(spark: SparkSession, data_dir: str, model: str | None = DEFAULT_MODEL) -> DataFrame:
    return portfolio.signal_set(read_table(spark, data_dir, "signals"), model)


def forward_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward return labels of the price panel."""
    return prices.forward_returns(prices.price_panel(read_table(spark, data_dir, "bars")))


def cross_sectional_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's predictions ranked, ties sharing the average rank."""
    return portfolio.cross_sectional_rank(signal_set(spark, data_dir))


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest predictions on the latest signal date."""
    return portfolio.top_predictions(signal_set(spark, data_dir))


def select_long_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, up to 15 longs strictly above the 70th percentile prediction."""
    b = portfolio.select_books(signal_set(spark, data_dir), long_only=True)
    return b.select("date", "ticker", "side", "predicted_return", "cutoff")


def select_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, up to 15 longs above the cutoff and 15 shorts below its negation."""
    b = portfolio.select_books(signal_set(spark, data_dir), long_only=False)
    return b.select("date", "side", "ticker", "predicted_return", "cutoff")


def position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped blend of signal share and rank decay per date and side."""
    b = portfolio.select_books(signal_set(spark, data_dir), long_only=False)
    return portfolio.position_weights(b).select("date", "side", "ticker", "weight")


def capital_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars, percent and cash of each long-only book."""
    b = portfolio.books(signal_set(spark, data_dir), long_only=True)
    return b.select("date", "side", "ticker", "weight", "dollars", "percent", "cash")


def _books_and_calendar(spark, data_dir, model=DEFAULT_MODEL):
    sig = signal_set(spark, data_dir, model)
    return portfolio.books(sig, long_only=True), portfolio.rebalance_calendar(sig)


def _latest_book(spark, data_dir, model=DEFAULT_MODEL):
    """The newest book alone: no other date's book is built for it."""
    sig = portfolio.latest_signals(read_table(spark, data_dir, "signals"), model)
    return portfolio.latest_book(portfolio.books(sig, long_only=True), portfolio.rebalance_calendar(sig))


def trade_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and closes of each long-only book against its predecessor."""
    book, cal = _books_and_calendar(spark, data_dir)
    return portfolio.trade_list(book, cal).drop("model")


def turnover_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the mean share of a book that changes between consecutive signal dates."""
    book, cal = _books_and_calendar(spark, data_dir, model=None)
    return portfolio.turnover_rate(book, cal)


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per rebalance date."""
    book, cal = _books_and_calendar(spark, data_dir)
    trades = portfolio.trade_list(book, cal)
    return portfolio.position_history(book, trades, cal).drop("model")


def position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current book with each ticker's latest daily sentiment (stand-in scorer)."""
    now = _latest_book(spark, data_dir)
    return portfolio.position_report(now, text_jobs.daily_sentiment(spark, data_dir))


def positions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest book as nested JSON and flat CSV; return the CSV rows as read back."""
    now = _latest_book(spark, data_dir)
    folder = run_folder(spark, "positions_export")
    return sinks.export_positions(spark, now, folder)


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, long-minus-short realised return of the stored predictions' books."""
    bt = backtest.backtest_predictions(signal_set(spark, data_dir), forward_panel(spark, data_dir))
    return bt.drop("model")


def _pairs(spark, data_dir, model=DEFAULT_MODEL):
    return metrics.prediction_pairs(signal_set(spark, data_dir, model),
                                    forward_panel(spark, data_dir))


def information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date Spearman correlation of predictions and realised returns."""
    return metrics.information_coefficient(_pairs(spark, data_dir)).drop("model")


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date share of predictions on the same side of 0 as the outcome."""
    return metrics.hit_rate(_pairs(spark, data_dir)).drop("model")


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled quality of the stored predictions over all dates.

    Pooled ranks take several passes over the pairs, so the pairs are checkpointed
    once instead of being rebuilt from the signals and bars on every pass.
    """
    return metrics.evaluate_predictions(materialize(_pairs(spark, data_dir)))


def _backtest(spark, data_dir):
    return backtest.backtest_predictions(signal_set(spark, data_dir),
                                         forward_panel(spark, data_dir))


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of the default model's backtest."""
    return metrics.sharpe_ratio(_backtest(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest compounded fall of the default model's backtest."""
    return metrics.max_drawdown(_backtest(spark, data_dir))


def alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest mean return over the benchmark's mean forward return."""
    bench = forward_panel(spark, data_dir).where(F.col("ticker") == BENCHMARK)
    return metrics.alpha(_backtest(spark, data_dir), bench)


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and prediction quality of every model in the signals table."""
    sig = signal_set(spark, data_dir, model=None)
    fwd = forward_panel(spark, data_dir)
    bt = backtest.backtest_predictions(sig, fwd)
    return metrics.performance_summary(bt, metrics.prediction_pairs(sig, fwd))
