"""Price jobs: bars to the daily panel, technical features and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oreglint.operators import features, prices
from oreglint.plans import texts as text_jobs
from oreglint.sources.tables import read_table


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.ingest_prices(bars(spark, data_dir))


def weekday_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.weekday_filter(bars(spark, data_dir))


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_panel(bars(spark, data_dir))


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.forward_returns(price_panel(spark, data_dir)).select(
        "ticker", "date", *prices.LABELS)


def historical_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.historical_returns(price_panel(spark, data_dir)).select(
        "ticker", "date", "historical_return_1d", "historical_return_5d", "historical_return_21d")


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_volatility(price_panel(spark, data_dir)).select(
        "ticker", "date", "daily_return", "volatility_5d", "volatility_21d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.moving_averages(price_panel(spark, data_dir)).select(
        "ticker", "date", "sma_5", "sma_21", "sma_50", "price_to_sma_21", "price_to_sma_50")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.rsi(price_panel(spark, data_dir)).select("ticker", "date", "rsi")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prices.historical_returns(price_panel(spark, data_dir))
    return prices.relative_strength(p).select("ticker", "date", "benchmark_return_5d",
                                              "relative_strength_5d")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment features (stand-in scorer) joined to technical features per ticker-day."""
    return features.feature_table(text_jobs.daily_sentiment(spark, data_dir),
                                  price_panel(spark, data_dir))
