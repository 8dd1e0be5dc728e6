"""Text jobs: landing news and forum feeds, deduplication, scoring and the daily rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreglint.operators import ingest, scoring, sentiment, texts
from oreglint.session import run_folder
from oreglint.sources import sinks
from oreglint.sources.tables import read_table


def ingest_company_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text row per landed company-news article."""
    return ingest.ingest_company_news(read_table(spark, data_dir, "company_news"))


def ingest_topic_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text row per landed topic-search article."""
    return ingest.ingest_topic_news(read_table(spark, data_dir, "topic_news"))


company_rows = ingest_company_news
topic_rows = ingest_topic_news


def universe_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars").select("ticker").distinct()


def tag_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic articles tagged with the first universe ticker their title contains."""
    return texts.tag_tickers(topic_rows(spark, data_dir), universe_from_bars(spark, data_dir),
                             ["fetch_id", "article_pos"])


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = texts.tagged_topic_articles(topic_rows(spark, data_dir),
                                         universe_from_bars(spark, data_dir))
    return texts.dedup_by_url(tagged)


def ingest_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum search results of the last 30 days, at most 100 per search."""
    return ingest.ingest_forum_posts(read_table(spark, data_dir, "forum_posts"))


forum_post_rows = ingest_forum_posts


def attach_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.attach_comments(read_table(spark, data_dir, "forum_posts"),
                                  read_table(spark, data_dir, "forum_comments"))


def union_text_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return texts.union_text_sources(company_rows(spark, data_dir), dedup_by_url(spark, data_dir),
                                    forum_post_rows(spark, data_dir),
                                    attach_comments(spark, data_dir))


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return texts.clean_texts(union_text_sources(spark, data_dir))


def texts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both news feeds deduplicated and ticker-tagged: the texts table."""
    return texts.collect_texts(company_rows(spark, data_dir), dedup_by_url(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_terms")


def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts_table(spark, data_dir)
    return scoring.lexicon_scores(t, lexicon(spark, data_dir)).select(
        "text", "timestamp", *scoring.SCORE_COLUMNS)


def lexicon_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts_table(spark, data_dir)
    return sentiment.lexicon_daily_scores(scoring.lexicon_scores(t, lexicon(spark, data_dir)))


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts scored by the pluggable classifier, here the phrase-count stand-in model."""
    t = texts_table(spark, data_dir).select("text", "timestamp")
    factory = scoring.phrase_count_factory(lexicon(spark, data_dir))
    return scoring.classify_sentiment(t, factory)


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts_table(spark, data_dir)
    s = scoring.score_texts(t, lexicon(spark, data_dir))
    return s.select("text", "timestamp", "ticker", "source", "data_source", "positive",
                    "negative", "neutral", "sentiment_score", *scoring.SCORE_COLUMNS,
                    "combined_sentiment")


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.daily_sentiment(scored_texts(spark, data_dir))


def align_market_close(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts_table(spark, data_dir)
    return t.select("text", "timestamp", texts.align_market_close(F.col("timestamp")).alias("aligned"))


def topic_lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = texts_table(spark, data_dir)
    terms = read_table(spark, data_dir, "topic_news").select(F.col("query").alias("term"))
    # Equal texts of one time don't change the latest time, so it is found before they are brought together.
    rows = texts.union_text_sources(company_rows(spark, data_dir), dedup_by_url(spark, data_dir))
    latest = rows.where(F.length("text") > 20).agg(F.max("timestamp")).first()[0]
    return texts.topic_lookback_filter(t, terms, latest).select(
        "text", "timestamp", "ticker", "source", "url", "data_source")


def _daily(spark, data_dir):
    return daily_sentiment(spark, data_dir)


def sentiment_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    d = sentiment.sentiment_momentum(_daily(spark, data_dir))
    return d.select("ticker", "date", "sentiment_momentum_1d", "sentiment_momentum_5d")


def sentiment_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    d = sentiment.sentiment_rolling(_daily(spark, data_dir))
    return d.select("ticker", "date", *sentiment.ROLLING_NAMES)


def sentiment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    d = sentiment.sentiment_change(_daily(spark, data_dir))
    return d.select("ticker", "date", *sentiment.CHANGE_NAMES)


def sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = sentiment.sentiment_spikes(_daily(spark, data_dir))
    return d.select("ticker", "date", "sentiment_zscore", "sentiment_spike_positive",
                    "sentiment_spike_negative", "high_negative_flag")


def volume_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    d = sentiment.volume_weighted_sentiment(_daily(spark, data_dir))
    return d.select("ticker", "date", *sentiment.VOLUME_WEIGHTED_NAMES)


FORWARD_FILL_COLUMNS = [
    "sentiment_score_mean", "sentiment_score_std", "num_texts",
    "sentiment_momentum_1d", "sentiment_momentum_5d",
    *sentiment.ROLLING_NAMES, *sentiment.CHANGE_NAMES,
    "sentiment_zscore", "sentiment_spike_positive", "sentiment_spike_negative",
    "high_negative_flag", *sentiment.VOLUME_WEIGHTED_NAMES,
]


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sentiment.sentiment_panel(_daily(spark, data_dir))
    filled = sentiment.forward_fill(panel, FORWARD_FILL_COLUMNS)
    return filled.select("ticker", "date", *FORWARD_FILL_COLUMNS)


def sentiment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tickers with the best five-row mean sentiment on the latest day."""
    return sentiment.sentiment_leaders(_daily(spark, data_dir))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, name)}/{name}"
    sinks.write_table(df, path)
    return sinks.read_back(spark, path, df.schema)


def collect_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both news feeds deduplicated and ticker-tagged, written as the texts table."""
    return _write_and_read(spark, texts_table(spark, data_dir), "texts")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with stand-in classifier, lexicon and combined scores, written as the scored
    texts table."""
    return _write_and_read(spark, scored_texts(spark, data_dir), "scored_texts")


def _one_score(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    t = texts_table(spark, data_dir)
    return scoring.lexicon_scores(t, lexicon(spark, data_dir)).select("text", "timestamp", column)


def supply_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply-risk lexicon score of every text (floored at -1)."""
    return _one_score(spark, data_dir, "supply_risk_score")


def demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lexicon score of every text (clamped to [-1, 1])."""
    return _one_score(spark, data_dir, "demand_score")


def cost_pressure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-pressure lexicon score of every text (floored at -1)."""
    return _one_score(spark, data_dir, "cost_pressure_score")


def regulatory_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regulatory-risk lexicon score of every text (floored at -1)."""
    return _one_score(spark, data_dir, "regulatory_risk_score")


def production_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production lexicon score of every text (clamped to [-1, 1])."""
    return _one_score(spark, data_dir, "production_sentiment")


def combined_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend of model score and lexicon scores for every text, with its inputs."""
    s = scored_texts(spark, data_dir)
    return s.select("text", "timestamp", "sentiment_score", *scoring.SCORE_COLUMNS,
                    "combined_sentiment")
