"""Study jobs: which text scores foretell returns, earnings reactions, and the portfolio's value over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreglint.operators import equity, ingest, portfolio, scoring, studies, texts
from oreglint.plans import prices as price_jobs
from oreglint.plans import signals as signal_jobs
from oreglint.plans import texts as text_jobs
from oreglint.sources.tables import read_table

#: More days than any post is old.
ALL_DAYS = 1_000_000


def signal_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every feed's scores with returns over 1, 5 and 21 rows, over all posts and comments."""
    posts, comments = (read_table(spark, data_dir, name) for name in ("forum_posts", "forum_comments"))
    feeds = texts.union_text_sources(
        text_jobs.company_rows(spark, data_dir), text_jobs.dedup_by_url(spark, data_dir),
        ingest.ingest_forum_posts(posts, None, ALL_DAYS, studies.ALL), ingest.attach_comments(posts, comments, studies.ALL))
    kept = feeds.where((F.length("text") > 20) & F.col("timestamp").isNotNull()).select("feed_rank", "ticker", "text", "timestamp").distinct()
    return studies.signal_study(scoring.score_texts(kept, text_jobs.lexicon(spark, data_dir)), price_jobs.forward_returns(spark, data_dir))


def earnings_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moves and text sentiment around every earnings report."""
    return studies.earnings_reaction(read_table(spark, data_dir, "earnings_reports"), price_jobs.price_panel(spark, data_dir),
                                     text_jobs.scored_texts(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-only portfolio's value after costs, day by day, beside the benchmark."""
    sig = signal_jobs.signal_set(spark, data_dir)
    return equity.equity_curve(portfolio.books(sig), sig, price_jobs.price_panel(spark, data_dir))
