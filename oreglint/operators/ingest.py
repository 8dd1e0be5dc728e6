"""Flatten landed payloads (news, forum, earnings) into text and quarter rows.

Payload rows arrive as nested arrays; ``posexplode`` turns them into one row per
element with its position, a narrow per-partition step that needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.functions.formatting import fixed_one_decimal, shortest_decimal

# Compact timestamp form of topic-search results, for example 20240105T143000Z.
SEENDATE_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# A decimal number as landed in the earnings payloads; 'None', '' and the like are not.
DECIMAL_PATTERN = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"


def epoch_seconds_to_timestamp(col: Column) -> Column:
    """Seconds since 1970 (with fraction) as a UTC timestamp, kept to the microsecond."""
    return F.timestamp_micros(F.round(col * F.lit(1_000_000)).cast("long"))


def ingest_company_news(payloads: DataFrame) -> DataFrame:
    """One text row per company-news article: headline, a space, then summary."""
    art = payloads.select("fetch_id", "ticker",
                          F.posexplode("articles").alias("article_pos", "a"))
    return art.select(
        "fetch_id",
        F.col("article_pos").cast("int").alias("article_pos"),
        "ticker",
        F.concat(F.coalesce("a.headline", F.lit("")), F.lit(" "),
                 F.coalesce("a.summary", F.lit(""))).alias("text"),
        F.timestamp_seconds("a.datetime").alias("timestamp"),
        F.coalesce("a.source", F.lit("unknown")).alias("source"),
        F.col("a.url").alias("url"),
        F.lit("finnhub").alias("data_source"),
    )


def ingest_topic_news(payloads: DataFrame) -> DataFrame:
    """One text row per topic-search article; an unparseable time falls back to the ingest time."""
    art = payloads.select("fetch_id", "query", "ingested_at",
                          F.posexplode("articles").alias("article_pos", "a"))
    return art.select(
        "fetch_id",
        F.col("article_pos").cast("int").alias("article_pos"),
        "query",
        F.coalesce("a.title", F.lit("")).alias("text"),
        F.coalesce(F.try_to_timestamp("a.seendate", F.lit(SEENDATE_FORMAT)),
                   F.col("ingested_at")).alias("timestamp"),
        F.coalesce("a.domain", F.lit("gdelt")).alias("source"),
        F.coalesce("a.url", F.lit("")).alias("url"),
        F.coalesce("a.tone", F.lit(0.0)).alias("tone"),
        F.lit("gdelt").alias("data_source"),
    )


def ingest_forum_posts(posts: DataFrame, as_of: float | None = None, days_back: int = 30,
                       limit: int = 100) -> DataFrame:
    """Forum search results within ``days_back`` of ``as_of`` and the first ``limit`` per search.

    ``as_of`` is epoch seconds; by default the newest post in the table.
    """
    if as_of is None:
        as_of = posts.agg(F.max("created_utc")).first()[0]
    scoped = posts
    as_of_col = F.lit(as_of).cast("double")
    kept = scoped.where((F.col("result_pos") < limit)
                        & (F.col("created_utc") >= as_of_col - F.lit(days_back * 86400.0)))
    return kept.select(
        "ticker", "subreddit", "result_pos",
        F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                 F.coalesce("selftext", F.lit(""))).alias("text"),
        epoch_seconds_to_timestamp(F.col("created_utc")).alias("timestamp"),
        F.lit("reddit_post").alias("source"),
        "url", "score", "num_comments",
    )


def post_id_of(url: Column) -> Column:
    """A forum post's id: the third-last '/'-separated segment of its url."""
    return F.try_element_at(F.split(url, "/"), F.lit(-3))


def attach_comments(posts: DataFrame, comments: DataFrame, max_comments: int = 50) -> DataFrame:
    """Comments under each post (the first ``max_comments``), inheriting its ticker and url."""
    p = posts.select("ticker", "url", post_id_of(F.col("url")).alias("parent_post")) \
        .where(F.col("parent_post").isNotNull())
    c = comments.where(F.col("comment_pos") < max_comments).select(
        F.col("post_id").alias("parent_post"), "comment_pos", F.col("body").alias("text"),
        epoch_seconds_to_timestamp(F.col("created_utc")).alias("timestamp"), "score")
    j = p.join(c, "parent_post", "inner")
    return j.select("ticker", "parent_post", "comment_pos", "text", "timestamp", "score",
                    F.lit("reddit_comment").alias("source"), "url")


def _eps(col: Column) -> Column:
    return F.when(col.rlike(DECIMAL_PATTERN), F.trim(col).cast("double"))


def _date_any(col: Column) -> Column:
    return F.coalesce(F.to_date(F.try_to_timestamp(col, F.lit("yyyy-MM-dd"))),
                      F.to_date(F.try_to_timestamp(col, F.lit("yyyy/MM/dd"))))


def ingest_earnings(payloads: DataFrame, max_quarters: int = 8) -> DataFrame:
    """The first ``max_quarters`` quarters of each payload that carry numeric EPS values."""
    q = payloads.select("fetch_id", "ticker",
                        F.posexplode(F.slice("quarterlyEarnings", 1, max_quarters))
                        .alias("quarter_pos", "q"))
    out = q.select(
        "fetch_id", F.col("quarter_pos").cast("int").alias("quarter_pos"), "ticker",
        _date_any(F.col("q.fiscalDateEnding")).alias("fiscal_date"),
        _date_any(F.col("q.reportedDate")).alias("reported_date"),
        _eps(F.col("q.reportedEPS")).alias("reported_eps"),
        _eps(F.col("q.estimatedEPS")).alias("estimated_eps"),
    )
    return out.where(F.col("reported_eps").isNotNull() & F.col("estimated_eps").isNotNull())


def earnings_surprise(quarters: DataFrame) -> DataFrame:
    """EPS surprise, its percent of the absolute estimate (0 for a zero estimate), and the
    sentence that is scored as a text, numbers printed as Python prints them."""
    surprise = F.col("reported_eps") - F.col("estimated_eps")
    pct = F.when(F.col("estimated_eps") == 0, F.lit(0.0)) \
        .otherwise(F.lit(100.0) * surprise / F.abs("estimated_eps"))
    out = quarters.withColumns({"surprise": surprise, "surprise_pct": pct})
    text = F.concat(F.lit("Earnings: Reported EPS $"), shortest_decimal(F.col("reported_eps")),
                    F.lit(" vs Estimate $"), shortest_decimal(F.col("estimated_eps")),
                    F.lit(", surprise "), fixed_one_decimal(F.col("surprise_pct")), F.lit("%"))
    return out.select("fetch_id", "quarter_pos", "ticker", "reported_date", "surprise",
                      "surprise_pct", text.alias("text"))
