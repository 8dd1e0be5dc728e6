"""Text-table operators: ticker tagging, URL and text deduplication, feed union, filters.

Deduplication is written as a grouped ``min`` over an ordering struct rather than a
``row_number`` window, so Spark combines copies map-side before the shuffle and a
hot key (an empty url, a story repeated across many fetches) never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreglint.functions.formatting import sql_literal, sql_name
from oreglint.functions.matching import contains_join, stands_alone, substrings_of_lengths, whole_word_pattern

SECTOR = "SECTOR"

# Largest dimension (distinct universe tickers) that is shipped to every task.
BROADCAST_ROWS = 200_000


def first_by(df: DataFrame, keys: list[str], order: list[str], rest: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (nulls sort first).

    A struct minimum is a sort-based aggregate; leading the grouping with a 64-bit
    hash of the keys makes that sort compare longs, and only rows whose hashes
    collide fall through to comparing the (possibly long) key strings.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    agg = df.groupBy(F.xxhash64(*keys).alias("_kh"), *keys).agg(packed)
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


# Largest universe tagged by inline ``contains`` tests; larger ones use the substring join.
INLINE_TICKERS = 300


def universe_codes(universe: DataFrame, limit: int = INLINE_TICKERS) -> list[str] | None:
    """The distinct non-null tickers, sorted, or None when there are more than ``limit``."""
    rows = (universe.select("ticker").where(F.col("ticker").isNotNull()).distinct()
            .limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def ticker_tag(text: Column, tickers: list[str], text_col: str | None = None,
               whole_words: bool = False) -> Column:
    """The smallest ticker whose lower-cased code occurs in the lower-cased text, else SECTOR.

    Tests run in ascending ticker order, so the first hit is the smallest.  With a
    column name the test chain is written as one SQL expression.  ``whole_words``
    requires the code to stand between non-alphanumerics ('UX' no longer matches
    inside 'luxury').
    """
    if whole_words:
        low = F.lower(text)
        tag = F.lit(SECTOR)
        for t in reversed(tickers):
            tag = F.when(low.rlike(whole_word_pattern(t.lower())), F.lit(t)).otherwise(tag)
        return tag
    if text_col is not None:
        low = f"lower({sql_name(text_col)})"
        arms = " ".join(f"WHEN contains({low}, {sql_literal(t.lower())}) THEN {sql_literal(t)}"
                        for t in tickers)
        return F.expr(f"CASE {arms} ELSE {sql_literal(SECTOR)} END") if tickers \
            else F.lit(SECTOR)
    low = F.lower(text)
    tag = F.lit(SECTOR)
    for t in reversed(tickers):
        tag = F.when(low.contains(F.lit(t.lower())), F.lit(t)).otherwise(tag)
    return tag


def _tag_by_join(articles: DataFrame, universe: DataFrame, key_cols: list[str],
                 text_col: str, whole_words: bool = False) -> DataFrame:
    """Tagging for a universe too large to inline.

    Each text is cut into its substrings of the lengths tickers have (a handful),
    which turns the containment test into an equi-join on the lower-cased code:
    linear in text length, exact, and independent of the universe size.
    """
    uni = (universe.select(F.col("ticker").alias("_t")).where(F.col("_t").isNotNull())
           .distinct().withColumn("_k", F.lower("_t")))
    stats = uni.groupBy(F.length("_k").alias("_len")).agg(F.count(F.lit(1)).alias("_n")).collect()
    lengths = [r["_len"] for r in stats if r["_len"] and r["_len"] > 0]
    if not lengths:
        return articles.select(*key_cols, F.lit(SECTOR).alias("ticker"))
    texts = articles.select(F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_low")).distinct()
    grams = texts.select("_low", F.explode(substrings_of_lengths(F.col("_low"), lengths)).alias("_k"))
    n_uni = sum(r["_n"] for r in stats)
    hits = grams.join(F.broadcast(uni) if n_uni <= BROADCAST_ROWS else uni, "_k")
    if whole_words:
        hits = hits.where(stands_alone(F.col("_low"), F.col("_k")))
    tags = hits.groupBy("_low").agg(F.min("_t").alias("_hit"))
    keyed = articles.select(*key_cols, F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_low"))
    return keyed.join(tags, "_low", "left").select(*key_cols, F.coalesce("_hit", F.lit(SECTOR)).alias("ticker"))


def tag_tickers(articles: DataFrame, universe: DataFrame, key_cols: list[str],
                text_col: str = "text", whole_words: bool = False) -> DataFrame:
    """Tag each article with the smallest universe ticker its text contains (any case), else SECTOR."""
    codes = universe_codes(universe)
    if codes is not None:
        return articles.select(*key_cols, ticker_tag(F.col(text_col), codes, text_col,
                                                     whole_words).alias("ticker"))
    return _tag_by_join(articles, universe, key_cols, text_col, whole_words)


def tagged_topic_articles(topic_rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Topic-feed text rows with their tag_tickers ticker attached."""
    codes = universe_codes(universe)
    if codes is not None:
        return topic_rows.withColumn("ticker", ticker_tag(F.col("text"), codes, "text"))
    keys = ["fetch_id", "article_pos"]
    return topic_rows.join(_tag_by_join(topic_rows, universe, keys, "text"), keys, "inner")


def dedup_by_url(tagged: DataFrame) -> DataFrame:
    """Keep the first article (smallest fetch_id, article_pos) for each url."""
    rest = ["query", "ticker", "text", "timestamp", "source", "tone", "data_source"]
    return first_by(tagged, ["url"], ["fetch_id", "article_pos"], rest)


UNION_COLUMNS = [
    ("feed_rank", "int"), ("ticker", "string"), ("text", "string"), ("timestamp", "timestamp"),
    ("source", "string"), ("url", "string"), ("data_source", "string"), ("tone", "double"),
    ("fetch_id", "bigint"), ("article_pos", "int"), ("score", "bigint"),
    ("num_comments", "bigint"), ("subreddit", "string"), ("parent_post", "string"),
]


def union_text_sources(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of the text feeds by column name; feed order is recorded as feed_rank 1, 2, ..."""
    out = None
    for rank, feed in enumerate(feeds, start=1):
        f = feed.withColumn("feed_rank", F.lit(rank))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    have = set(out.columns)
    return out.select(*[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c)
                        for c, t in UNION_COLUMNS])


def clean_texts(union: DataFrame, min_chars: int = 20,
                carry: tuple[str, ...] = ("ticker", "source", "url", "data_source",
                                          "tone")) -> DataFrame:
    """One row per (text, timestamp), the earliest feed winning; then texts over ``min_chars``.

    The length test only reads the grouping key, so it runs before the shuffle.
    """
    longer = union.where(F.length("text") > min_chars)
    kept = first_by(longer, ["text", "timestamp"], ["feed_rank", "fetch_id", "article_pos"],
                     list(carry))
    return kept.select("text", "timestamp", "feed_rank", *carry)


def collect_texts(company_rows: DataFrame, topic_dedup: DataFrame, min_chars: int = 20) -> DataFrame:
    """Both news feeds as one deduplicated, ticker-tagged texts table ready for scoring."""
    u = union_text_sources(company_rows, topic_dedup)
    longer = u.where(F.length("text") > min_chars)
    kept = first_by(longer, ["text", "timestamp"], ["feed_rank", "fetch_id", "article_pos"],
                     ["ticker", "source", "url", "data_source", "tone"])
    return kept.select("text", "timestamp", "fetch_id", "article_pos", "ticker", "source", "url",
                       "data_source", "tone")


# Largest term list tested inline; a longer one is matched by a substring join.
INLINE_TERMS = 1_000


def topic_lookback_filter(texts: DataFrame, terms: DataFrame, as_of=None,
                          days_back: int = 30) -> DataFrame:
    """Texts of the ``days_back`` days up to ``as_of`` that contain any topic term (any case).

    ``terms`` is a one-column (``term``) table of search terms.  A bounded list
    becomes one OR of ``contains`` tests in the filter (no join); a longer one is
    matched by a fixed-length substring equi-join and a semi-join on the text key.
    """
    t = terms.select(F.lower("term").alias("_term")).where(F.col("_term").isNotNull()).distinct()
    if as_of is None:
        as_of = texts.agg(F.max("timestamp")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp")
    in_range = texts.where(F.col("timestamp").between(
        as_of_col - F.make_dt_interval(F.lit(days_back)), as_of_col))
    rows = t.limit(INLINE_TERMS + 1).collect()
    if len(rows) <= INLINE_TERMS:
        if not rows:
            return in_range.where(F.lit(False))
        low = "lower(`text`)"
        cond = " OR ".join(f"contains({low}, {sql_literal(r[0])})" for r in sorted(rows))
        return in_range.where(F.expr(cond))
    keys = ["text", "timestamp"]
    lowered = in_range.select(*keys, F.lower("text").alias("_lower"))
    hits = contains_join(t, "_term", lowered, "_lower").select(*keys).distinct()
    return in_range.join(hits, keys, "left_semi")


def align_market_close(ts: Column) -> Column:
    """The 16:00 close a timestamp can first affect: that day if before 16:00, else the next day."""
    day = F.date_trunc("day", ts)
    close = day + F.expr("INTERVAL 16 HOURS")
    return F.when(ts.isNull(), F.lit(None).cast("timestamp")) \
        .when(F.hour(ts) < 16, close).otherwise(close + F.expr("INTERVAL 1 DAY"))
