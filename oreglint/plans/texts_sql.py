"""DuckDB statements stating what the text jobs return, over the landed tables as views.

Each ``*_SQL`` constant is a complete statement; the ``_CTE`` fragments are the
shared first steps (flattened feeds, tagging, deduplication, scoring) they start from.
"""

from __future__ import annotations

# Python's notion of whitespace (str.isspace), used to decide that a text is blank.
WHITESPACE_CLASS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

COMPANY_ROWS_CTE = """
company_rows AS (
  SELECT fetch_id, CAST(i - 1 AS INTEGER) AS article_pos, ticker,
         coalesce(articles[i].headline, '') || ' ' || coalesce(articles[i].summary, '') AS text,
         make_timestamp(articles[i].datetime * 1000000) AS timestamp,
         coalesce(articles[i].source, 'unknown') AS source,
         articles[i].url AS url,
         'finnhub' AS data_source
  FROM (SELECT *, generate_subscripts(articles, 1) AS i FROM company_news)
)"""

TOPIC_ROWS_CTE = """
topic_rows AS (
  SELECT fetch_id, CAST(i - 1 AS INTEGER) AS article_pos, query,
         coalesce(articles[i].title, '') AS text,
         coalesce(try_strptime(articles[i].seendate, '%Y%m%dT%H%M%SZ'), ingested_at) AS timestamp,
         coalesce(articles[i].domain, 'gdelt') AS source,
         coalesce(articles[i].url, '') AS url,
         coalesce(articles[i].tone, 0.0) AS tone,
         'gdelt' AS data_source
  FROM (SELECT *, generate_subscripts(articles, 1) AS i FROM topic_news)
)"""

TAGS_CTE = TOPIC_ROWS_CTE + """,
universe AS (SELECT DISTINCT ticker FROM bars),
tags AS (
  SELECT t.fetch_id, t.article_pos, coalesce(min(u.ticker), 'SECTOR') AS ticker
  FROM topic_rows t LEFT JOIN universe u ON strpos(lower(t.text), lower(u.ticker)) > 0
  GROUP BY t.fetch_id, t.article_pos
)"""

DEDUP_CTE = TAGS_CTE + """,
dedup AS (
  SELECT url, fetch_id, article_pos, query, ticker, text, timestamp, source, tone, data_source
  FROM (
    SELECT t.*, g.ticker,
           row_number() OVER (PARTITION BY t.url ORDER BY t.fetch_id, t.article_pos) AS rn
    FROM topic_rows t JOIN tags g USING (fetch_id, article_pos))
  WHERE rn = 1
)"""

FORUM_CTE = """
forum_rows AS (
  SELECT ticker, subreddit, result_pos,
         coalesce(title, '') || ' ' || coalesce(selftext, '') AS text,
         make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS timestamp,
         'reddit_post' AS source, url, score, num_comments
  FROM forum_posts
  WHERE result_pos < 100
    AND created_utc >= (SELECT max(created_utc) FROM forum_posts) - 30 * 86400.0
),
post_ids AS (
  SELECT ticker, url,
         CASE WHEN len(string_split(url, '/')) >= 3
              THEN string_split(url, '/')[len(string_split(url, '/')) - 2] END AS parent_post
  FROM forum_posts
),
comment_rows AS (
  SELECT p.ticker, p.parent_post, c.comment_pos, c.body AS text,
         make_timestamp(CAST(round(c.created_utc * 1000000) AS BIGINT)) AS timestamp,
         c.score, 'reddit_comment' AS source, p.url
  FROM post_ids p JOIN forum_comments c ON c.post_id = p.parent_post
  WHERE c.comment_pos < 50
)"""

UNION_CTE = COMPANY_ROWS_CTE + "," + DEDUP_CTE + "," + FORUM_CTE + """,
union_rows AS (
  SELECT 1 AS feed_rank, ticker, text, timestamp, source, url, data_source,
         CAST(NULL AS DOUBLE) AS tone, fetch_id, article_pos, CAST(NULL AS BIGINT) AS score,
         CAST(NULL AS BIGINT) AS num_comments, CAST(NULL AS VARCHAR) AS subreddit,
         CAST(NULL AS VARCHAR) AS parent_post
  FROM company_rows
  UNION ALL
  SELECT 2, ticker, text, timestamp, source, url, data_source, tone, fetch_id, article_pos,
         NULL, NULL, NULL, NULL
  FROM dedup
  UNION ALL
  SELECT 3, ticker, text, timestamp, source, url, NULL, NULL, NULL, NULL, score,
         num_comments, subreddit, NULL
  FROM forum_rows
  UNION ALL
  SELECT 4, ticker, text, timestamp, source, url, NULL, NULL, NULL, NULL, score, NULL, NULL,
         parent_post
  FROM comment_rows
)"""

TEXTS_CTE = COMPANY_ROWS_CTE + "," + DEDUP_CTE + """,
texts AS (
  SELECT text, timestamp, fetch_id, article_pos, ticker, source, url, data_source, tone
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY text, timestamp
             ORDER BY feed, fetch_id, article_pos, ticker, source, url) AS rn
    FROM (
      SELECT 1 AS feed, text, timestamp, fetch_id, article_pos, ticker, source, url,
             data_source, CAST(NULL AS DOUBLE) AS tone
      FROM company_rows
      UNION ALL
      SELECT 2, text, timestamp, fetch_id, article_pos, ticker, source, url, data_source, tone
      FROM dedup))
  WHERE rn = 1 AND length(text) > 20
)"""

LEXICON_CTE = TEXTS_CTE + """,
lex AS (
  SELECT DISTINCT category, lower(phrase) AS phrase, CAST(round(weight * 10) AS INTEGER) AS tenths
  FROM lexicon_terms
),
lexicon_hits AS (
  SELECT t.text, t.timestamp,
    coalesce(sum(l.tenths) FILTER (WHERE l.category = 'supply_risk'), 0) AS supply_t,
    coalesce(sum(l.tenths) FILTER (WHERE l.category = 'demand'), 0) AS demand_t,
    coalesce(sum(l.tenths) FILTER (WHERE l.category = 'cost_pressure'), 0) AS cost_t,
    coalesce(sum(l.tenths) FILTER (WHERE l.category = 'regulatory'), 0) AS regulatory_t,
    coalesce(sum(l.tenths) FILTER (WHERE l.category = 'production'), 0) AS production_t,
    count(DISTINCT l.phrase) FILTER (WHERE l.tenths > 0) AS p,
    count(DISTINCT l.phrase) FILTER (WHERE l.tenths < 0) AS n
  FROM texts t LEFT JOIN lex l ON strpos(lower(t.text), l.phrase) > 0
  GROUP BY t.text, t.timestamp
),
lexicon AS (
  SELECT t.*, h.p, h.n,
    greatest(-1.0, h.supply_t / 10.0) AS supply_risk_score,
    least(1.0, greatest(-1.0, h.demand_t / 10.0)) AS demand_score,
    greatest(-1.0, h.cost_t / 10.0) AS cost_pressure_score,
    greatest(-1.0, h.regulatory_t / 10.0) AS regulatory_risk_score,
    least(1.0, greatest(-1.0, h.production_t / 10.0)) AS production_sentiment
  FROM texts t JOIN lexicon_hits h
    ON t.text = h.text AND t.timestamp IS NOT DISTINCT FROM h.timestamp
)"""

SCORED_CTE = LEXICON_CTE + """,
probs AS (
  SELECT *,
    regexp_full_match(coalesce(text, ''), '""" + WHITESPACE_CLASS + """*') AS blank,
    exp(p) + exp(n) + exp(1) AS z
  FROM lexicon
),
scored AS (
  SELECT *, positive - negative AS sentiment_score,
    0.5 * (positive - negative) + 0.2 * demand_score
      + 0.1 * (supply_risk_score + cost_pressure_score + production_sentiment)
      AS combined_sentiment
  FROM (
    SELECT *,
      CASE WHEN blank THEN 0.33 ELSE exp(p) / z END AS positive,
      CASE WHEN blank THEN 0.33 ELSE exp(n) / z END AS negative,
      CASE WHEN blank THEN 0.34 ELSE exp(1) / z END AS neutral
    FROM probs)
)"""

DAILY_CTE = SCORED_CTE + """,
daily AS (
  SELECT ticker, CAST(timestamp AS DATE) AS date,
    avg(sentiment_score) AS sentiment_score_mean,
    stddev_samp(sentiment_score) AS sentiment_score_std,
    min(sentiment_score) AS sentiment_score_min,
    max(sentiment_score) AS sentiment_score_max,
    avg(positive) AS positive_mean, avg(negative) AS negative_mean, avg(neutral) AS neutral_mean,
    avg(supply_risk_score) AS supply_risk_score_mean, avg(demand_score) AS demand_score_mean,
    avg(cost_pressure_score) AS cost_pressure_score_mean,
    avg(regulatory_risk_score) AS regulatory_risk_score_mean,
    avg(production_sentiment) AS production_sentiment_mean,
    avg(combined_sentiment) AS combined_sentiment_mean,
    count(*) AS num_texts,
    stddev_samp(sentiment_score) AS sentiment_volatility,
    avg(negative) AS negative_ratio
  FROM scored WHERE timestamp IS NOT NULL
  GROUP BY ticker, CAST(timestamp AS DATE)
)"""

INGEST_COMPANY_NEWS_SQL = "WITH " + COMPANY_ROWS_CTE + """
SELECT fetch_id, article_pos, ticker, text, timestamp, source, url, data_source FROM company_rows"""

INGEST_TOPIC_NEWS_SQL = "WITH " + TOPIC_ROWS_CTE + """
SELECT fetch_id, article_pos, query, text, timestamp, source, url, tone, data_source FROM topic_rows"""

TAG_TICKERS_SQL = "WITH " + TAGS_CTE + """
SELECT fetch_id, article_pos, ticker FROM tags"""

DEDUP_BY_URL_SQL = "WITH " + DEDUP_CTE + """
SELECT * FROM dedup"""

INGEST_FORUM_POSTS_SQL = "WITH " + FORUM_CTE + """
SELECT ticker, subreddit, result_pos, text, timestamp, source, url, score, num_comments
FROM forum_rows"""

ATTACH_COMMENTS_SQL = "WITH " + FORUM_CTE + """
SELECT ticker, parent_post, comment_pos, text, timestamp, score, source, url FROM comment_rows"""

UNION_TEXT_SOURCES_SQL = "WITH " + UNION_CTE + """
SELECT * FROM union_rows"""

CLEAN_TEXTS_SQL = "WITH " + UNION_CTE + """
SELECT text, timestamp, feed_rank, ticker, source, url, data_source, tone
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY text, timestamp
           ORDER BY feed_rank, fetch_id NULLS FIRST, article_pos NULLS FIRST, ticker NULLS FIRST,
                    source NULLS FIRST, url NULLS FIRST) AS rn
  FROM union_rows)
WHERE rn = 1 AND length(text) > 20"""

COLLECT_TEXTS_SQL = "WITH " + TEXTS_CTE + """
SELECT * FROM texts"""

LEXICON_SCORES_SQL = "WITH " + LEXICON_CTE + """
SELECT text, timestamp, supply_risk_score, demand_score, cost_pressure_score,
       regulatory_risk_score, production_sentiment
FROM lexicon"""

SCORE_TEXTS_SQL = "WITH " + SCORED_CTE + """
SELECT text, timestamp, ticker, source, data_source, positive, negative, neutral,
       sentiment_score, supply_risk_score, demand_score, cost_pressure_score,
       regulatory_risk_score, production_sentiment, combined_sentiment
FROM scored"""

DAILY_SENTIMENT_SQL = "WITH " + DAILY_CTE + """
SELECT * FROM daily"""

LEXICON_DAILY_SCORES_SQL = "WITH " + LEXICON_CTE + """
SELECT ticker, CAST(timestamp AS DATE) AS date,
  avg(supply_risk_score) AS supply_risk_score_mean, avg(demand_score) AS demand_score_mean,
  avg(cost_pressure_score) AS cost_pressure_score_mean,
  avg(regulatory_risk_score) AS regulatory_risk_score_mean,
  avg(production_sentiment) AS production_sentiment_mean,
  count(*) AS num_texts
FROM lexicon WHERE timestamp IS NOT NULL
GROUP BY ticker, CAST(timestamp AS DATE)"""

ALIGN_MARKET_CLOSE_SQL = "WITH " + TEXTS_CTE + """
SELECT text, timestamp,
  CASE WHEN hour(timestamp) < 16 THEN date_trunc('day', timestamp) + INTERVAL 16 HOUR
       ELSE date_trunc('day', timestamp) + INTERVAL 1 DAY + INTERVAL 16 HOUR END AS aligned
FROM texts"""

TOPIC_LOOKBACK_FILTER_SQL = "WITH " + TEXTS_CTE + """,
terms AS (SELECT DISTINCT lower(query) AS term FROM topic_news WHERE query IS NOT NULL),
bound AS (SELECT max(timestamp) AS as_of FROM texts)
SELECT text, timestamp, ticker, source, url, data_source
FROM texts, bound
WHERE timestamp BETWEEN as_of - INTERVAL 30 DAY AND as_of
  AND EXISTS (SELECT 1 FROM terms WHERE strpos(lower(texts.text), terms.term) > 0)"""

_W = "PARTITION BY ticker ORDER BY date"

SENTIMENT_MOMENTUM_SQL = "WITH " + DAILY_CTE + f"""
SELECT ticker, date,
  sentiment_score_mean - lag(sentiment_score_mean, 1) OVER ({_W}) AS sentiment_momentum_1d,
  sentiment_score_mean - lag(sentiment_score_mean, 5) OVER ({_W}) AS sentiment_momentum_5d
FROM daily"""


def _rolling(n: int) -> str:
    frame = f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return ",\n  ".join([
        f"avg(sentiment_score_mean) OVER {frame} AS sentiment_rolling_{n}d",
        f"stddev_samp(sentiment_score_mean) OVER {frame} AS sentiment_std_{n}d",
        f"min(sentiment_score_mean) OVER {frame} AS sentiment_min_{n}d",
        f"max(sentiment_score_mean) OVER {frame} AS sentiment_max_{n}d",
    ])


def _change(n: int) -> str:
    base = f"lag(sentiment_score_mean, {n}) OVER ({_W})"
    return (f"sentiment_score_mean / nullif({base}, 0) - 1 AS sentiment_pct_change_{n}d,\n  "
            f"sentiment_score_mean - {base} AS sentiment_change_{n}d")


def _volume_weighted(n: int) -> str:
    frame = f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count(*) OVER {frame} = {n} THEN "
            f"sum(sentiment_score_mean * num_texts) OVER {frame} / "
            f"(sum(num_texts) OVER {frame} + 1e-8) END AS volume_weighted_sentiment_{n}d")


SENTIMENT_ROLLING_SQL = "WITH " + DAILY_CTE + f"""
SELECT ticker, date,
  {_rolling(1)},
  {_rolling(5)},
  {_rolling(21)}
FROM daily"""

SENTIMENT_CHANGE_SQL = "WITH " + DAILY_CTE + f"""
SELECT ticker, date,
  {_change(1)},
  {_change(5)},
  {_change(21)}
FROM daily"""

SPIKES_CTE = """
spikes AS (
  SELECT ticker, date,
    (sentiment_score_mean - avg(sentiment_score_mean) OVER (PARTITION BY ticker))
      / (stddev_samp(sentiment_score_mean) OVER (PARTITION BY ticker) + 1e-8) AS sentiment_zscore,
    negative_ratio
  FROM daily
)"""

SENTIMENT_SPIKES_SQL = "WITH " + DAILY_CTE + "," + SPIKES_CTE + """
SELECT ticker, date, sentiment_zscore,
  CAST(CASE WHEN sentiment_zscore > 2 THEN 1 ELSE 0 END AS INTEGER) AS sentiment_spike_positive,
  CAST(CASE WHEN sentiment_zscore < -2 THEN 1 ELSE 0 END AS INTEGER) AS sentiment_spike_negative,
  CAST(CASE WHEN negative_ratio > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS high_negative_flag
FROM spikes"""

VOLUME_WEIGHTED_SENTIMENT_SQL = "WITH " + DAILY_CTE + f"""
SELECT ticker, date,
  {_volume_weighted(1)},
  {_volume_weighted(5)},
  {_volume_weighted(21)},
  ln(1 + num_texts) AS log_num_texts
FROM daily"""

SENTIMENT_LEADERS_SQL = "WITH " + DAILY_CTE + f""",
roll AS (
  SELECT ticker, date,
    avg(sentiment_score_mean) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
      AS sentiment_rolling_5d
  FROM daily
)
SELECT CAST(row_number() OVER (ORDER BY round(sentiment_rolling_5d, 9) DESC, ticker) AS INTEGER)
         AS rank,
       ticker, sentiment_rolling_5d
FROM roll
WHERE date = (SELECT max(date) FROM daily) AND ticker <> 'SECTOR'
ORDER BY rank
LIMIT 10"""

STREAM_TEXT_INGEST_SQL = "WITH " + SCORED_CTE + """
SELECT text, timestamp, ticker, source, sentiment_score, supply_risk_score, demand_score,
       cost_pressure_score, regulatory_risk_score, production_sentiment, combined_sentiment
FROM scored"""

STREAM_DAILY_SENTIMENT_SQL = "WITH " + DAILY_CTE + """
SELECT * FROM daily WHERE date >= (SELECT max(date) FROM daily) - INTERVAL 180 DAY"""

CLASSIFY_SENTIMENT_SQL = "WITH " + SCORED_CTE + """
SELECT text, timestamp, positive, negative, neutral, sentiment_score FROM scored"""

ONE_SCORE_SQL = {
    name: "WITH " + LEXICON_CTE + f"""
SELECT text, timestamp, {name} FROM lexicon"""
    for name in ("supply_risk_score", "demand_score", "cost_pressure_score",
                 "regulatory_risk_score", "production_sentiment")
}

COMBINED_SENTIMENT_SQL = "WITH " + SCORED_CTE + """
SELECT text, timestamp, sentiment_score, supply_risk_score, demand_score, cost_pressure_score,
       regulatory_risk_score, production_sentiment, combined_sentiment
FROM scored"""

STATEMENTS = {
    **ONE_SCORE_SQL,
    "combined_sentiment": COMBINED_SENTIMENT_SQL,
    "classify_sentiment": CLASSIFY_SENTIMENT_SQL,
    "ingest_company_news": INGEST_COMPANY_NEWS_SQL,
    "ingest_topic_news": INGEST_TOPIC_NEWS_SQL,
    "tag_tickers": TAG_TICKERS_SQL,
    "dedup_by_url": DEDUP_BY_URL_SQL,
    "ingest_forum_posts": INGEST_FORUM_POSTS_SQL,
    "attach_comments": ATTACH_COMMENTS_SQL,
    "union_text_sources": UNION_TEXT_SOURCES_SQL,
    "clean_texts": CLEAN_TEXTS_SQL,
    "collect_texts": COLLECT_TEXTS_SQL,
    "lexicon_scores": LEXICON_SCORES_SQL,
    "score_texts": SCORE_TEXTS_SQL,
    "daily_sentiment": DAILY_SENTIMENT_SQL,
    "lexicon_daily_scores": LEXICON_DAILY_SCORES_SQL,
    "align_market_close": ALIGN_MARKET_CLOSE_SQL,
    "topic_lookback_filter": TOPIC_LOOKBACK_FILTER_SQL,
    "sentiment_momentum": SENTIMENT_MOMENTUM_SQL,
    "sentiment_rolling": SENTIMENT_ROLLING_SQL,
    "sentiment_change": SENTIMENT_CHANGE_SQL,
    "sentiment_spikes": SENTIMENT_SPIKES_SQL,
    "volume_weighted_sentiment": VOLUME_WEIGHTED_SENTIMENT_SQL,
    "sentiment_leaders": SENTIMENT_LEADERS_SQL,
}
