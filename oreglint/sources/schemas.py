"""Declared schemas of the landed tables.

Reading with a declared schema keeps a scan independent of whatever a file
happens to infer, and lets zone-less timestamps load as UTC ``TIMESTAMP``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, F, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                         T.DoubleType(), T.TimestampType(), T.DateType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPANY_ARTICLE = _struct(("datetime", L), ("headline", S), ("summary", S),
                          ("source", S), ("url", S))
TOPIC_ARTICLE = _struct(("title", S), ("seendate", S), ("domain", S), ("url", S),
                        ("tone", D))
QUARTER = _struct(("fiscalDateEnding", S), ("reportedDate", S), ("reportedEPS", S),
                  ("estimatedEPS", S))

TABLES: dict[str, T.StructType] = {
    "bars": _struct(("ticker", S), ("date", DT), ("Open", D), ("High", D), ("Low", D),
                    ("Close", D), ("Volume", L), ("ingested_at", TS)),
    "company_news": _struct(("fetch_id", L), ("ticker", S), ("fetched_at", TS),
                            ("articles", T.ArrayType(COMPANY_ARTICLE))),
    "topic_news": _struct(("fetch_id", L), ("query", S), ("ingested_at", TS),
                          ("articles", T.ArrayType(TOPIC_ARTICLE))),
    "forum_posts": _struct(("ticker", S), ("subreddit", S), ("result_pos", I), ("title", S),
                           ("selftext", S), ("created_utc", D), ("score", L),
                           ("num_comments", L), ("url", S)),
    "forum_comments": _struct(("post_id", S), ("comment_pos", I), ("body", S),
                              ("created_utc", D), ("score", L)),
    "earnings_reports": _struct(("fetch_id", L), ("ticker", S), ("fetched_at", TS),
                                ("quarterlyEarnings", T.ArrayType(QUARTER))),
    "holding_lines": _struct(("file_name", S), ("line_no", L), ("line", S)),
    "fund_snapshots": _struct(("fund", S), ("source", S), ("taken_at", TS),
                              ("holdings", T.ArrayType(S))),
    "security_directory": _struct(("query", S), ("result_pos", I), ("ticker", S), ("name", S),
                                  ("locale", S), ("market", S)),
    "screener": _struct(("row_pos", L), ("symbol", S), ("security_name", S), ("sec_type", S)),
    "lexicon_terms": _struct(("category", S), ("phrase", S), ("weight", D)),
    "signals": _struct(("ticker", S), ("date", DT), ("model", S), ("predicted_return", D)),
}

BARS = TABLES["bars"]
