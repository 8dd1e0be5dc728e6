"""DuckDB statements stating what the price jobs return, over the landed tables as views."""

from __future__ import annotations

LATEST_BARS_CTE = """
latest_bars AS (
  SELECT ticker, date, Open, High, Low, Close, Volume, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) AS rn
        FROM bars)
  WHERE rn = 1
)"""

PANEL_CTE = LATEST_BARS_CTE + """,
panel AS (SELECT * FROM latest_bars WHERE dayofweek(date) NOT IN (0, 6))"""

_W = "PARTITION BY ticker ORDER BY date"


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


INGEST_PRICES_SQL = "WITH " + LATEST_BARS_CTE + """
SELECT * FROM latest_bars"""

WEEKDAY_FILTER_SQL = """
SELECT * FROM bars WHERE dayofweek(date) NOT IN (0, 6)"""

FORWARD_RETURNS_SQL = "WITH " + PANEL_CTE + "\nSELECT ticker, date,\n" + ",\n".join(
    f"  lead(Close, {p}) OVER ({_W}) / nullif(Close, 0) - 1 AS forward_return_{p}d"
    for p in (1, 5, 21)) + "\nFROM panel"

HISTORICAL_RETURNS_CTE = PANEL_CTE + ",\nhistorical AS (\n  SELECT *,\n" + ",\n".join(
    f"  Close / nullif(lag(Close, {p}) OVER ({_W}), 0) - 1 AS historical_return_{p}d"
    for p in (1, 5, 21)) + "\n  FROM panel\n)"

HISTORICAL_RETURNS_SQL = "WITH " + HISTORICAL_RETURNS_CTE + """
SELECT ticker, date, historical_return_1d, historical_return_5d, historical_return_21d
FROM historical"""

PRICE_VOLATILITY_SQL = "WITH " + PANEL_CTE + f""",
daily AS (
  SELECT ticker, date, Close / nullif(lag(Close, 1) OVER ({_W}), 0) - 1 AS daily_return
  FROM panel
)
SELECT ticker, date, daily_return,
  stddev_samp(daily_return) OVER {_frame(5)} AS volatility_5d,
  stddev_samp(daily_return) OVER {_frame(21)} AS volatility_21d
FROM daily"""

MOVING_AVERAGES_SQL = "WITH " + PANEL_CTE + f""",
sma AS (
  SELECT ticker, date, Close,
    avg(Close) OVER {_frame(5)} AS sma_5,
    avg(Close) OVER {_frame(21)} AS sma_21,
    avg(Close) OVER {_frame(50)} AS sma_50
  FROM panel
)
SELECT ticker, date, sma_5, sma_21, sma_50,
  Close / nullif(sma_21, 0) AS price_to_sma_21,
  Close / nullif(sma_50, 0) AS price_to_sma_50
FROM sma"""

RSI_SQL = "WITH " + PANEL_CTE + f""",
changes AS (
  SELECT ticker, date,
    CASE WHEN lag(Close, 1) OVER ({_W}) IS NULL THEN 0.0
         ELSE Close - lag(Close, 1) OVER ({_W}) END AS change
  FROM panel
),
gl AS (
  SELECT ticker, date,
    avg(CASE WHEN change > 0 THEN change ELSE 0.0 END) OVER {_frame(14)} AS g,
    avg(CASE WHEN change < 0 THEN -change ELSE 0.0 END) OVER {_frame(14)} AS l
  FROM changes
)
SELECT ticker, date, 100.0 - 100.0 / (1 + g / (l + 1e-8)) AS rsi FROM gl"""

RELATIVE_STRENGTH_SQL = "WITH " + HISTORICAL_RETURNS_CTE + """,
bench AS (SELECT date, historical_return_5d AS benchmark_return_5d FROM historical
          WHERE ticker = 'MXB')
SELECT h.ticker, h.date, b.benchmark_return_5d,
       h.historical_return_5d - b.benchmark_return_5d AS relative_strength_5d
FROM historical h LEFT JOIN bench b USING (date)"""

STATEMENTS = {
    "ingest_prices": INGEST_PRICES_SQL,
    "weekday_filter": WEEKDAY_FILTER_SQL,
    "forward_returns": FORWARD_RETURNS_SQL,
    "historical_returns": HISTORICAL_RETURNS_SQL,
    "price_volatility": PRICE_VOLATILITY_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "rsi": RSI_SQL,
    "relative_strength": RELATIVE_STRENGTH_SQL,
}
