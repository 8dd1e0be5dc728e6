"""DuckDB statement stating what the feature table holds."""

from __future__ import annotations

from oreglint.plans.prices_sql import PANEL_CTE
from oreglint.plans.texts_sql import DAILY_CTE, _change, _rolling, _volume_weighted

_W = "PARTITION BY ticker ORDER BY date"
_FILL = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

DAILY_COLUMNS = [
    "sentiment_score_mean", "sentiment_score_std", "sentiment_score_min", "sentiment_score_max",
    "positive_mean", "negative_mean", "neutral_mean", "supply_risk_score_mean",
    "demand_score_mean", "cost_pressure_score_mean", "regulatory_risk_score_mean",
    "production_sentiment_mean", "combined_sentiment_mean", "num_texts",
    "sentiment_volatility", "negative_ratio",
]
SENTIMENT_FEATURES = [
    "sentiment_momentum_1d", "sentiment_momentum_5d",
    *[f"sentiment_{k}_{n}d" for n in (1, 5, 21) for k in ("rolling", "std", "min", "max")],
    *[f"sentiment_{k}_{n}d" for n in (1, 5, 21) for k in ("pct_change", "change")],
    "sentiment_zscore", "sentiment_spike_positive", "sentiment_spike_negative",
    "high_negative_flag",
    *[f"volume_weighted_sentiment_{n}d" for n in (1, 5, 21)], "log_num_texts",
]
TECHNICAL = [
    "historical_return_1d", "historical_return_5d", "historical_return_21d", "daily_return",
    "volatility_5d", "volatility_21d", "sma_5", "sma_21", "sma_50", "price_to_sma_21",
    "price_to_sma_50", "rsi", "benchmark_return_5d", "relative_strength_5d",
]


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _filled(col: str, zero: str = "0") -> str:
    return f"coalesce(last_value({col} IGNORE NULLS) OVER {_FILL}, {zero}) AS {col}"


FEATURE_TABLE_SQL = "WITH " + DAILY_CTE + "," + PANEL_CTE + f""",
spanel AS (
  SELECT *,
    sentiment_score_mean - lag(sentiment_score_mean, 1) OVER ({_W}) AS sentiment_momentum_1d,
    sentiment_score_mean - lag(sentiment_score_mean, 5) OVER ({_W}) AS sentiment_momentum_5d,
    {_rolling(1)},
    {_rolling(5)},
    {_rolling(21)},
    {_change(1)},
    {_change(5)},
    {_change(21)},
    (sentiment_score_mean - avg(sentiment_score_mean) OVER (PARTITION BY ticker))
      / (stddev_samp(sentiment_score_mean) OVER (PARTITION BY ticker) + 1e-8) AS sentiment_zscore,
    {_volume_weighted(1)},
    {_volume_weighted(5)},
    {_volume_weighted(21)},
    ln(1 + num_texts) AS log_num_texts
  FROM daily
),
sflags AS (
  SELECT *,
    CAST(CASE WHEN sentiment_zscore > 2 THEN 1 ELSE 0 END AS INTEGER) AS sentiment_spike_positive,
    CAST(CASE WHEN sentiment_zscore < -2 THEN 1 ELSE 0 END AS INTEGER) AS sentiment_spike_negative,
    CAST(CASE WHEN negative_ratio > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS high_negative_flag
  FROM spanel
),
sfill AS (
  SELECT ticker, date,
    {", ".join(_filled(c) for c in DAILY_COLUMNS + SENTIMENT_FEATURES)}
  FROM sflags
),
tech AS (
  SELECT ticker, date, Open, High, Low, Close, Volume,
    lead(Close, 1) OVER ({_W}) / nullif(Close, 0) - 1 AS forward_return_1d,
    lead(Close, 5) OVER ({_W}) / nullif(Close, 0) - 1 AS forward_return_5d,
    lead(Close, 21) OVER ({_W}) / nullif(Close, 0) - 1 AS forward_return_21d,
    Close / nullif(lag(Close, 1) OVER ({_W}), 0) - 1 AS historical_return_1d,
    Close / nullif(lag(Close, 5) OVER ({_W}), 0) - 1 AS historical_return_5d,
    Close / nullif(lag(Close, 21) OVER ({_W}), 0) - 1 AS historical_return_21d,
    Close / nullif(lag(Close, 1) OVER ({_W}), 0) - 1 AS daily_return,
    avg(Close) OVER {_frame(5)} AS sma_5,
    avg(Close) OVER {_frame(21)} AS sma_21,
    avg(Close) OVER {_frame(50)} AS sma_50,
    CASE WHEN lag(Close, 1) OVER ({_W}) IS NULL THEN 0.0
         ELSE Close - lag(Close, 1) OVER ({_W}) END AS change
  FROM panel
),
tech2 AS (
  SELECT *,
    stddev_samp(daily_return) OVER {_frame(5)} AS volatility_5d,
    stddev_samp(daily_return) OVER {_frame(21)} AS volatility_21d,
    Close / nullif(sma_21, 0) AS price_to_sma_21,
    Close / nullif(sma_50, 0) AS price_to_sma_50,
    100.0 - 100.0 / (1 + avg(CASE WHEN change > 0 THEN change ELSE 0.0 END) OVER {_frame(14)}
      / (avg(CASE WHEN change < 0 THEN -change ELSE 0.0 END) OVER {_frame(14)} + 1e-8)) AS rsi
  FROM tech
),
tech3 AS (
  SELECT t.*, b.benchmark_return_5d,
    t.historical_return_5d - b.benchmark_return_5d AS relative_strength_5d
  FROM tech2 t LEFT JOIN (SELECT date, historical_return_5d AS benchmark_return_5d FROM tech2
                          WHERE ticker = 'MXB') b USING (date)
),
tfill AS (
  SELECT ticker, date, Open, High, Low, Close, Volume, forward_return_1d, forward_return_5d,
    forward_return_21d,
    {", ".join(_filled(c, "0.0") for c in TECHNICAL)}
  FROM tech3
)
SELECT s.*, t.* EXCLUDE (ticker, date)
FROM sfill s JOIN tfill t ON t.ticker = s.ticker AND t.date = s.date"""

STATEMENTS = {"build_feature_table": FEATURE_TABLE_SQL, "feature_table": FEATURE_TABLE_SQL}
