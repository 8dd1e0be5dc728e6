"""DuckDB statement stating what the full refresh returns."""

from __future__ import annotations

from oreglint.plans.prices_sql import PANEL_CTE
from oreglint.plans.texts_sql import DAILY_CTE

FULL_REFRESH_SQL = "WITH " + DAILY_CTE + "," + PANEL_CTE + """,
fwd AS (
  SELECT ticker, date, Close,
    lead(Close, 5) OVER (PARTITION BY ticker ORDER BY date) / nullif(Close, 0) - 1
      AS forward_return_5d
  FROM panel
)
SELECT d.ticker, d.date, d.sentiment_score_mean, f.Close, f.forward_return_5d
FROM daily d JOIN fwd f ON f.ticker = d.ticker AND f.date = d.date"""

FEATURE_KEYS_CTE = "WITH " + DAILY_CTE + "," + PANEL_CTE + """,
fwd AS (
  SELECT ticker, date,
    lead(Close, 5) OVER (PARTITION BY ticker ORDER BY date) / nullif(Close, 0) - 1
      AS forward_return_5d
  FROM panel
),
ft AS (
  SELECT d.ticker, d.date, f.forward_return_5d
  FROM daily d JOIN fwd f ON f.ticker = d.ticker AND f.date = d.date
)"""

ORDERED_SPLIT_SQL = FEATURE_KEYS_CTE + """,
lab AS (
  SELECT ticker, date, row_number() OVER (ORDER BY date, ticker) AS pos,
         count(*) OVER () AS n
  FROM ft WHERE forward_return_5d IS NOT NULL
)
SELECT ticker, date, CASE WHEN pos > n - ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split
FROM lab"""

WALK_FORWARD_FOLDS_SQL = FEATURE_KEYS_CTE + """,
dates AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM (SELECT DISTINCT date FROM ft)),
folds AS (
  SELECT date AS fold_date FROM dates
  WHERE i >= 30 AND (SELECT count(*) FROM dates) >= 35
),
pairs AS (
  SELECT f.fold_date, t.ticker, t.date
  FROM folds f JOIN ft t
    ON t.date < f.fold_date AND t.date >= f.fold_date - INTERVAL 180 DAY
  WHERE t.forward_return_5d IS NOT NULL
)
SELECT fold_date, ticker, date FROM pairs
WHERE fold_date IN (SELECT fold_date FROM pairs GROUP BY fold_date HAVING count(*) >= 30)"""

STATEMENTS = {
              }
