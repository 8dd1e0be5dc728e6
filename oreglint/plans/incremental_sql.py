"""DuckDB statements stating what the incremental jobs return."""

from __future__ import annotations

from oreglint.plans.prices_sql import LATEST_BARS_CTE
from oreglint.plans.signals_sql import BOOKS_CTE

UPSERT_WITH_RETENTION_SQL = "WITH " + LATEST_BARS_CTE + """
SELECT * FROM latest_bars
WHERE date >= (SELECT max(CAST(ingested_at AS DATE)) FROM bars) - INTERVAL 180 DAY"""

DATA_FRESHNESS_SQL = """
WITH latest AS (
  SELECT 'prices' AS dataset, CAST(max(date) AS TIMESTAMP) AS latest FROM bars
  UNION ALL SELECT 'company_news', max(fetched_at) FROM company_news
  UNION ALL SELECT 'topic_news', max(ingested_at) FROM topic_news
  UNION ALL SELECT 'earnings', max(fetched_at) FROM earnings_reports
),
w AS (
  SELECT *, TIMESTAMP '2025-01-08 00:00:00' AS as_of,
    coalesce(latest + INTERVAL 1 DAY, TIMESTAMP '2025-01-08 00:00:00' - INTERVAL 180 DAY) AS s
  FROM latest
)
SELECT dataset, latest,
  CAST(floor(epoch_us(as_of - latest) / 86400000000.0) AS BIGINT) AS age_days,
  latest IS NULL OR floor(epoch_us(as_of - latest) / 86400000000.0) >= 7 AS needs_update,
  CASE WHEN epoch_us(as_of - s) >= 86400000000 THEN s END AS next_start,
  CASE WHEN epoch_us(as_of - s) >= 86400000000 THEN as_of END AS next_end
FROM w"""

LATEST_SNAPSHOT_SQL = """
SELECT (SELECT max(date) FROM bars) AS run_date, * FROM bars"""

TABLE_IO_SQL = """
SELECT * FROM bars"""

LIVE_REBALANCE_SQL = "WITH " + BOOKS_CTE + """,
last_two AS (SELECT DISTINCT date FROM sig ORDER BY date DESC LIMIT 2),
new_date AS (SELECT max(date) AS d FROM last_two),
old_date AS (SELECT min(date) AS d FROM last_two WHERE date < (SELECT d FROM new_date))
SELECT b.date, b.side, 'open' AS action, b.ticker, b.dollars, b.percent, b.predicted_return
FROM sig_book b
WHERE b.date = (SELECT d FROM new_date)
  AND NOT EXISTS (SELECT 1 FROM sig_book p WHERE p.date = (SELECT d FROM old_date)
                  AND p.side = b.side AND p.ticker = b.ticker)
UNION ALL
SELECT (SELECT d FROM new_date), p.side, 'close', p.ticker, NULL, NULL, NULL
FROM sig_book p
WHERE p.date = (SELECT d FROM old_date)
  AND NOT EXISTS (SELECT 1 FROM sig_book b WHERE b.date = (SELECT d FROM new_date)
                  AND b.side = p.side AND b.ticker = p.ticker)"""

STATEMENTS = {
}
