"""DuckDB statements stating what the signal jobs return, over the landed tables as views."""

from __future__ import annotations

from oreglint.plans.prices_sql import PANEL_CTE
from oreglint.plans.texts_sql import DAILY_CTE


def _signal_cte(model: str | None) -> str:
    where = "predicted_return IS NOT NULL" + (f" AND model = '{model}'" if model else "")
    return f"""
sig AS (SELECT DISTINCT model, date, ticker, predicted_return FROM signals WHERE {where})"""


SIG_CTE = _signal_cte("ridge_v1")
ALL_SIG_CTE = _signal_cte(None)

FORWARD_CTE = PANEL_CTE + """,
fwd AS (
  SELECT ticker, date,
    lead(Close, 5) OVER (PARTITION BY ticker ORDER BY date) / nullif(Close, 0) - 1
      AS forward_return_5d
  FROM panel
)"""


def _books_cte(source: str, long_only: bool = True) -> str:
    """Selection, weights and capital over the rows of ``source``."""
    shorts = "" if long_only else f"""
  UNION ALL
  SELECT * FROM (
    SELECT s.*, 'short' AS side,
      row_number() OVER (PARTITION BY s.model, s.date ORDER BY s.predicted_return, s.ticker) AS k
    FROM {source}_cut s WHERE s.predicted_return < -s.cutoff)
  WHERE k <= 15"""
    capital = "10000000.0" if long_only else "5000000.0"
    cash = ("10000000.0 - sum(weight * 10000000.0) OVER (PARTITION BY model, date)"
            if long_only else "0.0")
    return f"""
{source}_cut AS (
  SELECT s.*, c.cutoff FROM {source} s
  JOIN (SELECT model, date, quantile_cont(predicted_return, 0.7) AS cutoff
        FROM {source} GROUP BY model, date) c USING (model, date)
),
{source}_sel AS (
  SELECT * FROM (
    SELECT s.*, 'long' AS side,
      row_number() OVER (PARTITION BY s.model, s.date
                         ORDER BY s.predicted_return DESC, s.ticker) AS k
    FROM {source}_cut s WHERE s.predicted_return > s.cutoff)
  WHERE k <= 15{shorts}
),
{source}_str AS (
  SELECT *, CASE WHEN side = 'short' THEN abs(predicted_return) ELSE predicted_return END AS st
  FROM {source}_sel
),
{source}_rk AS (
  SELECT *,
    row_number() OVER (PARTITION BY model, date, side ORDER BY st DESC, ticker) AS rk,
    count(*) OVER (PARTITION BY model, date, side) AS n,
    sum(st) OVER (PARTITION BY model, date, side) AS st_sum
  FROM {source}_str
),
{source}_raw AS (
  SELECT *, exp(-0.4 * (rk - 1) / n) AS decay FROM {source}_rk
),
{source}_clip AS (
  SELECT *,
    least(greatest(
      0.7 * CASE WHEN st_sum = 0 THEN 1.0 / n ELSE st / st_sum END
        + 0.3 * decay / sum(decay) OVER (PARTITION BY model, date, side), 0.01),
      CASE WHEN n <= 5 THEN 0.30 WHEN n <= 10 THEN 0.20 WHEN n <= 20 THEN 0.15 ELSE 0.10 END)
      AS w
  FROM {source}_raw
),
{source}_w AS (
  SELECT model, date, side, ticker, predicted_return, cutoff,
    w / sum(w) OVER (PARTITION BY model, date, side) AS weight
  FROM {source}_clip
),
{source}_book AS (
  SELECT *, weight * {capital} AS dollars, 100 * weight AS percent, {cash} AS cash
  FROM {source}_w
),
{source}_cal AS (
  SELECT model, date, lag(date) OVER (PARTITION BY model ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT model, date FROM {source})
),
{source}_trades AS (
  SELECT b.model, b.date, b.side, 'open' AS action, b.ticker, b.dollars, b.percent,
         b.predicted_return
  FROM {source}_book b JOIN {source}_cal c USING (model, date)
  WHERE NOT EXISTS (SELECT 1 FROM {source}_book p
                    WHERE p.model = b.model AND p.date = c.prev_date AND p.side = b.side
                      AND p.ticker = b.ticker)
  UNION ALL
  SELECT c.model, c.date, p.side, 'close', p.ticker, NULL, NULL, NULL
  FROM {source}_cal c JOIN {source}_book p ON p.model = c.model AND p.date = c.prev_date
  WHERE NOT EXISTS (SELECT 1 FROM {source}_book b
                    WHERE b.model = c.model AND b.date = c.date AND b.side = p.side
                      AND b.ticker = p.ticker)
)"""


BOOKS_CTE = SIG_CTE + "," + _books_cte("sig")

CROSS_SECTIONAL_RANK_SQL = "WITH " + SIG_CTE + """,
pos AS (
  SELECT *,
    row_number() OVER (PARTITION BY model, date ORDER BY predicted_return DESC, ticker) AS rn,
    count(*) OVER (PARTITION BY model, date) AS n
  FROM sig
),
avg_rank AS (
  SELECT *, avg(rn) OVER (PARTITION BY model, date, predicted_return) AS rank FROM pos
)
SELECT model, date, ticker, predicted_return, rank, (n + 1 - rank) / n AS percentile
FROM avg_rank"""

TOP_PREDICTIONS_SQL = "WITH " + SIG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY predicted_return DESC, ticker) AS INTEGER) AS position,
       ticker, date, predicted_return
FROM sig WHERE date = (SELECT max(date) FROM sig)
ORDER BY position LIMIT 10"""

SELECT_LONG_ONLY_SQL = "WITH " + BOOKS_CTE + """
SELECT date, ticker, side, predicted_return, cutoff FROM sig_sel"""

SELECT_LONG_SHORT_SQL = "WITH " + SIG_CTE + "," + _books_cte("sig", long_only=False) + """
SELECT date, side, ticker, predicted_return, cutoff FROM sig_sel"""

POSITION_WEIGHTS_SQL = "WITH " + SIG_CTE + "," + _books_cte("sig", long_only=False) + """
SELECT date, side, ticker, weight FROM sig_w"""

CAPITAL_ALLOCATION_SQL = "WITH " + BOOKS_CTE + """
SELECT date, side, ticker, weight, dollars, percent, cash FROM sig_book"""

TRADE_LIST_SQL = "WITH " + BOOKS_CTE + """
SELECT date, side, action, ticker, dollars, percent, predicted_return FROM sig_trades"""

TURNOVER_RATE_SQL = "WITH " + ALL_SIG_CTE + "," + _books_cte("sig") + """,
sets AS (
  SELECT c.model, c.date, c.prev_date,
    (SELECT coalesce(list(ticker), []) FROM sig_book b
     WHERE b.model = c.model AND b.date = c.date) AS cur,
    (SELECT coalesce(list(ticker), []) FROM sig_book b
     WHERE b.model = c.model AND b.date = c.prev_date) AS prev
  FROM sig_cal c WHERE c.prev_date IS NOT NULL
),
shares AS (
  SELECT model,
    len(list_distinct(list_concat(cur, prev))) AS u,
    len(list_intersect(cur, prev)) AS i
  FROM sets
)
SELECT m.model,
  coalesce((SELECT avg((u - i) / u) FROM shares s WHERE s.model = m.model AND u > 0), 0.0)
    AS turnover_rate,
  (SELECT count(*) FROM shares s WHERE s.model = m.model AND u > 0) AS pairs
FROM (SELECT DISTINCT model FROM sig) m"""

POSITION_HISTORY_SQL = "WITH " + BOOKS_CTE + """
SELECT c.date,
  coalesce((SELECT list_sort(list(ticker)) FROM sig_book b
            WHERE b.date = c.date AND side = 'long'), []) AS long,
  CAST([] AS VARCHAR[]) AS short,
  (SELECT count(*) FROM sig_book b WHERE b.date = c.date AND side = 'long') AS num_long,
  CAST(0 AS BIGINT) AS num_short,
  coalesce((SELECT list_sort(list(ticker)) FROM sig_trades t
            WHERE t.date = c.date AND side = 'long' AND action = 'open'), []) AS long_to_buy,
  coalesce((SELECT list_sort(list(ticker)) FROM sig_trades t
            WHERE t.date = c.date AND side = 'long' AND action = 'close'), []) AS long_to_sell,
  CAST([] AS VARCHAR[]) AS short_to_buy,
  CAST([] AS VARCHAR[]) AS short_to_sell,
  (SELECT count(*) FROM sig_trades t WHERE t.date = c.date) AS turnover,
  10000000.0 AS total_value,
  10000000.0 - coalesce((SELECT sum(dollars) FROM sig_book b WHERE b.date = c.date), 0)
    AS cash_position,
  100 * (10000000.0 - coalesce((SELECT sum(dollars) FROM sig_book b WHERE b.date = c.date), 0))
    / 10000000.0 AS cash_percent
FROM sig_cal c"""

LATEST_BOOK_CTE = BOOKS_CTE + """,
latest AS (SELECT * FROM sig_book WHERE date = (SELECT max(date) FROM sig))"""

POSITIONS_EXPORT_SQL = "WITH " + LATEST_BOOK_CTE + """
SELECT ticker, side, percent, dollars FROM latest"""

POSITION_REPORT_SQL = "WITH " + DAILY_CTE + "," + LATEST_BOOK_CTE + """,
as_of_rows AS (
  SELECT l.ticker, l.side, l.weight, l.dollars, l.predicted_return,
    (SELECT max(d.date) FROM daily d WHERE d.ticker = l.ticker AND d.date <= l.date)
      AS sentiment_date
  FROM latest l
)
SELECT CAST(row_number() OVER (ORDER BY a.weight DESC, a.ticker, a.side) AS INTEGER) AS position,
  a.ticker, a.side, a.weight, a.dollars, a.predicted_return, a.sentiment_date,
  d.sentiment_score_mean, d.num_texts
FROM as_of_rows a LEFT JOIN daily d ON d.ticker = a.ticker AND d.date = a.sentiment_date"""

PAIRS_CTE = SIG_CTE + "," + FORWARD_CTE + """,
pairs AS (
  SELECT s.model, s.date, s.ticker, s.predicted_return AS predicted, f.forward_return_5d AS actual
  FROM sig s JOIN fwd f USING (ticker, date)
  WHERE f.forward_return_5d IS NOT NULL
)"""


def _backtest_cte(sig_cte: str) -> str:
    return sig_cte + "," + FORWARD_CTE + """,
lab AS (
  SELECT s.*, f.forward_return_5d AS realised
  FROM sig s JOIN fwd f USING (ticker, date) WHERE f.forward_return_5d IS NOT NULL
),""" + _books_cte("lab") + """,
lab_real AS (
  SELECT b.*, l.realised FROM lab_book b JOIN lab l USING (model, date, ticker)
),
bt AS (
  SELECT c.model, c.date,
    coalesce((SELECT avg(realised) FROM lab_real r
              WHERE r.model = c.model AND r.date = c.date AND side = 'long'), 0.0) AS long_return,
    0.0 AS short_return,
    coalesce((SELECT avg(realised) FROM lab_real r
              WHERE r.model = c.model AND r.date = c.date AND side = 'long'), 0.0)
      AS portfolio_return,
    (SELECT count(*) FROM lab_book b WHERE b.model = c.model AND b.date = c.date) AS num_long,
    CAST(0 AS BIGINT) AS num_short,
    (SELECT count(*) FROM lab_trades t WHERE t.model = c.model AND t.date = c.date) AS turnover
  FROM lab_cal c
)"""


BACKTEST_CTE = _backtest_cte(SIG_CTE)

BACKTEST_PREDICTIONS_SQL = "WITH " + BACKTEST_CTE + """
SELECT date, long_return, short_return, portfolio_return, num_long, num_short, turnover FROM bt"""


def _guarded_corr(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 "
            f"THEN corr({x}, {y}) ELSE 0.0 END")


INFORMATION_COEFFICIENT_SQL = "WITH " + PAIRS_CTE + """,
ranked AS (
  SELECT date,
    avg(rp) OVER (PARTITION BY date, predicted) AS ap,
    avg(ra) OVER (PARTITION BY date, actual) AS aa
  FROM (SELECT *,
          row_number() OVER (PARTITION BY date ORDER BY predicted, ticker) AS rp,
          row_number() OVER (PARTITION BY date ORDER BY actual, ticker) AS ra
        FROM pairs)
)
SELECT date, """ + _guarded_corr("ap", "aa") + """ AS ic, count(*) AS n
FROM ranked GROUP BY date"""

HIT_RATE_SQL = "WITH " + PAIRS_CTE + """
SELECT date, avg(CASE WHEN sign(predicted) = sign(actual) THEN 1.0 ELSE 0.0 END) AS hit_rate,
       count(*) AS n
FROM pairs GROUP BY date"""

EVALUATE_PREDICTIONS_SQL = "WITH " + PAIRS_CTE + """,
ranked AS (
  SELECT *,
    avg(rp) OVER (PARTITION BY predicted) AS ap,
    avg(ra) OVER (PARTITION BY actual) AS aa
  FROM (SELECT *,
          row_number() OVER (ORDER BY predicted, date, ticker) AS rp,
          row_number() OVER (ORDER BY actual, date, ticker) AS ra
        FROM pairs)
)
SELECT """ + _guarded_corr("ap", "aa") + """ AS ic,
  coalesce(avg(CASE WHEN sign(predicted) = sign(actual) THEN 1.0 ELSE 0.0 END), 0.0) AS hit_rate,
  coalesce(avg((predicted - actual) ^ 2), 0.0) AS mse,
  coalesce(avg(abs(predicted - actual)), 0.0) AS mae,
  CASE WHEN var_pop(actual) > 0
       THEN 1 - sum((predicted - actual) ^ 2) / sum((actual - (SELECT avg(actual) FROM pairs)) ^ 2)
       ELSE 0.0 END AS r2,
  count(*) AS count
FROM ranked"""

SHARPE_RATIO_SQL = "WITH " + BACKTEST_CTE + """
SELECT CASE WHEN count(*) = 0 THEN 0.0
            WHEN count(*) = 1 THEN NULL
            WHEN stddev_samp(portfolio_return) = 0 THEN 0.0
            ELSE (avg(portfolio_return) - 0.02 / 52) / stddev_samp(portfolio_return) * sqrt(52)
       END AS sharpe,
       count(*) AS periods
FROM bt"""

_DRAWDOWN = """
eq AS (
  SELECT model, date, portfolio_return,
    exp(sum(ln(1 + portfolio_return)) OVER (PARTITION BY model ORDER BY date)) AS equity
  FROM bt
),
dd AS (
  SELECT *, equity / max(equity) OVER (PARTITION BY model ORDER BY date) - 1 AS drawdown FROM eq
)"""

MAX_DRAWDOWN_SQL = "WITH " + BACKTEST_CTE + "," + _DRAWDOWN + """
SELECT coalesce(min(drawdown), 0.0) AS max_drawdown FROM dd"""

ALPHA_SQL = "WITH " + BACKTEST_CTE + """,
j AS (
  SELECT b.portfolio_return AS r, f.forward_return_5d AS bench
  FROM bt b LEFT JOIN fwd f ON f.date = b.date AND f.ticker = 'MXB'
)
SELECT CASE WHEN count(bench) = count(*) AND count(*) > 0 THEN avg(r) - avg(bench) ELSE 0.0 END
         AS alpha,
       count(*) AS periods
FROM j"""

PERFORMANCE_SUMMARY_SQL = "WITH " + _backtest_cte(ALL_SIG_CTE) + "," + _DRAWDOWN + """,
pairs AS (
  SELECT s.model, s.predicted_return AS predicted, f.forward_return_5d AS actual
  FROM sig s JOIN fwd f USING (ticker, date) WHERE f.forward_return_5d IS NOT NULL
),
quality AS (
  SELECT model, """ + _guarded_corr("predicted", "actual") + """ AS ic,
    avg(CASE WHEN (predicted > 0) = (actual > 0) THEN 1.0 ELSE 0.0 END) AS hit_rate
  FROM pairs GROUP BY model
),
perf AS (
  SELECT b.model,
    exp(sum(ln(1 + b.portfolio_return))) - 1 AS total_return,
    avg(b.portfolio_return) AS mean_return,
    stddev_samp(b.portfolio_return) AS volatility,
    CASE WHEN count(*) = 1 THEN NULL
         WHEN stddev_samp(b.portfolio_return) = 0 THEN 0.0
         ELSE (avg(b.portfolio_return) - 0.02 / 52) / stddev_samp(b.portfolio_return) * sqrt(52)
    END AS sharpe,
    min(d.drawdown) AS max_drawdown,
    avg(CASE WHEN b.portfolio_return > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
    count(*) AS periods,
    avg(b.turnover) AS mean_turnover,
    sum(b.turnover) AS total_trades
  FROM bt b JOIN dd d USING (model, date)
  GROUP BY b.model
)
SELECT p.model, total_return, mean_return, volatility, sharpe, max_drawdown, win_rate,
  coalesce(q.ic, 0.0) AS ic, coalesce(q.hit_rate, 0.0) AS hit_rate, periods, mean_turnover,
  CAST(total_trades AS BIGINT) AS total_trades
FROM perf p LEFT JOIN quality q USING (model)"""

STATEMENTS = {
    "cross_sectional_rank": CROSS_SECTIONAL_RANK_SQL,
    "top_predictions": TOP_PREDICTIONS_SQL,
    "select_long_only": SELECT_LONG_ONLY_SQL,
    "select_long_short": SELECT_LONG_SHORT_SQL,
    "position_weights": POSITION_WEIGHTS_SQL,
    "capital_allocation": CAPITAL_ALLOCATION_SQL,
    "trade_list": TRADE_LIST_SQL,
    "turnover_rate": TURNOVER_RATE_SQL,
    "position_history": POSITION_HISTORY_SQL,
    "positions_export": POSITIONS_EXPORT_SQL,
    "position_report": POSITION_REPORT_SQL,
    "backtest_predictions": BACKTEST_PREDICTIONS_SQL,
    "information_coefficient": INFORMATION_COEFFICIENT_SQL,
    "hit_rate": HIT_RATE_SQL,
    "evaluate_predictions": EVALUATE_PREDICTIONS_SQL,
    "sharpe_ratio": SHARPE_RATIO_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "alpha": ALPHA_SQL,
    "performance_summary": PERFORMANCE_SUMMARY_SQL,
}
