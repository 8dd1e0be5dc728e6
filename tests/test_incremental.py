"""Versioned tables, snapshots and round trips."""

import datetime as dt

import pytest
from oreglint.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_book_is_built_from_its_own_date(spark, tmp_path):
    from oreglint.operators import portfolio
    # made-up predictions for the test; the last date has none for this model
    rows = [(f"T{i}", dt.date(2024, 1, d), "ridge_v1", i / d if d < 9 else None) for d in (2, 5, 9) for i in range(10)]
    spark.createDataFrame(rows, "ticker string, date date, model string, predicted_return double").write.parquet(f"{tmp_path}/signals.parquet")
    signals = read_table(spark, str(tmp_path), "signals")
    now = portfolio.latest_signals(signals, "ridge_v1")
    assert {r.date for r in now.collect()} == {dt.date(2024, 1, 5)}
    scan = [line for line in now._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert all("EqualTo(date,2024-01-05)" in line for line in scan)
    every = portfolio.signal_set(signals)
    want = portfolio.latest_book(portfolio.books(every), portfolio.rebalance_calendar(every))
    assert _rows(portfolio.books(now).select(*want.columns)) == _rows(want) != []
