"""Portfolio value, earnings reactions and signal studies, on small tables made up for each test."""

import datetime as dt

import pytest

from oreglint.operators import equity, studies

BARS = "ticker string, date date, Close double"


def day(i):
    return dt.date(2024, 3, 1) + dt.timedelta(i)


def bars(spark, closes):
    return spark.createDataFrame([(t, day(i), c) for t, row in closes.items() for i, c in enumerate(row) if c != "none"], BARS)


def test_equity_curve_of_three_trades(spark):
    """All in A; after A doubles, half is sold for B; then everything is sold."""
    panel = bars(spark, {"A": [10.0, 20.0, 20.0, 40.0, 10.0], "B": ["none", "none", 5.0, None, 10.0], "MXB": [100.0, 0.0, 110.0, 120.0, 130.0]})
    book = spark.createDataFrame([(day(0), "A", 1.0), (day(2), "A", 0.5), (day(2), "B", 0.5)], "date date, ticker string, weight double")
    rebalances = spark.createDataFrame([(day(i),) for i in (0, 2, 4)], "date date")
    got = equity.equity_curve(book, rebalances, panel, 1000.0, 0.1).orderBy("date").collect()
    # Day 0 buys 1000 and pays 100; day 2 holds 1800, trades 900 each way; day 4 sells 405 of A and 1620 of B.
    want = [(900, 1000, 100, 1, 1000), (1800, 0, 0, 1, 1000), (1620, 1800, 180, 2, 1100), (1620 / 2 * 2 + 1620 / 2, 0, 0, 2, 1200),
            (2025 * 0.9, 2025, 202.5, 0, 1300)]
    assert [tuple(r)[1:] for r in got] == [pytest.approx(w) for w in want]


def test_equity_without_prices_or_trades(spark):
    """A ticker without bars keeps its value; an unchanged book trades nothing; the benchmark is unknown."""
    panel = bars(spark, {"A": [10.0, 10.0]})
    book = spark.createDataFrame([(day(i), "Z", 1.0) for i in (0, 1)], "date date, ticker string, weight double")
    got = equity.equity_curve(book, book, panel, 1000.0, 0.1).orderBy("date").collect()
    assert [tuple(r)[1:] for r in got] == [(900.0, 1000.0, 100.0, 1, None), (900.0, 0.0, 0.0, 1, None)]
    assert equity.equity_curve(book.limit(0), book.limit(0), panel).count() == 0


PAYLOADS = ("fetch_id long, ticker string, fetched_at timestamp, quarterlyEarnings array<struct<fiscalDateEnding string, "
            "reportedDate string, reportedEPS string, estimatedEPS string>>")


def test_earnings_reaction(spark):
    """A report on day 3, a day without a bar, so row 0 is day 4; the newer fetch corrects the surprise."""
    closes = [10.0, 11.0, 12.0, "none", 13.0, 14.0, 15.0, 16.0, 17.0, 18.0]
    panel = bars(spark, {"A": closes, "MXB": [100.0] * 9 + [110.0], "B": [5.0, 5.0]})
    seen = str(day(3))
    payloads = [(1, "A", dt.datetime(2024, 4, 1), [("2023-12-31", seen, "1.5", "1.0")]),
                (2, "A", dt.datetime(2024, 4, 2), [("2023-12-31", seen, "1.2", "1.0"), ("2023-12-31", seen, "9", "1.0"), ("2023-09-30", None, "1", "1")]),
                (3, "B", dt.datetime(2024, 4, 2), [("2023-12-31", str(day(1)), "0", "0"), ("2023-12-31", seen, "None", "1")]), (4, "C", None, None)]
    scored = [("A", day(i), s) for i, s in ((0, 9.0), (1, 0.2), (1, 0.4), (2, 0.9), (3, -0.5), (8, -0.1), (9, 9.0))]
    scored = spark.createDataFrame([(t, dt.datetime.combine(d, dt.time(23)), s) for t, d, s in scored], "ticker string, timestamp timestamp, sentiment_score double")
    got = studies.earnings_reaction(spark.createDataFrame(payloads, PAYLOADS), panel, scored).orderBy("ticker").collect()
    # Rows -3, -1 and 5 of A are days 0, 2 and 9.
    assert tuple(got[0]) == ("A", day(3), pytest.approx(20), pytest.approx(0.2), pytest.approx(0.5), pytest.approx(0.4), pytest.approx(0.5), pytest.approx(-0.3))
    assert tuple(got[1]) == ("B", day(1), 0.0, None, None, None, None, None) and len(got) == 2


def test_signal_study(spark):
    """Feed 1's demand score orders the next returns, its supply score orders them backwards; two texts a day are averaged."""
    scored = []
    for i in range(6):
        for shift in (-0.1, 0.1):
            values = {c: 0.0 for c in studies.SIGNALS} | {"demand_score": i / 10 + shift, "supply_risk_score": -i / 10}
            scored.append((1, "A", dt.datetime.combine(day(i), dt.time(9)), *values.values()))
    schema = "feed_rank int, ticker string, timestamp timestamp, " + ", ".join(f"{c} double" for c in studies.SIGNALS)
    forward = spark.createDataFrame([("A", day(i), i / 50, None if i else 0.1, None) for i in range(6)],
                                    "ticker string, date date, forward_return_1d double, forward_return_5d double, forward_return_21d double")
    got = {(r.feed_rank, r.signal, r.horizon): (r.ic, r.n) for r in studies.signal_study(spark.createDataFrame(scored, schema), forward).collect()}
    assert len(got) == 84
    assert got[1, "demand_score", 1] == (pytest.approx(1), 6) and got[1, "supply_risk_score", 1] == (pytest.approx(-1), 6)
    assert got[1, "sentiment_score", 1] == (0, 6) and got[1, "demand_score", 5] == (0, 1) and got[3, "demand_score", 1] == (0, 0)
    empty = studies.signal_study(spark.createDataFrame([], schema), forward)
    assert empty.count() == 84


def test_signal_study_with_unknown_scores(spark):
    """A day without a score leaves out that score's pair only; texts without time, feed or ticker count nowhere."""
    def text(feed, ticker, i, demand):
        values = {c: float(i) for c in studies.SIGNALS} | {"demand_score": demand}
        return (feed, ticker, dt.datetime.combine(day(i), dt.time(9)), *values.values())

    scored = [text(2, "A", i, None if i == 3 else -float(i)) for i in range(5)] + [text(None, "A", 1, 5.0), text(2, None, 1, 5.0)]
    scored.append((2, "A", None, *[9.0] * len(studies.SIGNALS)))
    schema = "feed_rank int, ticker string, timestamp timestamp, " + ", ".join(f"{c} double" for c in studies.SIGNALS)
    forward = spark.createDataFrame([("A", day(i), i / 50, i / 10, None) for i in range(5)] + [(None, day(1), 0.1, 0.1, 0.1)],
                                    "ticker string, date date, forward_return_1d double, forward_return_5d double, forward_return_21d double")
    got = {(r.feed_rank, r.signal, r.horizon): (r.ic, r.n) for r in studies.signal_study(spark.createDataFrame(scored, schema), forward).collect()}
    assert len(got) == 84
    assert got[2, "demand_score", 5] == (pytest.approx(-1), 4) and got[2, "sentiment_score", 5] == (pytest.approx(1), 5)
    assert got[2, "demand_score", 21] == (0, 0) and got[1, "sentiment_score", 1] == (0, 0)
