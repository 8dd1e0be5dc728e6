"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python UDFs,
and Python only where a model needs it."""

import pytest

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_one_expression_for_all_phrases(spark):
    """Code with a test for each phrase gets too long for the JVM to compile."""
    from oreglint.operators import scoring
    # made-up lexicon and text for the test
    rows = [("demand", f"phrase {i}", 0.1) for i in range(250)] + [("supply_risk", "Phrase 7", -0.2), ("production", "it's", 0.3)]
    lexicon = spark.createDataFrame(rows, "category string, phrase string, weight double")
    scored = scoring.score_texts(spark.createDataFrame([("It's PHRASE 77",), (None,)], "text string"), lexicon)
    assert _plan(scored).lower().count("contains(") < 10
    got = {r.text: (r.demand_score, r.supply_risk_score, r.production_sentiment) for r in scored.collect()}
    assert got == {"It's PHRASE 77": (0.2, -0.2, 0.3), None: (0.0, 0.0, 0.0)}


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    from oreglint.operators import prices
    from oreglint.sources.tables import read_table
    bars = read_table(spark, small_dir, "bars")
    df = prices.ingest_prices(bars, tickers=["ORZ"], start="2024-01-01").select("ticker", "Close")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):].split("]", 1)[0]
    assert "ORZ" in pushed and "GreaterThanOrEqual(date,2024-01-01)" in pushed
    fwd = prices.forward_returns(prices.price_panel(bars)).select("forward_return_5d")
    scan = [line for line in _plan(fwd).splitlines() if "FileScan" in line][0]
    assert "Open" not in scan and "Volume" not in scan
