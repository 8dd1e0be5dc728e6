"""Hand-worked cases for single operators, on small rows made up for each test."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oreglint.functions.stats import spearman
from oreglint.operators import ( ingest, portfolio, prices,
                                scoring, sentiment, texts)
from oreglint.sources.tables import read_table

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


@pytest.fixture(scope="module")
def lexicon(spark, small_dir):
    return read_table(spark, small_dir, "lexicon_terms")


def _scores(spark, lexicon, *texts_):
    df = spark.createDataFrame([(t,) for t in texts_], "text STRING")
    return {r.text: r for r in scoring.score_texts(df, lexicon).collect()}


def test_lexicon_counts_each_phrase_once_and_clamps(spark, lexicon):
    s = _scores(spark, lexicon, "A walkout and then another walkout, then a storm",
                "halt, stoppage and blockade", "urban wheat fields",
                "record orders, rising orders, restocking and battery demand",
                "output fell after a shortfall")
    assert s["A walkout and then another walkout, then a storm"].supply_risk_score == \
        pytest.approx(-0.5)
    assert s["halt, stoppage and blockade"].supply_risk_score == -1.0
    # plain substrings: 'ban' inside 'urban', 'heat' inside 'wheat'
    assert s["urban wheat fields"].regulatory_risk_score == pytest.approx(-0.4)
    assert s["urban wheat fields"].supply_risk_score == pytest.approx(-0.1)
    assert s["record orders, rising orders, restocking and battery demand"].demand_score == 1.0
    assert s["output fell after a shortfall"].production_sentiment == pytest.approx(-0.6)


def test_stand_in_softmax_and_blank_text(spark, lexicon):
    s = _scores(spark, lexicon, "record orders and a walkout", "   \t ", "record orders")
    even = s["record orders and a walkout"]
    assert even.positive == pytest.approx(1 / 3) and even.sentiment_score == pytest.approx(0.0)
    blank = s["   \t "]
    assert (blank.positive, blank.negative, blank.neutral, blank.sentiment_score) == \
        (0.33, 0.33, 0.34, pytest.approx(0.0))
    one = s["record orders"]
    z = math.e + 1 + math.e
    assert one.positive == pytest.approx(math.e / z)
    assert one.combined_sentiment == pytest.approx(0.5 * one.sentiment_score + 0.2 * 0.3)


class ConstantModel:
    """Made-up model for the test: logits that depend only on the text length."""

    max_tokens = 512

    def predict_logits(self, batch):
        return np.array([[len(t) % 3, 1.0, 0.5] for t in batch], dtype=float)


def test_pluggable_classifier_laws(spark):
    rows = [("x" * n,) for n in range(1, 60)] + [("",), ("  ",), (None,)]
    df = spark.createDataFrame(rows, "text STRING")
    a = scoring.classify_sentiment(df, ConstantModel).toPandas()
    b = scoring.classify_sentiment(df.repartition(7), ConstantModel, batch_rows=3).toPandas()
    total = a.positive + a.negative + a.neutral
    assert np.allclose(total, 1.0, atol=1e-6)
    assert ((a[["positive", "negative", "neutral"]] >= 0) & (a[["positive", "negative",
                                                                 "neutral"]] <= 1)).all().all()
    assert np.allclose(a.sentiment_score, a.positive - a.negative)
    blank = a[a.text.fillna("").str.strip() == ""]
    assert (blank.positive == 0.33).all() and (blank.neutral == 0.34).all()
    m = a.merge(b, on="text", suffixes=("", "_b"))
    assert np.allclose(m.positive, m.positive_b)


def test_daily_rollup_example(spark):
    df = spark.createDataFrame(
        [("AAA", dt.datetime(2024, 1, 2, 10), 0.6), ("AAA", dt.datetime(2024, 1, 2, 23), -0.2)],
        "ticker STRING, timestamp TIMESTAMP, sentiment_score DOUBLE")
    for c in sentiment.MEAN_INPUTS:
        df = df.withColumn(c, F.lit(0.0))
    r = sentiment.daily_sentiment(df).first()
    assert r.sentiment_score_mean == pytest.approx(0.2)
    assert r.sentiment_score_std == pytest.approx(0.565685, abs=1e-6)
    assert r.num_texts == 2 and r.sentiment_volatility == r.sentiment_score_std


def _series(spark, values, counts=None):
    counts = counts or [1] * len(values)
    rows = [("AAA", day(i * 2), v, c, 0.1) for i, (v, c) in enumerate(zip(values, counts))]
    return spark.createDataFrame(rows, "ticker STRING, date DATE, sentiment_score_mean DOUBLE, "
                                       "num_texts BIGINT, negative_ratio DOUBLE")


def test_rolling_spikes_change_and_volume_weighting(spark):
    df = _series(spark, [0.2, 0.0, -0.4, 0.4, 0.3], [1, 2, 1, 4, 2])
    p = sentiment.sentiment_panel(df).orderBy("date").toPandas()
    last = p.iloc[-1]
    assert last.sentiment_rolling_5d == pytest.approx(0.1)
    assert last.sentiment_std_5d == pytest.approx(0.316228, abs=1e-6)
    assert last.sentiment_zscore == pytest.approx(0.632456, abs=1e-6)
    assert p.sentiment_std_1d.isna().all()
    pct = p.sentiment_pct_change_1d.tolist()
    assert math.isnan(pct[0]) and math.isnan(pct[2])
    assert pct[1] == pytest.approx(-1) and pct[3] == pytest.approx(-2)
    assert pct[4] == pytest.approx(-0.25)
    vw = p.volume_weighted_sentiment_5d.tolist()
    assert all(math.isnan(v) for v in vw[:4]) and vw[4] == pytest.approx(0.2, abs=1e-8)


def test_forward_fill_stays_within_ticker(spark):
    rows = [("AAA", day(0), 1.0), ("AAA", day(1), None), ("BBB", day(0), None),
            ("BBB", day(1), 2.0)]
    df = spark.createDataFrame(rows, "ticker STRING, date DATE, x DOUBLE")
    got = {(r.ticker, r.date): r.x for r in sentiment.forward_fill(df, ["x"]).collect()}
    assert got[("AAA", day(1))] == 1.0 and got[("BBB", day(0))] == 0.0


def test_price_features_example(spark):
    closes = [100, 110, 99, 99, 108.9, 120]
    rows = [("AAA", day(i), float(c)) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "ticker STRING, date DATE, Close DOUBLE")
    p = prices.rsi(prices.moving_averages(prices.price_volatility(df))).orderBy("date").toPandas()
    last = p.iloc[-1]
    assert last.sma_5 == pytest.approx(107.38)
    assert last.volatility_5d == pytest.approx(0.089770, abs=1e-6)
    assert last.rsi == pytest.approx(73.809524, abs=1e-6)
    flat = spark.createDataFrame([("F", day(i), 5.0) for i in range(4)],
                                 "ticker STRING, date DATE, Close DOUBLE")
    assert all(r.rsi == 0 for r in prices.rsi(flat).collect())


def _signals(spark, values, date=D0, model="m"):
    rows = [(model, date, t, v) for t, v in zip("ABCDEFGH", values)]
    return spark.createDataFrame(rows, "model STRING, date DATE, ticker STRING, "
                                       "predicted_return DOUBLE")


def test_ranks_cutoff_and_selection(spark):
    sig = _signals(spark, [1.0, 2.0, 2.0, 4.0])
    r = {x.ticker: x for x in portfolio.cross_sectional_rank(sig).collect()}
    assert [r[t].rank for t in "ABCD"] == [4, 2.5, 2.5, 1]
    assert [r[t].percentile for t in "ABCD"] == [0.25, 0.625, 0.625, 1]
    book = portfolio.select_books(sig).collect()
    assert len(book) == 1 and book[0].ticker == "D" and book[0].cutoff == pytest.approx(2.2)


def test_position_weights_examples(spark):
    def weights(values):
        rows = [("m", D0, "long", t, v) for t, v in zip("ABC", values)]
        df = spark.createDataFrame(rows, "model STRING, date DATE, side STRING, ticker STRING, "
                                         "predicted_return DOUBLE")
        return {r.ticker: r.weight for r in portfolio.position_weights(df).collect()}

    w = weights([0.06, 0.03, 0.01])
    assert [w[t] for t in "ABC"] == pytest.approx([0.396301, 0.396301, 0.207399], abs=1e-6)
    w = weights([-0.01, -0.03, -0.06])
    assert [w[t] for t in "ABC"] == pytest.approx([0.234292, 0.382854, 0.382854], abs=1e-6)


def test_trades_and_turnover(spark):
    rows = [("m", day(0), "long", t) for t in "ABC"] + [("m", day(1), "long", t) for t in "BCD"]
    book = spark.createDataFrame(rows, "model STRING, date DATE, side STRING, ticker STRING") \
        .withColumns({"dollars": F.lit(1.0), "percent": F.lit(1.0),
                      "predicted_return": F.lit(0.1)})
    cal = portfolio.rebalance_calendar(book)
    trades = portfolio.trade_list(book, cal).where(F.col("date") == day(1)).collect()
    assert sorted((t.action, t.ticker) for t in trades) == [("close", "A"), ("open", "D")]
    rate = portfolio.turnover_rate(book, cal).first()
    assert rate.turnover_rate == pytest.approx(0.5) and rate.pairs == 1


@pytest.mark.parametrize("partitions", [1, 8, 300])
def test_rank_correlations_match_pandas_at_any_partition_count(spark, partitions):
    rng = np.random.default_rng(3)
    groups = {"ties": (rng.integers(0, 4, 300), rng.integers(0, 3, 300)), "free": (rng.normal(size=200), rng.normal(size=200)),
              "same": (np.ones(50), rng.normal(size=50)), "one": ([1.0], [2.0])}
    rows = [(g, float(a), float(b)) for g, (x, y) in groups.items() for a, b in zip(x, y)] + [("one", None, 1.0), ("one", 1.0, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.g: (r.ic, r.n) for r in spearman(df, ["g"], "x", "y").collect()}
        whole = spearman(df.withColumn("all", F.lit(1)), ["all"], "x", "y").first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for g in ("ties", "free"):
        x, y = (pd.Series(side) for side in groups[g])
        assert got[g] == (pytest.approx(x.rank().corr(y.rank()), abs=1e-12), len(x))
    assert got["same"] == (0, 50) and got["one"] == (0, 1)
    known = pd.DataFrame(rows, columns=["g", "x", "y"]).dropna()
    assert whole.ic == pytest.approx(known["x"].rank().corr(known["y"].rank()), abs=1e-12) and whole.n == len(known)


def test_rank_correlations_of_several_columns_match_pandas(spark):
    """Each pair of columns uses the rows where both are known; rows without a group don't count."""
    rng = np.random.default_rng(5)
    table = pd.DataFrame({"a": rng.integers(0, 3, 200), "b": rng.normal(size=200), "c": rng.integers(0, 9, 200), "d": rng.normal(size=200)}, dtype=float)
    table = table.mask(rng.random(table.shape) < 0.3)
    rows = [(g, *(None if v != v else v for v in r)) for g, r in zip(["p", "q"] * 100, table.itertuples(index=False))]
    df = spark.createDataFrame([*rows, *rows[:20], (None, 1.0, 1.0, 1.0, 1.0), ("r", 1.0, None, None, 2.0)], "g string, a double, b double, c double, d double")
    got = {(r.g, r.x, r.y): (r.ic, r.n) for r in spearman(df, ["g"], ["a", "b"], ["c", "d"]).collect()}
    known = df.toPandas()
    want = {("r", "a", "d"): (0, 1)}
    for g, x, y in ((g, x, y) for g in "pq" for x in "ab" for y in "cd"):
        both = known.loc[known["g"] == g, [x, y]].dropna()
        want[g, x, y] = (pytest.approx(both[x].rank().corr(both[y].rank()), abs=1e-12), len(both))
    assert got == want


def test_tagging_matches_inside_words(spark):
    arts = spark.createDataFrame([(1, 0, "Luxury metals rally"), (2, 0, "Nothing here"),
                                  (3, 0, "ORZ and UX report")],
                                 "fetch_id BIGINT, article_pos INT, text STRING")
    uni = spark.createDataFrame([("UX",), ("ORZ",)], "ticker STRING")
    got = {r.fetch_id: r.ticker
           for r in texts.tag_tickers(arts, uni, ["fetch_id", "article_pos"]).collect()}
    assert got == {1: "UX", 2: "SECTOR", 3: "ORZ"}


def test_clean_texts_length_rule_and_market_close(spark):
    rows = [(1, "x" * 20, dt.datetime(2024, 1, 5, 15, 59)), (1, "y" * 21, dt.datetime(2024, 1, 5, 16))]
    df = spark.createDataFrame(rows, "feed_rank INT, text STRING, timestamp TIMESTAMP")
    kept = texts.clean_texts(df.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("fetch_id", "bigint"), ("article_pos", "int"), ("ticker", "string"),
        ("source", "string"), ("url", "string"), ("data_source", "string"),
        ("tone", "double")]})).collect()
    assert [r.text for r in kept] == ["y" * 21]
    aligned = df.select(texts.align_market_close(F.col("timestamp")).alias("a")).collect()
    assert [r.a for r in aligned] == [dt.datetime(2024, 1, 5, 16), dt.datetime(2024, 1, 6, 16)]


def test_earnings_surprise_examples(spark):
    rows = [(1, 0, "A", None, -0.5, -1.0), (1, 1, "A", None, 1.0, 0.0),
            (1, 2, "A", None, 0.4125, 0.33)]
    df = spark.createDataFrame(rows, "fetch_id BIGINT, quarter_pos INT, ticker STRING, "
                                     "reported_date DATE, reported_eps DOUBLE, estimated_eps DOUBLE")
    got = {r.quarter_pos: r for r in ingest.earnings_surprise(df).collect()}
    assert got[0].surprise == 0.5 and got[0].surprise_pct == 50.0
    assert got[0].text == "Earnings: Reported EPS $-0.5 vs Estimate $-1.0, surprise 50.0%"
    assert got[1].surprise_pct == 0.0
    assert got[1].text == "Earnings: Reported EPS $1.0 vs Estimate $0.0, surprise 0.0%"
    pct = 100 * (0.4125 - 0.33) / 0.33
    assert got[2].text.endswith(f"surprise {pct:.1f}%")


def test_tagging_join_path_agrees_with_inline_path(spark, small_dir):
    from oreglint.plans import texts as text_jobs
    topic = text_jobs.ingest_topic_news(spark, small_dir)
    uni = read_table(spark, small_dir, "bars").select("ticker")
    keys = ["fetch_id", "article_pos"]
    inline = texts.tag_tickers(topic, uni, keys)
    joined = texts._tag_by_join(topic, uni, keys, "text")
    assert inline.count() == joined.count()
    assert inline.exceptAll(joined).count() == 0


def test_phrases_with_quotes_and_backslashes(spark):
    # made-up lexicon and texts for the test
    lex = spark.createDataFrame([("demand", "it's strong", 0.3), ("regulatory", "a\\b", -0.4),
                                 ("demand", "Ban's", -0.3)],
                                "category STRING, phrase STRING, weight DOUBLE")
    df = spark.createDataFrame([("IT'S STRONG demand",), ("path a\\b here",), ("ban's end",)],
                               "text STRING")
    got = {r.text: r for r in scoring.score_texts(df, lex).collect()}
    assert got["IT'S STRONG demand"].demand_score == pytest.approx(0.3)
    assert got["path a\\b here"].regulatory_risk_score == pytest.approx(-0.4)
    assert got["ban's end"].demand_score == pytest.approx(-0.3)
    uni = spark.createDataFrame([("O'K",)], "ticker STRING")
    arts = spark.createDataFrame([(1, 0, "so o'k then")], "fetch_id BIGINT, article_pos INT, "
                                                          "text STRING")
    assert texts.tag_tickers(arts, uni, ["fetch_id", "article_pos"]).first().ticker == "O'K"


def test_lookback_join_path_agrees_with_inline_path(spark, small_dir, monkeypatch):
    from oreglint.plans import texts as text_jobs
    t = text_jobs.texts_table(spark, small_dir)
    terms = read_table(spark, small_dir, "topic_news").select(F.col("query").alias("term"))
    inline = texts.topic_lookback_filter(t, terms)
    monkeypatch.setattr(texts, "INLINE_TERMS", 0)
    joined = texts.topic_lookback_filter(t, terms)
    assert inline.count() == joined.count() > 0
    assert inline.exceptAll(joined).count() == 0


def test_whole_word_matching_option(spark, lexicon):
    df = spark.createDataFrame([("urban wheat fields",), ("a ban on work in the heat",)],
                               "text STRING")
    got = {r.text: r for r in scoring.score_texts(df, lexicon, whole_words=True).collect()}
    assert got["urban wheat fields"].regulatory_risk_score == 0.0
    assert got["urban wheat fields"].supply_risk_score == 0.0
    assert got["a ban on work in the heat"].regulatory_risk_score == pytest.approx(-0.4)
    assert got["a ban on work in the heat"].supply_risk_score == pytest.approx(-0.1)
    arts = spark.createDataFrame([(1, 0, "Luxury metals rally"), (2, 0, "UX shares rise")],
                                 "fetch_id BIGINT, article_pos INT, text STRING")
    uni = spark.createDataFrame([("UX",)], "ticker STRING")
    tags = {r.fetch_id: r.ticker for r in texts.tag_tickers(
        arts, uni, ["fetch_id", "article_pos"], whole_words=True).collect()}
    assert tags == {1: "SECTOR", 2: "UX"}


class CountingModel:
    """Made-up model for the test: counts how many times it is built in a worker."""

    max_tokens = None

    def __init__(self):
        import sys
        sys.modules.setdefault("_test_model_builds", type(sys)("_test_model_builds"))
        holder = sys.modules["_test_model_builds"]
        holder.n = getattr(holder, "n", 0) + 1
        self.builds = holder.n

    def predict_logits(self, batch):
        return np.array([[float(self.builds), 0.0, 0.0] for _ in batch])


def test_model_is_built_once_per_worker(spark):
    df = spark.createDataFrame([("text %d" % i,) for i in range(400)], "text STRING") \
        .repartition(1)
    first = scoring.classify_sentiment(df, CountingModel, batch_rows=10).toPandas()
    # one task over many Arrow batches: every row saw the first build
    assert first.positive.nunique() == 1
