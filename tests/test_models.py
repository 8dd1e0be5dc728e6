"""Model jobs against brute-force numpy and pandas versions on the same feature table."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oreglint.operators import models
from oreglint.plans import prices as price_jobs
from oreglint.session import materialize

TARGET = "forward_return_5d"


@pytest.fixture(scope="module")
def ft(spark, small_dir):
    return materialize(price_jobs.feature_table(spark, small_dir))


@pytest.fixture(scope="module")
def ft_pd(ft):
    return ft.toPandas().sort_values(["date", "ticker"]).reset_index(drop=True)


def _split_pd(ft_pd):
    lab = ft_pd[ft_pd[TARGET].notna()].sort_values(["date", "ticker"]).reset_index(drop=True)
    n_test = math.ceil(0.3 * len(lab))
    lab["split"] = np.where(np.arange(len(lab)) >= len(lab) - n_test, "test", "train")
    return lab


def test_ordered_split_matches_sorted_cut(ft, ft_pd):
    got = models.ordered_split(ft).toPandas()
    exp = _split_pd(ft_pd)[["ticker", "date", "split"]]
    m = exp.merge(got, on=["ticker", "date"], suffixes=("_e", "_g"))
    assert len(m) == len(exp) == len(got)
    assert (m.split_e == m.split_g).all()


def test_ordered_split_needs_twenty_rows(spark):
    # made-up rows for the test: five labelled days of one ticker
    rows = [("AAA", pd.Timestamp("2024-01-0%d" % d).date(), 0.1) for d in range(1, 6)]
    df = spark.createDataFrame(rows, "ticker STRING, date DATE, forward_return_5d DOUBLE")
    with pytest.raises(ValueError):
        models.ordered_split(df)


def test_tree_profile_has_fifty_columns(ft):
    names = models.feature_columns(ft, "tree")
    assert len(names) == 50
    assert "Volume" not in names and not any("forward" in n for n in names)
    assert names == sorted(names)


def _scaled(lab, names):
    train = lab[lab.split == "train"]
    x = train[names].astype(float).fillna(0.0).to_numpy()
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    scale = np.where(sd > 0, sd, 1.0)
    return mean, scale


def test_standardize_matches_numpy(ft, ft_pd):
    names = models.feature_columns(ft, "tree")
    lab = _split_pd(ft_pd)
    mean, scale = _scaled(lab, names)
    train = ft.join(models.ordered_split(ft).where("split = 'train'"), ["ticker", "date"])
    got = models.standardize(train.select(models.features_array(names).alias("features")),
                             names).toPandas().set_index("feature")
    for i, n in enumerate(names):
        assert got.loc[n, "mean"] == pytest.approx(mean[i], rel=1e-9, abs=1e-12)
        assert got.loc[n, "scale"] == pytest.approx(scale[i], rel=1e-6, abs=1e-12)


def test_linear_baseline_matches_lstsq(ft, ft_pd):
    names = models.feature_columns(ft, "linear")
    lab = _split_pd(ft_pd)
    mean, scale = _scaled(lab, names)
    xs = (lab[names].astype(float).fillna(0.0).to_numpy() - mean) / scale
    tr = (lab.split == "train").to_numpy()
    y = lab[TARGET].to_numpy()
    a = np.column_stack([np.ones(tr.sum()), xs[tr]])
    coef, *_ = np.linalg.lstsq(a, y[tr], rcond=None)
    exp = coef[0] + xs @ coef[1:]
    got, _ = models.linear_baseline(ft)
    g = got.toPandas().merge(lab[["ticker", "date"]].assign(exp=exp), on=["ticker", "date"])
    assert len(g) == len(lab)
    assert np.allclose(g.prediction, g.exp, rtol=1e-5, atol=1e-7)
    train_r2 = 1 - ((y[tr] - exp[tr]) ** 2).sum() / ((y[tr] - y[tr].mean()) ** 2).sum()
    assert g[g.split == "train"].r2.iloc[0] == pytest.approx(train_r2, rel=1e-6)


def test_walk_forward_folds_match_brute_force(ft, ft_pd):
    got = models.walk_forward_folds(ft, window_days=45).toPandas()
    dates = sorted(ft_pd.date.unique())
    lab = ft_pd[ft_pd[TARGET].notna()]
    exp = []
    for fd in dates[30:]:
        lo = fd - pd.Timedelta(days=45)
        rows = lab[(lab.date >= lo) & (lab.date < fd)]
        if len(rows) >= 30:
            exp.append(rows.assign(fold_date=fd)[["fold_date", "ticker", "date"]])
    exp = pd.concat(exp)
    assert len(got) == len(exp)
    key = ["fold_date", "ticker", "date"]
    m = got.merge(exp, on=key, how="outer", indicator=True)
    assert (m._merge == "both").all()


def test_walk_forward_predict_matches_per_fold_lstsq(ft, ft_pd):
    got = models.walk_forward_predict(ft, window_days=45).toPandas()
    names = models.candidate_columns(ft.columns, "linear")
    dates = sorted(ft_pd.date.unique())
    lab = ft_pd[ft_pd[TARGET].notna()]
    checked = 0
    for fd in dates[30::15]:
        rows = lab[(lab.date >= fd - pd.Timedelta(days=45)) & (lab.date < fd)]
        if len(rows) < 30:
            continue
        used = [n for n in names if rows[n].notna().any()]
        x = rows[used].astype(float).fillna(0.0).to_numpy()
        mean, sd = x.mean(axis=0), x.std(axis=0)
        scale = np.where(sd > 0, sd, 1.0)
        a = np.column_stack([np.ones(len(rows)), (x - mean) / scale])
        coef, *_ = np.linalg.lstsq(a, rows[TARGET].to_numpy(), rcond=None)
        test = ft_pd[ft_pd.date == fd]
        xt = (test[used].astype(float).fillna(0.0).to_numpy() - mean) / scale
        exp = pd.DataFrame({"ticker": test.ticker, "exp": coef[0] + xt @ coef[1:]})
        g = got[got.date == fd].merge(exp, on="ticker")
        assert len(g) == len(test)
        assert np.allclose(g.predicted_return, g.exp, rtol=1e-4, atol=1e-6)
        assert (g.train_samples == len(rows)).all()
        checked += 1
    assert checked > 0


def test_walk_forward_uses_no_later_rows(spark, ft):
    """Changing data dated on or after a fold date leaves that fold's training untouched."""
    preds = models.walk_forward_predict(ft, window_days=45)
    fold = preds.agg(F.min("date")).first()[0]
    later = ft.where(F.col("date") >= F.lit(fold))
    shifted = ft.where(F.col("date") < F.lit(fold)).unionByName(
        later.withColumn(TARGET, F.col(TARGET) * 3 + 1))
    a = preds.where(F.col("date") == F.lit(fold)).select("ticker", "predicted_return")
    b = models.walk_forward_predict(shifted, window_days=45) \
        .where(F.col("date") == F.lit(fold)).select("ticker", F.col("predicted_return").alias("q"))
    j = a.join(b, "ticker").toPandas()
    assert len(j) > 0 and np.allclose(j.predicted_return, j.q)


def _newton_logistic(x, y, iters=50):
    """Minimise 0.5 |w|^2 + sum of log-losses, intercept unpenalised, by Newton steps."""
    a = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(a.shape[1])
    pen = np.ones(a.shape[1])
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a @ w)))
        grad = a.T @ (p - y) + pen * w
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        w -= np.linalg.solve(hess + 1e-12 * np.eye(len(w)), grad)
    return w


def test_logistic_baseline_matches_newton(ft, ft_pd):
    names = models.feature_columns(ft, "linear")
    lab = _split_pd(ft_pd)
    mean, scale = _scaled(lab, names)
    xs = (lab[names].astype(float).fillna(0.0).to_numpy() - mean) / scale
    y = (lab[TARGET].to_numpy() > 0).astype(float)
    tr = (lab.split == "train").to_numpy()
    w = _newton_logistic(xs[tr], y[tr])
    exp = 1 / (1 + np.exp(-(w[0] + xs @ w[1:])))
    got = models.logistic_baseline(ft).toPandas().merge(
        lab[["ticker", "date"]].assign(exp=exp), on=["ticker", "date"])
    assert len(got) == len(lab)
    assert np.abs(got.probability - got.exp).max() < 1e-3
    acc = ((got.exp > 0.5).astype(int) == (got.merge(lab[["ticker", "date", TARGET]])[TARGET] > 0)
           .astype(int))
    assert got[got.split == "train"].accuracy.iloc[0] == pytest.approx(
        acc[got.split == "train"].mean(), abs=0.01)


def test_boosted_trees_recover_a_planted_signal(spark):
    # made-up panel for the test: the label is a step function of rsi plus noise
    rng = np.random.default_rng(7)
    rows = []
    for d in range(60):
        for t in range(20):
            rsi, sma = float(rng.uniform(0, 100)), float(rng.normal())
            y = (0.02 if rsi > 50 else -0.02) + float(rng.normal(0, 0.002))
            rows.append((f"T{t:02d}", dt_day(d), rsi, sma, y))
    df = spark.createDataFrame(rows, "ticker STRING, date DATE, rsi DOUBLE, sma_5 DOUBLE, "
                                     "forward_return_5d DOUBLE")
    out, model = models.boosted_ranker(df)
    test = out.where("split = 'test'").first()
    assert test.r2 > 0.8 and test.ic > 0.9
    imp = dict(models.tree_importance(model))
    assert imp["rsi"] > imp["sma_5"]


def dt_day(i):
    import datetime as dt
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_feature_matrix_matches_pandas(ft, ft_pd):
    names = models.feature_columns(ft, "tree")
    got = models.feature_matrix(ft, "tree").toPandas()
    assert all(list(n) == names for n in got.feature_names)
    merged = got.merge(ft_pd, on=["ticker", "date"])
    exp = merged[names].astype(float).fillna(0.0).to_numpy()
    assert np.allclose(np.stack(merged.features.to_numpy()), exp)


def test_feature_table_fills_features_but_not_labels(ft):
    from oreglint.operators.prices import LABELS, TECHNICAL_FEATURES
    nulls = ft.select(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c)
                        for c in TECHNICAL_FEATURES + LABELS]).first()
    assert all(nulls[c] == 0 for c in TECHNICAL_FEATURES)
    assert nulls["forward_return_21d"] > 0
