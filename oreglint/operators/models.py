"""Model inputs, splits and fits on the per-ticker-day feature table.

Linear least squares is solved as a tall-skinny QR: every date's rows are reduced
to the R factor of their design [1, x, y] (at most p + 2 rows), factors are stacked
and re-factored per hash bucket of dates, and only a few small factors reach the
driver, where a rank-revealing solve gives the minimum-norm solution.  Working on
R keeps the conditioning of the data (normal equations would square it), and
walk-forward folds reuse one factor per date, so overlapping windows cost a join
of their dates' factors instead of a re-scan of the rows.
Logistic and boosted models use MLlib estimators.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreglint.functions.stats import guarded_corr
from oreglint.operators import portfolio

TARGET = "forward_return_5d"
MIN_LABELLED = 20
TEST_SHARE = 0.3
TREES = 100

# Name fragments that make a column a model input, by profile.
TREE_FRAGMENTS = ["supply_risk", "demand", "cost_pressure", "regulatory", "production",
                  "historical_return", "volatility", "sma", "rsi", "volume", "num_texts",
                  "log_num"]
LINEAR_FRAGMENTS = ["supply_risk", "demand", "cost_pressure", "regulatory", "production",
                    "return", "volatility", "sma", "rsi", "volume"]

# Relative size below which an eigenvalue of the scaled Gram matrix counts as zero.
RCOND = 1e-10


def candidate_columns(columns: list[str], profile: str = "tree", target: str = TARGET) -> list[str]:
    """Input columns chosen by name: 'sentiment' in any case, or a listed fragment (case-sensitive)."""
    frags = TREE_FRAGMENTS if profile == "tree" else LINEAR_FRAGMENTS
    keep = [c for c in columns
            if ("sentiment" in c.lower() or any(f in c for f in frags))
            and c != target and "forward" not in c]
    return sorted(keep)


def non_null_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """The columns with at least one non-null value (one aggregate over the table)."""
    if not columns:
        return []
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    return [c for c in columns if counts[c] > 0]


def feature_columns(ft: DataFrame, profile: str = "tree", target: str = TARGET) -> list[str]:
    return non_null_columns(ft, candidate_columns(ft.columns, profile, target))


def features_array(names: list[str], fill: bool = True) -> Column:
    vals = [F.col(c).cast("double") for c in names]
    if fill:
        vals = [F.coalesce(v, F.lit(0.0)) for v in vals]
    return F.array(*vals) if vals else F.array().cast("array<double>")


def feature_matrix(ft: DataFrame, profile: str = "tree", target: str = TARGET) -> DataFrame:
    """Per row: the chosen feature names (sorted) and values, nulls as 0."""
    names = feature_columns(ft, profile, target)
    return ft.select("ticker", "date", F.lit(profile).alias("profile"),
                     F.array(*[F.lit(n) for n in names]).cast("array<string>")
                     .alias("feature_names"),
                     features_array(names).alias("features"))


def ordered_split(ft: DataFrame, target: str = TARGET, test_share: float = TEST_SHARE,
                  min_rows: int = MIN_LABELLED) -> DataFrame:
    """Labelled rows ordered by (date, ticker); the last ceil(share * n) are 'test'.

    A row's position is its date's offset (running count over a one-row-per-date
    table) plus its rank within the date, so no task orders the whole table.
    """
    lab = ft.where(F.col(target).isNotNull()).select("ticker", "date")
    per_date = lab.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    n = per_date.agg(F.sum("_n")).first()[0] or 0
    if n < min_rows:
        raise ValueError(f"need at least {min_rows} labelled rows, found {n}")
    n_test = math.ceil(test_share * n)
    offsets = per_date.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    pos = lab.join(offsets.select("date", "_offset"), "date").withColumn(
        "_pos", F.col("_offset") + F.row_number().over(
            Window.partitionBy("date").orderBy("ticker")))
    return pos.select("ticker", "date", F.when(F.col("_pos") > n - n_test, "test")
                      .otherwise("train").alias("split"))


def standardize(rows: DataFrame, names: list[str], features: str = "features") -> DataFrame:
    """Per feature: training mean and population standard deviation (1 when it is 0)."""
    each = [F.struct(F.lit(name).alias("feature"), F.avg(F.col(features)[i]).alias("mean"), F.stddev_pop(F.col(features)[i]).alias("_sd"))
            for i, name in enumerate(names)]
    if not each:
        return rows.sparkSession.createDataFrame([], "feature string, mean double, scale double")
    stats = rows.agg(F.array(*each).alias("_all")).select(F.inline("_all")).where(F.col("mean").isNotNull())
    return stats.select("feature", "mean", F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0)).alias("scale"))


# ---------------------------------------------------------------------------
# Least squares from stacked QR factors

def design(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """[1, x, y] with missing features as 0."""
    return np.column_stack([np.ones(len(y)), np.where(np.isnan(x), 0.0, x), y])


def r_factor(a: np.ndarray) -> np.ndarray:
    """The R of a QR factorisation: A'A == R'R with R at most as tall as A is wide."""
    return np.linalg.qr(a, mode="r")


# A column whose spread is a smaller share than this of its size counts as constant.
CONSTANT = 1e-11


def solve_r(r: np.ndarray, p: int, n_rows: int) -> dict:
    """Fit on the rows whose stacked design [1, x, y] has factor ``r``.

    Features are standardised with those rows' mean and population std (1 when 0);
    since the centring and scaling map is upper triangular, the scaled factor is
    R T.  The minimum-norm least-squares solution then uses the same rank cut-off
    as a direct solve on the full rows, and R^2 and the fit's Pearson IC follow.
    """
    ata = r.T @ r
    n = ata[0, 0]
    mean = ata[0, 1:p + 1] / n
    # Below its first row, R holds the columns less their means: no large numbers cancel.
    # What rounding leaves of a constant column there is tiny beside the column itself.
    sd = np.sqrt(np.sum(r[1:, 1:p + 1] ** 2, axis=0) / n)
    constant = sd <= CONSTANT * np.sqrt(np.diag(ata)[1:p + 1] / n)
    scale = np.where(constant, 1.0, sd)
    t = np.eye(p + 2)
    t[0, 1:p + 1] = -mean / scale
    t[1:p + 1, 1:p + 1] = np.diag(1.0 / scale)
    b = r @ t
    b[:, 1:p + 1][:, constant] = 0.0
    a, rhs = b[:, :p + 1], b[:, p + 1]
    sol, *_ = np.linalg.lstsq(a, rhs, rcond=np.finfo(float).eps * max(n_rows, p + 1))
    sse = float(np.sum((a @ sol - rhs) ** 2))
    ybar = ata[0, p + 1] / n
    sst = float(max(ata[p + 1, p + 1] - n * ybar * ybar, 0.0))
    r2 = 1 - sse / sst if sst > 0 else 0.0
    ic = math.sqrt(max(r2, 0.0)) if sst > 0 and n >= 2 else 0.0
    return {"mean": mean.tolist(), "scale": scale.tolist(), "coef": sol[1:].tolist(),
            "intercept": float(sol[0]), "n": int(round(n)), "r2": float(r2), "ic": float(ic)}


R_SCHEMA_FIELDS = [T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
                   T.StructField("r", T.ArrayType(T.DoubleType()))]


def r_rows(rows: DataFrame, names: list[str], target: str, keys: list[str]) -> DataFrame:
    """QR factors of the design [1, x, y]: one per ``keys`` group, or one per partition
    when ``keys`` is empty (no shuffle).

    Rows are hash-partitioned by the keys once; inside a partition the factors are
    accumulated batch by batch (R of [R_so_far; new rows]), so a task holds one
    (p + 2)-wide factor per key, never the key's rows.
    """
    p = len(names)
    schema = T.StructType([*[rows.schema[k] for k in keys], *R_SCHEMA_FIELDS])
    x_cols = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(names)]
    data = rows.select(*keys, F.col(target).cast("double").alias("_y"), *x_cols)
    if keys:
        data = data.repartition(*keys)
    xnames = [f"_x{i}" for i in range(p)]

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            groups = pdf.groupby(keys, sort=False) if keys else [((), pdf)]
            for key, g in groups:
                key = key if isinstance(key, tuple) else (key,)
                x = g[xnames].to_numpy(dtype=float, na_value=np.nan).reshape(len(g), p)
                a = design(x, g["_y"].to_numpy(dtype=float))
                if key in acc:
                    r_old, n_old = acc[key]
                    acc[key] = (r_factor(np.vstack([r_old, a])), n_old + len(g))
                else:
                    acc[key] = (r_factor(a), len(g))
        out = [{**dict(zip(keys, key)), "n": n, "k": r.shape[0], "r": r.ravel().tolist()}
               for key, (r, n) in acc.items()]
        yield pd.DataFrame(out, columns=[*keys, "n", "k", "r"])

    return data.mapInPandas(per_partition, schema)


def stack_r(factors: pd.DataFrame, width: int) -> tuple[np.ndarray, int]:
    """QR of the stacked factors of several row groups, and their total row count."""
    parts = [np.asarray(r, dtype=float).reshape(k, width)
             for r, k in zip(factors["r"], factors["k"])]
    return r_factor(np.vstack(parts)), int(factors["n"].sum())


def merge_factors(batches: Iterator[pd.DataFrame], keys: list[str], width: int) -> dict:
    """Per key, the QR of all its factors in ``batches``, kept to one factor per key."""
    acc: dict = {}
    for pdf in batches:
        if not len(pdf):
            continue
        for key, g in pdf.groupby(keys, sort=False):
            key = key if isinstance(key, tuple) else (key,)
            r, n = stack_r(g, width)
            if key in acc:
                r_old, n_old = acc[key]
                r, n = r_factor(np.vstack([r_old, r])), n_old + n
            acc[key] = (r, n)
    return acc


def combine_r(factors: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Merge the factors of each ``keys`` group into one factor (QR of their stack)."""
    schema = T.StructType([*[factors.schema[k] for k in keys], *R_SCHEMA_FIELDS])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = merge_factors(batches, keys, width)
        out = [{**dict(zip(keys, key)), "n": n, "k": r.shape[0], "r": r.ravel().tolist()}
               for key, (r, n) in acc.items()]
        yield pd.DataFrame(out, columns=[*keys, "n", "k", "r"])

    return factors.select(*keys, "n", "k", "r").repartition(*keys) \
        .mapInPandas(per_partition, schema)


def fit_linear(rows: DataFrame, names: list[str], target: str = TARGET,
               buckets: int = 64) -> dict:
    """Minimum-norm least squares of ``target`` on standardised ``names`` over ``rows``.

    Factors are built per partition (no shuffle), merged within ``buckets``
    buckets of partitions, and the at most ``buckets`` remaining factors are merged
    on the driver.
    """
    p = len(names)
    lab = rows.where(F.col(target).isNotNull())
    per_part = r_rows(lab, names, target, [])
    bucketed = per_part.withColumn("_b", F.pmod(F.spark_partition_id(), F.lit(buckets)))
    merged = combine_r(bucketed, ["_b"], p + 2).select("n", "k", "r").toPandas()
    r, n = stack_r(merged, p + 2)
    model = solve_r(r, p, n)
    model["features"] = list(names)
    return model


def linear_prediction(model: dict) -> Column:
    """intercept + sum of coef * (x - mean) / scale, nulls as 0, as one expression."""
    pred = F.lit(model["intercept"])
    for name, mean, scale, coef in zip(model["features"], model["mean"], model["scale"],
                                       model["coef"]):
        if coef != 0.0:
            x = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            pred = pred + F.lit(coef) * (x - F.lit(mean)) / F.lit(scale)
    return pred


def split_r2(scored: DataFrame, target: str = TARGET, pred: str = "prediction") -> DataFrame:
    """R^2 within each split, about that split's own mean."""
    err = F.col(target) - F.col(pred)
    s = scored.groupBy("split").agg(F.sum(err * err).alias("_sse"),
                                    F.var_pop(target).alias("_v"), F.count(F.lit(1)).alias("_n"))
    return s.select("split", F.when(F.col("_v") > 0, 1 - F.col("_sse") / (F.col("_v") * F.col("_n")))
                    .otherwise(F.lit(0.0)).alias("r2"))


def labelled_with_split(ft: DataFrame, target: str = TARGET) -> DataFrame:
    return ft.where(F.col(target).isNotNull()).join(ordered_split(ft, target), ["ticker", "date"])


def linear_baseline(ft: DataFrame, target: str = TARGET) -> tuple[DataFrame, dict]:
    """Fit on the train split; prediction and per-split R^2 for every labelled row."""
    names = feature_columns(ft, "linear", target)
    lab = labelled_with_split(ft, target)
    model = fit_linear(lab.where(F.col("split") == "train"), names, target)
    scored = lab.withColumn("prediction", linear_prediction(model))
    out = scored.join(F.broadcast(split_r2(scored, target)), "split")
    return out.select("ticker", "date", "split", "prediction", "r2"), model


def scaled_vector(names: list[str], model: dict) -> Column:
    vals = [(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)
            for c, m, s in zip(names, model["mean"], model["scale"])]
    return array_to_vector(F.array(*vals))


def logistic_baseline(ft: DataFrame, target: str = TARGET, label: Column | None = None,
                      max_iter: int = 1000) -> DataFrame:
    """L2 logistic regression (penalty 0.5|w|^2 on the summed log-loss) on scaled features."""
    names = feature_columns(ft, "linear", target)
    lab = labelled_with_split(ft, target).withColumn(
        "label", (label if label is not None else (F.col(target) > 0)).cast("double"))
    train = lab.where(F.col("split") == "train")
    scaler = fit_linear(train, names, target)
    data = lab.withColumn("features", scaled_vector(names, scaler))
    n_train = scaler["n"]
    lr = LogisticRegression(maxIter=max_iter, regParam=1.0 / n_train, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-10)
    fitted = lr.fit(data.where(F.col("split") == "train"))
    scored = fitted.transform(data).withColumn(
        "probability", vector_to_array("probability")[1])
    scored = scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    acc = scored.groupBy("split").agg(
        F.avg((F.col("predicted") == F.col("label").cast("int")).cast("double")).alias("accuracy"))
    return scored.join(F.broadcast(acc), "split").select(
        "ticker", "date", "split", "probability", "predicted", "accuracy")


def fit_boosted(rows: DataFrame, names: list[str], target: str = TARGET, seed: int = 42) -> PipelineModel:
    """Gradient-boosted trees: 100 trees of depth 5, step 0.05, 0.8 row and feature sampling.

    The pipeline holds its feature list: its first stage gathers those columns.
    """
    gather = VectorAssembler(inputCols=names, outputCol="features")
    gbt = GBTRegressor(labelCol=target, featuresCol="features", maxIter=TREES, maxDepth=5,
                       stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                       seed=seed)
    data = gather.transform(rows.select(F.col(target).cast("double").alias(target), *_filled(names)))
    return PipelineModel([gather, gbt.fit(data.select(target, "features"))])


def _filled(names: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]


def boosted_features(model: PipelineModel) -> list[str]:
    return model.stages[0].getInputCols()


def boosted_prediction(rows: DataFrame, model: PipelineModel, *keep: str) -> DataFrame:
    """The columns ``keep`` and the model's ``prediction`` for every row; missing features count as 0."""
    kept = [F.col(c).alias(f"_keep_{c}") for c in keep]
    scored = model.transform(rows.select(*kept, *_filled(boosted_features(model))))
    return scored.select(*(F.col(f"_keep_{c}").alias(c) for c in keep), "prediction")


def boosted_ranker(ft: DataFrame, target: str = TARGET, seed: int = 42) -> tuple[DataFrame, PipelineModel]:
    """Boosted trees fitted on the train split; prediction, R^2 and IC by split for every labelled row."""
    lab = labelled_with_split(ft, target)
    model = fit_boosted(lab.where(F.col("split") == "train"), feature_columns(ft, "tree", target), target, seed)
    scored = boosted_prediction(lab, model, "ticker", "date", "split", target)
    return (scored.join(F.broadcast(split_quality(scored, target)), "split")
            .select("ticker", "date", "split", "prediction", "r2", "ic"), model)


def split_quality(scored: DataFrame, target: str = TARGET) -> DataFrame:
    """R^2 and correlation with the outcome within each split of labelled, scored rows."""
    return split_r2(scored, target).join(scored.groupBy("split").agg(guarded_corr("prediction", target).alias("ic")), "split")


def rank_every_row(ft: DataFrame, linear: dict, boosted: PipelineModel, target: str = TARGET) -> DataFrame:
    """Both models' predictions for every feature row, ranked within each date, beside their holdout quality.

    ``split`` is null for rows without a label, such as the dates to trade next.
    """
    rows = ft.join(ordered_split(ft, target), ["ticker", "date"], "left")
    keep = ("ticker", "date", "split", target)
    scored = rows.select(*keep, linear_prediction(linear).alias("prediction")).withColumn("model", F.lit("linear")).unionByName(
        boosted_prediction(rows, boosted, *keep).withColumn("model", F.lit("boosted")))
    holdout = scored.where(F.col("split") == "test")
    quality = [split_quality(holdout.where(F.col("model") == m), target).select(
        F.lit(m).alias("model"), F.col("r2").alias("holdout_r2"), F.col("ic").alias("holdout_ic")) for m in ("linear", "boosted")]
    ranked = portfolio.cross_sectional_rank(scored.select("model", "date", "ticker", F.col("prediction").alias("predicted_return")))
    return (ranked.join(scored.select("model", "date", "ticker", "split"), ["model", "date", "ticker"])
            .join(F.broadcast(quality[0].unionByName(quality[1])), "model", "left"))


def linear_importance(model: dict) -> list[tuple[str, float]]:
    return [(f, abs(c)) for f, c in zip(model["features"], model["coef"])]


def tree_importance(model: PipelineModel) -> list[tuple[str, float]]:
    return [(f, float(v)) for f, v in zip(boosted_features(model), model.stages[1].featureImportances.toArray())]


# ---------------------------------------------------------------------------
# Walk-forward

def fold_calendar(ft: DataFrame, min_train_periods: int = 30, window_days: int | None = 180,
                  embargo: int = 0, min_dates: int = 35) -> DataFrame:
    """(fold_date, date) pairs: the training dates of each fold.

    Built from the distinct dates alone (a table the size of the calendar), so the
    range condition never meets the fact rows; they arrive later by an equi-join.
    """
    dates = ft.select("date").distinct()
    idx = dates.withColumn("_i", F.row_number().over(Window.orderBy("date")) - 1)
    n_dates = idx.count()
    if n_dates < min_dates:
        return idx.select(F.col("date").alias("fold_date"), "date").limit(0)
    folds = idx.where(F.col("_i") >= min_train_periods).select(
        F.col("date").alias("fold_date"), F.col("_i").alias("_fi"))
    train = idx.select("date", F.col("_i").alias("_ti"))
    last = F.col("_fi") - 1 - embargo
    if window_days is None:
        wanted = folds.where(last >= 0).select(
            "fold_date", "_fi", F.explode(F.sequence(F.lit(0), last)).alias("_ti"))
        pairs = wanted.join(train, "_ti")
    else:
        days = F.sequence(F.date_sub("fold_date", window_days), F.date_sub("fold_date", 1))
        wanted = folds.select("fold_date", "_fi", F.explode(days).alias("date"))
        pairs = wanted.join(train, "date").where(F.col("_ti") <= last)
    return pairs.select("fold_date", "date")


# Largest fold calendar (fold, training date) pairs shipped to every task.
BROADCAST_FOLD_PAIRS = 2_000_000


def calendar_side(cal: DataFrame) -> DataFrame:
    """The calendar broadcast when its size is within bounds, else left to a shuffle join.

    A trailing window keeps it at folds x window days; 'all of the past' grows with
    the square of the calendar, which is when the shuffle join takes over.
    """
    return F.broadcast(cal) if cal.count() <= BROADCAST_FOLD_PAIRS else cal


def walk_forward_folds(ft: DataFrame, target: str = TARGET, min_train_periods: int = 30,
                       window_days: int | None = 180, embargo: int = 0,
                       min_train_rows: int = 30) -> DataFrame:
    """One row per (fold, labelled training row); folds under ``min_train_rows`` dropped."""
    cal = fold_calendar(ft, min_train_periods, window_days, embargo)
    lab = ft.where(F.col(target).isNotNull()).select("ticker", "date")
    rows = lab.join(calendar_side(cal), "date")
    sizes = rows.groupBy("fold_date").agg(F.count(F.lit(1)).alias("_n"))
    keep = sizes.where(F.col("_n") >= min_train_rows).select("fold_date")
    return rows.join(F.broadcast(keep), "fold_date").select("fold_date", "ticker", "date")


def walk_forward_predict(ft: DataFrame, target: str = TARGET, min_train_periods: int = 30,
                         window_days: int | None = 180, embargo: int = 0,
                         min_train_rows: int = 30) -> DataFrame:
    """Per fold: refit the linear model on its window and score the rows dated fold_date.

    Each date's rows are reduced once to a QR factor; a fold stacks the factors of
    its training dates (at most one per calendar day of the window), so the cost of
    overlapping windows is paid on p x p factors, never on the rows again.
    """
    names = candidate_columns(ft.columns, "linear", target)
    p = len(names)
    cal = fold_calendar(ft, min_train_periods, window_days, embargo)
    lab = ft.where(F.col(target).isNotNull())
    per_date = r_rows(lab, names, target, ["date"])
    fold_r = per_date.join(calendar_side(cal), "date")
    model_schema = ("fold_date date, mean array<double>, scale array<double>, "
                    "coef array<double>, intercept double, n long, r2 double, ic double")
    cols = ["fold_date", "mean", "scale", "coef", "intercept", "n", "r2", "ic"]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for (fold_date,), (r, n) in merge_factors(batches, ["fold_date"], p + 2).items():
            if n < min_train_rows:
                continue
            m = solve_r(r, p, n)
            out.append({"fold_date": fold_date, **{c: m[c] for c in cols if c != "fold_date"}})
        yield pd.DataFrame(out, columns=cols)

    models = fold_r.select("fold_date", "n", "k", "r").repartition("fold_date") \
        .mapInPandas(fit, model_schema)
    x = features_array(names)
    scored = ft.select("ticker", F.col("date").alias("fold_date"), x.alias("_x")) \
        .join(models, "fold_date")
    terms = F.zip_with(
        F.zip_with("_x", "mean", lambda v, m: v - m),
        F.zip_with("scale", "coef", lambda s, c: c / s), lambda d, w: d * w)
    pred = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return scored.select(F.col("fold_date").alias("date"), "ticker",
                         pred.alias("predicted_return"), F.col("n").alias("train_samples"),
                         F.col("r2").alias("train_r2"), F.col("ic").alias("train_ic"))
