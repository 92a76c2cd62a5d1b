"""Statistics over runs: distributions, comparisons, memory sweeps, cost and
runtime models."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from runscope.functions.numeric import latency
from runscope.operators.firsts import join_null_safe
from runscope.operators.infrastructure import with_scalars
from runscope.operators.running import positions

# AWS Lambda's price per GB-second, with memory sizes divided by 1000.
PRICE_PER_GB_SECOND = 0.00001667


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Per group over non-null values: n, mean, sample stddev (null when n < 2),
    min, max and exact percentiles with linear interpolation between closest
    ranks (position p * (n - 1), 0-based). Groups with no value get n = 0.

    Values are ranked with the sliced running count, so a group holding a large
    share of the rows is never sorted in one task; only the ranks each
    percentile needs are kept for the final step."""
    by = list(by)
    vals = df.filter(F.col(value).isNotNull()).select(*by, value)
    # Over all rows, so a group whose values are all null still gets a row (n = 0).
    stats = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    ranked = positions(vals, by, [F.col(value)], "_rank")
    wanted = stats.filter(F.col("n") > 0).select(*by, "n")
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        wanted = wanted.withColumn(f"_k_{name}", F.floor(pos).cast("long") + 1).withColumn(
            f"_f_{name}", pos - F.floor(pos)
        )
    picked = join_null_safe(ranked, wanted, by, "inner")
    need = F.lit(False)
    for name in probs:
        k = F.col(f"_k_{name}")
        need = need | (F.col("_rank") == k) | (F.col("_rank") == k + 1)
    picked = picked.filter(need)
    aggs = []
    for name in probs:
        k = F.col(f"_k_{name}")
        aggs += [
            F.max(F.when(F.col("_rank") == k, F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(F.col("_rank") == k + 1, F.col(value))).alias(f"_hi_{name}"),
            F.first(f"_f_{name}").alias(f"_f_{name}"),
        ]
    points = picked.groupBy(*by).agg(*aggs)
    interp = points.select(
        *by,
        *[
            F.when(
                F.col(f"_hi_{n}").isNull() | (F.col(f"_f_{n}") == 0), F.col(f"_lo_{n}")
            ).otherwise(F.col(f"_lo_{n}") + F.col(f"_f_{n}") * (F.col(f"_hi_{n}") - F.col(f"_lo_{n}"))).alias(n)
            for n in probs
        ],
    )
    out = join_null_safe(stats, interp, by, "left")
    return out.select(
        *by,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        *list(probs),
        "max",
    )


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram over the observed range; the last bin is closed.
    A value v is in bin i when lo + (i-1) w <= v < lo + i w; when every value
    is the same, all are in bin 1."""
    vals = df.filter(F.col(value).isNotNull()).select(value)
    rng = vals.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    edges = [F.col("_lo") + F.lit(i) * width for i in range(1, bins)]
    bin_no = F.lit(1)
    for e in edges:
        bin_no = bin_no + F.when(F.col(value) >= e, 1).otherwise(0)
    bin_no = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(bin_no)
    counted = with_scalars(vals, rng).select(bin_no.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("runs"))
    grid = with_scalars(df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    grid = grid.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
    )
    out = grid.join(counted, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"))


def welch_t(df: DataFrame, by: str, sample_col: str, a: str, b: str, value: str) -> DataFrame:
    """Per group: Welch's t statistic and degrees of freedom between the
    values of sample `a` and sample `b` (at least 2 values in each)."""
    va = F.when(F.col(sample_col) == a, F.col(value))
    vb = F.when(F.col(sample_col) == b, F.col(value))
    g = df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(va).alias("n_a"),
        F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"),
        F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("var_a"),
        F.var_samp(vb).alias("var_b"),
    )
    g = g.filter((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    sa = F.col("var_a") / F.col("n_a")
    sb = F.col("var_b") / F.col("n_b")
    both_zero = (F.col("var_a") == 0) & (F.col("var_b") == 0)
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb)
    dof = F.pow(sa + sb, 2) / (F.pow(sa, 2) / (F.col("n_a") - 1) + F.pow(sb, 2) / (F.col("n_b") - 1))
    return g.select(
        by, "n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b",
        F.when(both_zero, F.lit(None)).otherwise(t).alias("t"),
        F.when(both_zero, F.lit(None)).otherwise(dof).alias("df"),
    )


def cost_per_call(avg_runtime: Column, memory: Column) -> Column:
    return avg_runtime / 1000 * F.lit(PRICE_PER_GB_SECOND) * memory / 1000


def mean_latency() -> Column:
    return F.sum(latency()).cast("double") / F.count(latency())


def speedups(profile: DataFrame, by: str, size: str, value: str = "avg_runtime") -> DataFrame:
    """value at the group's smallest size present, divided by this row's value."""
    base = (
        profile.filter(F.col(size).isNotNull())
        .groupBy(by)
        .agg(F.min(F.struct(F.col(size), F.col(value))).alias("_b"))
        .select(by, F.col(f"_b.{value}").alias("_base"))
    )
    out = join_null_safe(profile, base, [by], "left")
    return out.withColumn(
        "speedup",
        F.when((F.col(value).isNull()) | (F.col("_base").isNull()) | (F.col(value) == 0), F.lit(None)).otherwise(
            F.col("_base") / F.col(value)
        ),
    ).drop("_base")


def cheapest_memory(runs: DataFrame) -> DataFrame:
    """Per function: the memory size with the lowest mean cost per call (the
    smaller on ties), its mean runtime and cost, the fastest size, sizes seen."""
    prof = runs.groupBy("function_name", "function_memory").agg(F.avg("runtime").alias("avg_runtime"))
    prof = prof.withColumn("cost_per_call", cost_per_call(F.col("avg_runtime"), F.col("function_memory")))
    g = prof.groupBy("function_name").agg(
        F.min(F.struct("cost_per_call", "function_memory", "avg_runtime")).alias("_c"),
        F.min(F.struct("avg_runtime", "function_memory")).alias("_f"),
        F.count(F.lit(1)).alias("sizes"),
    )
    return g.select(
        "function_name",
        F.col("_c.function_memory").alias("best_memory"),
        F.col("_c.avg_runtime").alias("avg_runtime"),
        F.col("_c.cost_per_call").alias("cost_per_call"),
        F.col("_f.function_memory").alias("fastest_memory"),
        F.col("sizes").cast("long").alias("sizes"),
    )


def heterogeneity(runs: DataFrame) -> DataFrame:
    """Per (function, CPU type): runs, mean runtime, the function's overall mean
    and their ratio."""
    per = runs.groupBy("function_name", "cpu_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("runtime").alias("_s"),
    )
    overall = runs.groupBy("function_name").agg(F.avg("runtime").alias("function_avg_runtime"))
    out = per.join(overall, "function_name")
    out = out.withColumn("avg_runtime", F.col("_s") / F.col("runs"))
    return out.select(
        "function_name",
        "cpu_type",
        "runs",
        "avg_runtime",
        "function_avg_runtime",
        F.when(F.col("function_avg_runtime") == 0, F.lit(None))
        .otherwise(F.col("avg_runtime") / F.col("function_avg_runtime"))
        .alias("ratio"),
    )


# ---- linear runtime models ---------------------------------------------------

MODEL_FEATURES = ["cpu_user_ms", "cpu_kernel_ms", "cpu_idle_ms", "cpu_iowait_ms", "cpu_steal_ms"]

_MODEL_SCHEMA = StructType(
    [
        StructField("group_key", StringType()),
        StructField("intercept", DoubleType()),
        StructField("coefficients", ArrayType(DoubleType())),
    ]
)


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least squares from centred cross-products: the minimum-norm solution,
    whose fitted values are unique even for collinear features."""
    rows = []
    for _, r in pdf.iterrows():
        k = len(r["mean_x"])
        sxx = np.array(r["sxx"], dtype=float).reshape(k, k)
        sxy = np.array(r["sxy"], dtype=float)
        mx = np.array(r["mean_x"], dtype=float)
        scale = np.sqrt(np.clip(np.diag(sxx), 0, None))
        scale[scale == 0] = 1.0
        a = sxx / np.outer(scale, scale)
        beta = np.linalg.pinv(a, rcond=1e-10, hermitian=True) @ (sxy / scale)
        beta = beta / scale
        rows.append((r["group_key"], float(r["mean_y"] - mx @ beta), [float(b) for b in beta]))
    return pd.DataFrame(rows, columns=["group_key", "intercept", "coefficients"])


def fit_linear(train: DataFrame, group: str, target: str, features: Sequence[str]) -> DataFrame:
    """Per group, ordinary least squares of target on an intercept and features.

    Two distributed passes build the centred normal equations (means, then
    centred cross-products); only one small row per group reaches Python, where
    the k x k system is solved. Returns group, n, intercept, coefficients."""
    feats = list(features)
    k = len(feats)
    means = train.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(target).alias("mean_y"),
        *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(feats)],
    )
    c = join_null_safe(train.select(group, target, *feats), means, [group], "inner")
    dx = [F.col(f) - F.col(f"_m{i}") for i, f in enumerate(feats)]
    dy = F.col(target) - F.col("mean_y")
    sums = c.groupBy(group).agg(
        F.first("n").alias("n"),
        F.first("mean_y").alias("mean_y"),
        F.array(*[F.first(f"_m{i}") for i in range(k)]).alias("mean_x"),
        F.array(*[F.sum(dx[i] * dx[j]) for i in range(k) for j in range(k)]).alias("sxx"),
        F.array(*[F.sum(dx[i] * dy) for i in range(k)]).alias("sxy"),
    )
    keyed = sums.withColumn("group_key", F.col(group).cast("string"))
    solved = keyed.select("group_key", "mean_y", "mean_x", "sxx", "sxy").groupBy("group_key").applyInPandas(
        _solve, _MODEL_SCHEMA
    )
    return keyed.select(group, "group_key", "n").join(solved, "group_key").drop("group_key")


def predict(df: DataFrame, model: DataFrame, group: str, features: Sequence[str], out: str = "fitted") -> DataFrame:
    """Applies per-group coefficients to rows (the model has one row per group)."""
    joined = join_null_safe(df, model.select(group, "intercept", "coefficients"), [group], "inner")
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coefficients")[i] * F.col(f)
    return joined.withColumn(out, pred)


def model_quality(train: DataFrame, model: DataFrame, group: str, target: str, features: Sequence[str],
                  min_rows: int = 7) -> DataFrame:
    """Per group with at least `min_rows`: mean absolute percentage error and
    the actual and predicted cost of the runs."""
    fitted = predict(train, model.filter(F.col("n") >= min_rows), group, features)
    mem = F.coalesce(F.col("function_memory").cast("double"), F.lit(0.0))
    unit = F.lit(PRICE_PER_GB_SECOND) * mem / 1_000_000
    q = fitted.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(F.abs(F.col("fitted") - F.col(target)) / F.col(target)) * 100).alias("mape"),
        F.sum(F.col(target) * unit).alias("actual_cost"),
        F.sum(F.col("fitted") * unit).alias("predicted_cost"),
        F.first("intercept").alias("intercept"),
        F.first("coefficients").alias("coefficients"),
    )
    return q.select(
        group,
        F.col("n").cast(LongType()).alias("n"),
        "mape",
        "actual_cost",
        "predicted_cost",
        F.abs(F.col("predicted_cost") - F.col("actual_cost")).alias("cost_error"),
        "intercept",
        "coefficients",
    )


def finite_or_null(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(None)).otherwise(c)


_HELD_OUT_SCHEMA = StructType(
    [
        StructField("group_key", StringType()),
        StructField("config_key", StringType()),
        StructField("training_runs", LongType()),
        StructField("intercept", DoubleType()),
        StructField("coefficients", ArrayType(DoubleType())),
    ]
)


def _solve_held_out(pdf: pd.DataFrame) -> pd.DataFrame:
    """For one group: per configuration, least squares on the group's other
    configurations (group totals minus the configuration's own sums)."""
    k = len(pdf["sx"].iloc[0])
    n_all = pdf["n"].sum()
    sx_all = np.sum(np.stack(pdf["sx"].to_numpy()), axis=0)
    sy_all = pdf["sy"].sum()
    sxx_all = np.sum(np.stack(pdf["sxx"].to_numpy()), axis=0).reshape(k, k)
    sxy_all = np.sum(np.stack(pdf["sxy"].to_numpy()), axis=0)
    rows = []
    for _, r in pdf.iterrows():
        n = n_all - r["n"]
        if n < k + 1:
            rows.append((r["group_key"], r["config_key"], int(n), None, None))
            continue
        mx = (sx_all - np.asarray(r["sx"], dtype=float)) / n
        my = (sy_all - r["sy"]) / n
        cxx = sxx_all - np.asarray(r["sxx"], dtype=float).reshape(k, k) - n * np.outer(mx, mx)
        cxy = sxy_all - np.asarray(r["sxy"], dtype=float) - n * mx * my
        scale = np.sqrt(np.clip(np.diag(cxx), 0, None))
        scale[scale == 0] = 1.0
        beta = np.linalg.pinv(cxx / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (cxy / scale) / scale
        rows.append((r["group_key"], r["config_key"], int(n), float(my - mx @ beta), [float(b) for b in beta]))
    return pd.DataFrame(rows, columns=["group_key", "config_key", "training_runs", "intercept", "coefficients"])


def held_out_predictions(rows: DataFrame, group: str, config: Sequence[str], target: str,
                         features: Sequence[str]) -> DataFrame:
    """Per group and configuration: the runtime predicted for the
    configuration's runs by a linear model fitted on the group's runs in all
    other configurations, with the observed mean and the held-out error.

    Spark sums the normal equations per (group, configuration) in one pass;
    the k x k systems (one per configuration) are solved in one Arrow batch per
    group, and the models are applied to the held-out runs in Spark."""
    feats, config = list(features), list(config)
    keyed = rows.withColumn("group_key", F.col(group).cast("string")).withColumn(
        "config_key", F.to_json(F.struct(*[F.col(c) for c in config]))
    )
    sums = keyed.groupBy("group_key", "config_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col(f)) for f in feats]).alias("sx"),
        F.sum(target).alias("sy"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a in feats for b in feats]).alias("sxx"),
        F.array(*[F.sum(F.col(a) * F.col(target)) for a in feats]).alias("sxy"),
    )
    models = sums.groupBy("group_key").applyInPandas(_solve_held_out, _HELD_OUT_SCHEMA)
    scored = keyed.join(models, ["group_key", "config_key"])
    pred = F.col("intercept")
    for i, f in enumerate(feats):
        pred = pred + F.col("coefficients")[i] * F.col(f)
    scored = scored.withColumn("_fit", pred)
    return scored.groupBy(group, *config).agg(
        F.count(F.lit(1)).alias("runs"),
        F.first("training_runs").alias("training_runs"),
        F.avg(target).alias("observed_runtime"),
        F.avg("_fit").alias("predicted_runtime"),
        (F.avg(F.abs(F.col("_fit") - F.col(target)) / F.col(target)) * 100).alias("mape"),
    )


def variance_shares(runs: DataFrame, by: Sequence[str], value: str, factors: Sequence[str]) -> DataFrame:
    """How much of the variance of `value` each factor explains by itself, per
    group: `factor`, `runs`, `levels` (its distinct values, null being one) and
    `share`, the variance between levels over all variance.

    One aggregation takes count, mean and variance of every level of all factors;
    these combine exactly like the rows themselves, also for values far from
    zero. A share is null where all values are equal, and 0 with one level."""
    level = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors)))
    rows = runs.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_x"), level.alias("_f")).select(*by, "_x", "_f.*")
    x = F.col("_x")
    levels = rows.groupBy(*by, "factor", "level").agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var"), F.min(x).alias("low"), F.max(x).alias("high"))
    # One row for each level here, not for each run.
    whole = Window.partitionBy(*by, "factor")
    center = F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    parts = levels.withColumn("_between", F.col("n") * F.pow(F.col("mean") - center, 2))
    between, within = F.sum("_between"), F.sum(F.col("n") * F.col("var"))
    share = F.when(F.min("low") == F.max("high"), None).when(F.count("*") == 1, 0.0).otherwise(F.least(F.lit(1.0), between / (between + within)))
    return parts.groupBy(*by, "factor").agg(F.sum("n").alias("runs"), F.count("*").alias("levels"), share.alias("share"))
