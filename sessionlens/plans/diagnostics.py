"""Regression diagnostics of the session features: OLS, correlation, VIF.

All passes over rows run on Spark; only p × p moment matrices (p = number of
features) reach the driver, where NumPy solves the small systems.  Moments
are centred (a mean pass, then a pass of centred cross products) so that
features reaching 1e6 do not swamp the arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sessionlens.functions import distributions as dist
from sessionlens.operators.ordered import BLOCK, in_blocks, with_earlier

CONST = "const"
#: Groups in which the summaries of partitions are merged first.
MERGED_APART = 64


@dataclass
class Moments:
    n: int
    means: np.ndarray          # features then label
    centred: np.ndarray        # centred cross products, same order


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is present."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()


def _merge(a, b):
    """Chan's parallel update of (n, mean, centred cross products)."""
    na, ma, ca = a
    nb, mb, cb = b
    n = na + nb
    delta = mb - ma
    return n, ma + delta * (nb / n), ca + cb + np.outer(delta, delta) * (na * nb / n)


def _sketch(cols: Sequence[str]):
    p = len(cols)

    def summarise(batches):
        acc = {}
        for batch in batches:
            x = batch[list(cols)].to_numpy(dtype=float, na_value=np.nan)
            missing = np.isnan(x)
            masks = (missing * (1 << np.arange(p, dtype=np.int64))).sum(axis=1)
            for mask in np.unique(masks):
                sub = np.where(missing[masks == mask], 0.0, x[masks == mask])
                mean = sub.mean(axis=0)
                dev = sub - mean
                part = (len(sub), mean, dev.T @ dev)
                acc[int(mask)] = part if mask not in acc else _merge(acc[int(mask)], part)
        yield pd.DataFrame({
            "mask": list(acc),
            "n": [v[0] for v in acc.values()],
            "mean": [v[1].tolist() for v in acc.values()],
            "m2": [v[2].ravel().tolist() for v in acc.values()],
        })

    return summarise


def pattern_moments(df: DataFrame, cols: Sequence[str]) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, means and centred cross products of ``cols`` per null pattern.

    Each partition summarises its rows with NumPy (one pass, centred per
    batch) and emits one small row per null pattern.  Executors merge these in
    two steps, so that the driver gets one row of p² numbers per pattern.
    """
    p = len(cols)
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    schema = "mask long, part int, n long, mean array<double>, m2 array<double>"
    parts = x.mapInPandas(_sketch(cols), "mask long, n long, mean array<double>, m2 array<double>")
    some = parts.withColumn("part", F.spark_partition_id() % MERGED_APART).select("mask", "part", "n", "mean", "m2")
    merged = some.groupBy("mask", "part").applyInPandas(_merged, schema).groupBy("mask").applyInPandas(_merged, schema)
    return {r["mask"]: (int(r["n"]), np.array(r["mean"]), np.array(r["m2"]).reshape(p, p)) for r in merged.collect()}


def _merged(summaries: pd.DataFrame) -> pd.DataFrame:
    """One summary of all rows that the given ones stand for."""
    total = None
    for n, mean, m2 in zip(summaries["n"], summaries["mean"], summaries["m2"]):
        item = (n, np.asarray(mean), np.asarray(m2).reshape(len(mean), len(mean)))
        total = item if total is None else _merge(total, item)
    first = summaries.iloc[:1]
    return first.assign(n=[total[0]], mean=[total[1].tolist()], m2=[total[2].ravel().tolist()])


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, means and centred cross products of complete rows of ``cols``."""
    merged = None
    for item in pattern_moments(df.dropna(subset=list(cols)), cols).values():
        merged = item if merged is None else _merge(merged, item)
    if merged is None:
        return Moments(0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))))
    return Moments(int(merged[0]), merged[1], merged[2])


def _raw_gram(m: Moments, p: int) -> tuple[np.ndarray, np.ndarray, float]:
    """X'X, X'y and y'y of [1, x] from centred moments."""
    n, mx, my = m.n, m.means[:p], m.means[p]
    xtx = np.empty((p + 1, p + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * mx
    xtx[1:, 1:] = m.centred[:p, :p] + n * np.outer(mx, mx)
    xty = np.concatenate([[n * my], m.centred[:p, p] + n * mx * my])
    yty = m.centred[p, p] + n * my * my
    return xtx, xty, yty


def _pinv_sym(a: np.ndarray, rank: int) -> np.ndarray:
    w, v = np.linalg.eigh(a)
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    inv = np.zeros_like(w)
    inv[:rank] = 1.0 / w[:rank]
    return (v * inv) @ v.T


def _design_rank(m: Moments, p: int) -> int:
    """Rank of [1, x], judged on the scale-free correlation of the features."""
    var = np.diag(m.centred[:p, :p])
    # A feature is constant when its spread is negligible next to its own size.
    scale = var + m.n * m.means[:p] ** 2
    live = (var > 0) & (var > 1e-12 * scale)
    if not live.any():
        return 1
    s = np.sqrt(var[live])
    r = m.centred[:p, :p][np.ix_(live, live)] / np.outer(s, s)
    w = np.linalg.eigvalsh(r)
    return 1 + int(np.sum(w > 1e-10 * w.max()))


@dataclass
class OlsFit:
    terms: list[str]
    beta: np.ndarray
    cov_unscaled: np.ndarray   # (X'X)^+
    n: int
    rank: int
    xtx: np.ndarray


def ols_fit(m: Moments, features: Sequence[str]) -> OlsFit:
    """Least squares of the label on [const, features]; minimum-norm if singular."""
    p = len(features)
    xtx, xty, _ = _raw_gram(m, p)
    rank = _design_rank(m, p)
    if rank == p + 1:
        # Full rank: invert through the centred block form, scaled to unit diagonal.
        c = m.centred[:p, :p]
        s = np.sqrt(np.diag(c))
        cinv = np.linalg.inv(c / np.outer(s, s)) / np.outer(s, s)
        mx = m.means[:p]
        slopes = cinv @ m.centred[:p, p]
        beta = np.concatenate([[m.means[p] - mx @ slopes], slopes])
        cov = np.empty((p + 1, p + 1))
        cov[0, 0] = 1.0 / m.n + mx @ cinv @ mx
        cov[0, 1:] = cov[1:, 0] = -(cinv @ mx)
        cov[1:, 1:] = cinv
    else:
        cov = _pinv_sym(xtx, rank)
        beta = cov @ xty
    return OlsFit([CONST] + list(features), beta, cov, m.n, rank, xtx)


def residual_column(fit: OlsFit, features: Sequence[str], label: str):
    pred = F.lit(float(fit.beta[0]))
    for name, b in zip(features, fit.beta[1:]):
        pred = pred + F.lit(float(b)) * F.col(name)
    return F.col(label) - pred


def residual_moments(df: DataFrame, fit: OlsFit, features: Sequence[str], label: str) -> dict:
    e = residual_column(fit, features, label)
    row = df.select(e.alias("e")).agg(
        F.sum("e").alias("s1"), F.sum(F.col("e") ** 2).alias("s2"),
        F.sum(F.col("e") ** 3).alias("s3"), F.sum(F.col("e") ** 4).alias("s4"),
    ).collect()[0]
    return {k: (row[k] or 0.0) for k in ("s1", "s2", "s3", "s4")}


def durbin_watson(df: DataFrame, fit: OlsFit, features: Sequence[str], label: str, key: str = "user_session") -> float:
    """Σ(eᵢ − eᵢ₋₁)² / Σeᵢ² with residuals in ``key`` order."""
    blocked = in_blocks(df.select(key, residual_column(fit, features, label).alias("e")), [key], "residuals", fit.n)
    blocked = with_earlier(blocked, _last=(F.max_by("e", key), F.last))
    before = F.coalesce(F.lag("e").over(Window.partitionBy(BLOCK).orderBy(key)), "_last")
    row = blocked.withColumn("d", F.col("e") - before).agg(F.sum(F.col("d") ** 2).alias("num"), F.sum(F.col("e") ** 2).alias("den")).first()
    return (row["num"] or 0.0) / row["den"] if row["den"] else float("nan")


COEFFICIENT_SCHEMA = StructType([
    StructField("term", StringType()), StructField("coefficient", DoubleType()),
    StructField("std_error", DoubleType()), StructField("t", DoubleType()),
    StructField("p_value", DoubleType()), StructField("ci_low", DoubleType()),
    StructField("ci_high", DoubleType()),
])


def _f(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


def ols_coefficients(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Estimate, standard error, t, two-sided p and 95% interval per term."""
    data = complete_rows(df, list(features) + [label])
    m = moments(data, list(features) + [label])
    fit = ols_fit(m, features)
    res = residual_moments(data, fit, features, label)
    df_resid = fit.n - fit.rank
    s2 = res["s2"] / df_resid if df_resid > 0 else float("nan")
    q = dist.t_quantile(0.975, df_resid) if df_resid > 0 else float("nan")
    rows = []
    for i, term in enumerate(fit.terms):
        var = s2 * fit.cov_unscaled[i, i]
        se = math.sqrt(var) if var >= 0 else float("nan")
        b = float(fit.beta[i])
        t = b / se if se > 0 else float("nan")
        p = dist.t_two_sided_p(t, df_resid) if not math.isnan(t) else float("nan")
        rows.append((term, _f(b), _f(se), _f(t), _f(p), _f(b - q * se), _f(b + q * se)))
    return df.sparkSession.createDataFrame(rows, COEFFICIENT_SCHEMA)


SUMMARY_FIELDS = [
    ("n", LongType()), ("df_model", LongType()), ("df_resid", LongType()),
    ("r_squared", DoubleType()), ("adj_r_squared", DoubleType()), ("f_statistic", DoubleType()),
    ("f_pvalue", DoubleType()), ("log_likelihood", DoubleType()), ("aic", DoubleType()),
    ("bic", DoubleType()), ("condition_number", DoubleType()), ("skew", DoubleType()),
    ("kurtosis", DoubleType()), ("omnibus", DoubleType()), ("omnibus_pvalue", DoubleType()),
    ("jarque_bera", DoubleType()), ("jb_pvalue", DoubleType()), ("durbin_watson", DoubleType()),
]


def ols_fit_summary(df: DataFrame, features: Sequence[str], label: str,
                    key: str = "user_session") -> DataFrame:
    """Overall fit, information criteria and residual diagnostics (one row)."""
    cols = list(features) + [label]
    data = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    m = moments(data, cols)
    p = len(features)
    fit = ols_fit(m, features)
    res = residual_moments(data, fit, features, label)
    n, r = fit.n, fit.rank
    rss, tss = res["s2"], m.centred[p, p]
    df_model, df_resid = r - 1, n - r
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    f_stat = ((tss - rss) / df_model) / (rss / df_resid) if df_model > 0 and df_resid > 0 and rss > 0 \
        else float("nan")
    f_p = dist.f_sf(f_stat, df_model, df_resid)
    ll = -n / 2.0 * (math.log(2 * math.pi * rss / n) + 1.0) if rss > 0 else float("inf")
    aic = -2 * ll + 2 * r
    bic = -2 * ll + r * math.log(n)
    eig = np.linalg.eigvalsh(fit.xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    mean_e = res["s1"] / n
    m2 = res["s2"] / n - mean_e ** 2
    m3 = res["s3"] / n - 3 * mean_e * res["s2"] / n + 2 * mean_e ** 3
    m4 = (res["s4"] / n - 4 * mean_e * res["s3"] / n + 6 * mean_e ** 2 * res["s2"] / n
          - 3 * mean_e ** 4)
    skew = m3 / m2 ** 1.5 if m2 > 0 else float("nan")
    kurt = m4 / m2 ** 2 if m2 > 0 else float("nan")
    try:
        omni, omni_p = dist.omnibus(skew, kurt, n)
    except (ValueError, ZeroDivisionError):
        omni, omni_p = float("nan"), float("nan")
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    dw = durbin_watson(data, fit, features, label, key)
    values = [n, df_model, df_resid, r2, adj, f_stat, f_p, ll, aic, bic, cond, skew, kurt,
              omni, omni_p, jb, dist.chi2_2_sf(jb), dw]
    row = tuple(int(v) if isinstance(t, LongType) else _f(v) for v, (_, t) in zip(values, SUMMARY_FIELDS))
    schema = StructType([StructField(k, t) for k, t in SUMMARY_FIELDS])
    return df.sparkSession.createDataFrame([row], schema)


def varies(squares: float, mean: float, n: float) -> bool:
    """Whether a centred sum of squares is more than the rounding error of a constant column."""
    return squares > n * (1e-11 * mean) ** 2


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise Pearson correlation, each pair over its own complete rows.

    Rows are summarised per null pattern (which columns are missing); the
    driver merges, for each pair, the patterns where both columns are present
    with the parallel-axis formula, which is exact.  A constant column or
    fewer than two rows gives null.  Output is long: col_a, col_b, corr.
    """
    spark = df.sparkSession
    p = len(cols)
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pats = pattern_moments(x, cols)

    def pair(i, j):
        merged = None
        for mask, (n, mean, c) in pats.items():
            if (mask >> i) & 1 or (mask >> j) & 1:
                continue
            item = (n, mean[[i, j]], c[np.ix_([i, j], [i, j])])
            merged = item if merged is None else _merge(merged, item)
        if merged is None or merged[0] < 2:
            return None
        c = merged[2]
        if not (varies(c[0, 0], merged[1][0], merged[0]) and varies(c[1, 1], merged[1][1], merged[0])):
            return None
        if i == j:
            return 1.0
        return float(max(-1.0, min(1.0, c[0, 1] / math.sqrt(c[0, 0] * c[1, 1]))))

    values = {}
    for i in range(p):
        for j in range(i, p):
            values[(i, j)] = values[(j, i)] = pair(i, j)
    rows = [(cols[i], cols[j], values[(i, j)]) for i in range(p) for j in range(p)]
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


VIF_SCHEMA = StructType([
    StructField("feature", StringType()), StructField("vif", DoubleType()),
    StructField("rank", IntegerType()),
])


def variance_inflation_values(m: Moments, features: Sequence[str]) -> dict[str, float | None]:
    """VIF of const and each feature from centred moments of the features."""
    p = len(features)
    c = m.centred[:p, :p]
    var = np.array([v if varies(v, mean, m.n) else 0.0 for v, mean in zip(np.diag(c), m.means[:p])])
    live = [k for k in range(p) if var[k] > 0]
    out: dict[str, float | None] = {}
    s = np.sqrt(var[live]) if live else np.array([])
    r = c[np.ix_(live, live)] / np.outer(s, s) if live else np.zeros((0, 0))
    for k in range(p):
        if var[k] <= 0:
            out[features[k]] = None
            continue
        pos = live.index(k)
        others = [q for q in range(len(live)) if q != pos]
        if not others:
            out[features[k]] = 1.0
            continue
        r_oo = r[np.ix_(others, others)]
        r_ko = r[pos, others]
        r2 = float(r_ko @ np.linalg.pinv(r_oo, rcond=1e-12, hermitian=True) @ r_ko)
        out[features[k]] = math.inf if 1.0 - r2 < 1e-10 else 1.0 / (1.0 - r2)
    # const regressed on the features (no intercept): VIF = 1 + z' R⁺ z with
    # z the means over population deviations; a non-zero constant feature is exact.
    mx = m.means[:p]
    if any(var[k] <= 0 and mx[k] != 0 for k in range(p)):
        out[CONST] = math.inf
    elif live:
        z = mx[live] / np.sqrt(var[live] / m.n)
        out[CONST] = float(1.0 + z @ np.linalg.pinv(r, rcond=1e-12, hermitian=True) @ z)
    else:
        out[CONST] = 1.0
    return out


def variance_inflation(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """VIF of the intercept and every feature, ranked from most collinear."""
    cols = list(features) + ([label] if label else [])
    data = complete_rows(df, cols)
    m = moments(data, list(features))
    values = variance_inflation_values(m, features)
    names = [CONST] + list(features)

    def order(name):
        v = values[name]
        if v is None:
            return (2, 0.0, name)
        if math.isinf(v):
            return (0, 0.0, name)
        return (1, -v, name)

    ranked = sorted(names, key=order)
    rows = [(name, values[name], i + 1) for i, name in enumerate(ranked)]
    return df.sparkSession.createDataFrame(rows, VIF_SCHEMA)


def diagnostics_report(spark: SparkSession, table: DataFrame, features: Sequence[str],
                       label: str) -> DataFrame:
    """OLS terms, fit summary, correlations and VIF as one long table."""
    coef = ols_coefficients(table, features, label)
    summary = ols_fit_summary(table, features, label)
    corr = correlation_matrix(table, list(features) + [label])
    vif = variance_inflation(table, features, label)

    def long(section, df, item, metrics):
        return df.select(
            F.lit(section).alias("section"), item.alias("item"),
            F.inline(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
                               for k in metrics])),
        )

    parts = [
        long("ols_coefficients", coef, F.col("term"),
             ["coefficient", "std_error", "t", "p_value", "ci_low", "ci_high"]),
        long("ols_fit_summary", summary, F.lit(""), [k for k, _ in SUMMARY_FIELDS]),
        long("correlation", corr, F.concat_ws("|", "col_a", "col_b"), ["corr"]),
        long("variance_inflation", vif, F.col("feature"), ["vif", "rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
