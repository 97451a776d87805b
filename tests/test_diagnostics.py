"""OLS, correlation and VIF against worked examples and NumPy."""

import math

import numpy as np
import pytest

from sessionlens.plans import diagnostics as d

ROWS = [(1, 2, 3), (2, 1, 4), (3, 4, 8), (4, 3, 8), (5, 7, 13), (6, 5, 12), (7, 8, 17), (8, 6, 15)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(f"s{i}", float(a), float(b), float(c)) for i, (a, b, c) in enumerate(ROWS)],
                                 "user_session string, x1 double, x2 double, label double")


def test_coefficients_and_inference(small):
    got = {r["term"]: r for r in d.ols_coefficients(small, ["x1", "x2"], "label").collect()}
    assert got["const"]["coefficient"] == pytest.approx(0.298701, abs=1e-6)
    assert got["x1"]["coefficient"] == pytest.approx(1.077922, abs=1e-6)
    assert got["const"]["std_error"] == pytest.approx(0.372356, abs=1e-6)
    assert got["x2"]["std_error"] == pytest.approx(0.128827, abs=1e-6)
    assert got["x1"]["t"] == pytest.approx(8.367208, abs=1e-5)
    assert got["const"]["p_value"] == pytest.approx(0.458855, abs=1e-6)
    assert got["x1"]["p_value"] == pytest.approx(0.000399, abs=1e-6)


def test_rescaled_feature_halves_only_its_estimate(small):
    from pyspark.sql import functions as F
    doubled = small.withColumn("x2", F.col("x2") * 2)
    base = {r["term"]: r for r in d.ols_coefficients(small, ["x1", "x2"], "label").collect()}
    got = {r["term"]: r for r in d.ols_coefficients(doubled, ["x1", "x2"], "label").collect()}
    assert got["x2"]["coefficient"] == pytest.approx(base["x2"]["coefficient"] / 2)
    assert got["x2"]["std_error"] == pytest.approx(base["x2"]["std_error"] / 2)
    assert got["x1"]["coefficient"] == pytest.approx(base["x1"]["coefficient"])


def test_fit_summary(small):
    r = d.ols_fit_summary(small, ["x1", "x2"], "label").collect()[0]
    assert r["r_squared"] == pytest.approx(0.994084, abs=1e-6)
    assert r["adj_r_squared"] == pytest.approx(0.991717, abs=1e-6)
    assert (r["n"], r["df_model"], r["df_resid"]) == (8, 2, 5)
    x = np.column_stack([np.ones(8), np.array(ROWS)[:, :2]])
    y = np.array(ROWS)[:, 2].astype(float)
    e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert r["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e ** 2))
    m2 = np.mean((e - e.mean()) ** 2)
    assert r["skew"] == pytest.approx(np.mean((e - e.mean()) ** 3) / m2 ** 1.5, abs=1e-9)
    assert r["jb_pvalue"] == pytest.approx(math.exp(-r["jarque_bera"] / 2))


def test_vif_and_correlation(small):
    vif = {r["feature"]: (r["vif"], r["rank"]) for r in d.variance_inflation(small, ["x1", "x2"], "label").collect()}
    assert vif["const"][0] == pytest.approx(5.207792, abs=1e-6)
    assert vif["x1"][0] == pytest.approx(3.272727, abs=1e-6)
    assert [vif[k][1] for k in ("const", "x1", "x2")] == [1, 2, 3]
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in d.correlation_matrix(small, ["x1", "x2", "label"]).collect()}
    assert len(corr) == 9 and corr[("x1", "x1")] == 1.0
    assert corr[("x1", "x2")] == pytest.approx(0.833333, abs=1e-6)
    assert corr[("label", "x2")] == pytest.approx(0.954591, abs=1e-6)


def test_singular_design_is_minimum_norm_and_flagged(small):
    from pyspark.sql import functions as F
    df = small.withColumn("x3", F.col("x1") + F.col("x2")).withColumn("z", F.lit(0.0))
    coef = {r["term"]: r["coefficient"] for r in d.ols_coefficients(df, ["x1", "x2", "x3", "z"], "label").collect()}
    x = np.column_stack([np.ones(8), np.array(ROWS)[:, 0], np.array(ROWS)[:, 1],
                         np.array(ROWS)[:, 0] + np.array(ROWS)[:, 1], np.zeros(8)]).astype(float)
    expect = np.linalg.pinv(x) @ np.array(ROWS)[:, 2].astype(float)
    assert [coef[t] for t in ("const", "x1", "x2", "x3", "z")] == pytest.approx(list(expect), abs=1e-8)
    vif = {r["feature"]: r["vif"] for r in d.variance_inflation(df, ["x1", "x2", "x3", "z"], "label").collect()}
    assert math.isinf(vif["x3"]) and vif["z"] is None


def test_full_feature_fit_matches_numpy(spark, data_root):
    from sessionlens.jobs.diagnostics import FEATURES
    from sessionlens.jobs.features import training_table
    table = training_table(spark, f"{data_root}/sf0.01")
    pdf = table.select(*FEATURES, "session_value").dropna().toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy(float)])
    y = pdf["session_value"].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r["coefficient"] for r in d.ols_coefficients(table, FEATURES, "session_value").collect()]
    fitted_np, fitted = x @ beta, x @ np.array(got)
    assert np.max(np.abs(fitted_np - fitted)) < 1e-6
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in d.correlation_matrix(table, FEATURES[:4]).collect()}
    full = table.select(*FEATURES[:4]).toPandas()
    assert corr[(FEATURES[1], FEATURES[2])] == pytest.approx(full[FEATURES[1]].corr(full[FEATURES[2]]), abs=1e-9)
