"""Diagnosis jobs on the training table: OLS, correlation and collinearity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.features import stored_training_table as training_table
from sessionlens.plans import diagnostics
from sessionlens.plans.features import LABEL, TRAINING_TABLE_SQL
from sessionlens.schema import feature_columns

FEATURES = feature_columns()


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.ols_coefficients(training_table(spark, data_dir), FEATURES, LABEL)


def ols_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.ols_fit_summary(training_table(spark, data_dir), FEATURES, LABEL)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.correlation_matrix(training_table(spark, data_dir), FEATURES + [LABEL])


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.variance_inflation(training_table(spark, data_dir), FEATURES, LABEL)


def feature_diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.diagnostics_report(spark, training_table(spark, data_dir), FEATURES, LABEL)


def _correlation_sql() -> str:
    cols = FEATURES + [LABEL]
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                expr = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
                        f"AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                        f"THEN corr({a}, {b}) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS corr FROM t")
    return f"WITH t AS ({TRAINING_TABLE_SQL})\n" + "\nUNION ALL ".join(parts)


FEATURE_CORRELATION_MATRIX_SQL = _correlation_sql()
