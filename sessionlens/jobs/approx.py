"""Approximate profiling jobs over the labelled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.common import raw_train, train_events
from sessionlens.operators import approx


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(raw_train(spark, data_dir),
                                         ["user_id", "user_session", "product_id", "category_id"])


def approx_session_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(train_events(spark, data_dir), "session_value")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(train_events(spark, data_dir))
