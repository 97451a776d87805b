"""Exploration jobs over the labelled log (and its overlap with the log to score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.time import parse_event_time
from sessionlens.jobs.common import raw_train, table_path, test_events, train_events
from sessionlens.operators import explore, funnel, overlap, users
from sessionlens.operators.profile import profile_columns
from sessionlens.sources.events import write_table
from sessionlens.storage import run_dir


def calendar_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.calendar_distribution(train_events(spark, data_dir))


def session_value_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.box_summary(train_events(spark, data_dir))


def session_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.outlier_rows(train_events(spark, data_dir))


def target_mean_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.target_mean_by(train_events(spark, data_dir), ["weekday"])


def target_mean_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.target_mean_by(train_events(spark, data_dir), ["hour"])


def target_mean_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.target_mean_by(train_events(spark, data_dir), ["event_type"])


def target_mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.target_mean_by(train_events(spark, data_dir), ["category_id"])


def target_mean_by_type_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.target_mean_by(train_events(spark, data_dir), ["event_type", "category_id"])


def above_average_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.above_average_groups(train_events(spark, data_dir), ["category_id"])


def above_average_type_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.above_average_groups(train_events(spark, data_dir), ["event_type", "category_id"])


def high_value_type_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.high_value_pivot(train_events(spark, data_dir))


def weekday_event_type_target_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.weekday_type_pivot(train_events(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.category_conversion(train_events(spark, data_dir))


def session_conversion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.session_conversion_by_day(train_events(spark, data_dir))


def shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.shared_keys(train_events(spark, data_dir), test_events(spark, data_dir), ["user_id"])


def train_rows_with_shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted labelled rows whose user also occurs in the scored log, time as raw text."""
    counted_raw = raw_train(spark, data_dir).filter(parse_event_time(F.col("event_time")).isNotNull())
    return overlap.rows_with_shared_keys(counted_raw, test_events(spark, data_dir), ["user_id"]).select(
        *counted_raw.columns)


def split_overlap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.split_overlap(train_events(spark, data_dir), test_events(spark, data_dir), ["user_id"])


def split_overlap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.split_overlap(train_events(spark, data_dir), test_events(spark, data_dir), ["product_id"])


def split_overlap_user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.split_overlap(train_events(spark, data_dir), test_events(spark, data_dir),
                                 ["user_id", "product_id"])


def _long(section: str, df: DataFrame, item_cols, metrics) -> DataFrame:
    item = F.concat_ws("|", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit("")
    return df.select(
        F.lit(section).alias("section"),
        item.alias("item"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in metrics])),
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration as one long table ``section, item, metric, value``.

    Sections: column profile, calendar counts, label means by segment,
    above-average groups, weekday × type means, box summary, repeat users and
    the overlap of the two logs.  The report is written to a run folder and
    read back, so every section is computed once.
    """
    raw = spark.read.parquet(table_path(data_dir, "train_events"))
    ev = train_events(spark, data_dir)
    te = test_events(spark, data_dir)
    parts = [
        _long("profile", profile_columns(raw), ["column_name", "data_type"], ["rows", "non_null"]),
        _long("calendar", explore.calendar_distribution(ev), ["part", "value"], ["events"]),
    ]
    for key in (["weekday"], ["hour"], ["event_type"], ["category_id"], ["event_type", "category_id"]):
        parts.append(_long("mean_by_" + "_".join(key), explore.target_mean_by(ev, key), key,
                           ["session_value"]))
    for key in (["category_id"], ["event_type", "category_id"]):
        parts.append(_long("above_average_" + "_".join(key), explore.above_average_groups(ev, key),
                           key, ["session_value", "threshold"]))
    pivot = explore.weekday_type_pivot(ev)
    parts.append(_long("weekday_by_type", pivot, ["weekday"], [c for c in pivot.columns if c != "weekday"]))
    parts.append(_long("box_summary", explore.box_summary(ev), [],
                       ["n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                        "lower_whisker", "upper_whisker", "outliers"]))
    parts.append(_long("repeat_users", users.repeat_users(ev).agg(F.count(F.lit(1)).alias("users")),
                       [], ["users"]))
    for key in (["user_id"], ["product_id"], ["user_id", "product_id"]):
        parts.append(_long("overlap_" + "_".join(key), overlap.split_overlap(ev, te, key), [],
                           ["shared_keys", "train_rows", "test_rows"]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = run_dir(spark, "exploration_report")
    write_table(report, path)
    return spark.read.parquet(path)
