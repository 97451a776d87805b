"""Loading jobs: validate raw logs, quarantine bad rows, write typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.jobs.common import raw_test, raw_train, stored_log, table_path, test_events, train_events
from sessionlens.operators.dedup import dedup_repeated_events as dedup
from sessionlens.operators.profile import distinct_counts as distinct
from sessionlens.operators.profile import profile_columns as profile
from sessionlens.sources.events import quarantine_events, read_events_csv
from sessionlens.storage import artefact_dir, publish


def load_train_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labelled log; rows with a missing or malformed time are quarantined."""
    return train_events(spark, data_dir, again=True)


def load_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log to score; rows with a missing or malformed time are quarantined."""
    return test_events(spark, data_dir, again=True)


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows of both logs, written to their own table."""
    rows = quarantine_events(raw_train(spark, data_dir), "train").unionByName(
        quarantine_events(raw_test(spark, data_dir), "test")
    )
    path = artefact_dir(spark, "quarantine", table_path(data_dir, "train_events"),
                        table_path(data_dir, "test_events"))
    return publish(rows, path)


def load_csv_logs(spark: SparkSession, train_csv: str, test_csv: str) -> DataFrame:
    """Both click logs from headered CSV: typed rows of either ``source``, bad rows quarantined."""
    logs = [stored_log(read_events_csv(spark, path, source == "train"), source, path, again=True).withColumn("source", F.lit(source))
            for source, path in (("train", train_csv), ("test", test_csv))]
    return logs[0].unionByName(logs[1], allowMissingColumns=True).select(
        "source", "event_seq", "event_time", "event_type", "product_id", "category_id", "user_id", "user_session", "session_value"
    )


def dedup_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup(raw_train(spark, data_dir))


def event_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_events(spark, data_dir).select(
        "event_seq", "event_time", "year", "month", "day", "hour", "weekday", "hour_sin", "hour_cos"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark.read.parquet(table_path(data_dir, "train_events")))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct(raw_train(spark, data_dir), train_events(spark, data_dir))


_TYPED_COLUMNS = (
    "event_seq, ts AS event_time, event_type, product_id, category_id, user_id, user_session"
)
_CALENDAR = "year, month, day, hour, weekday, hour_sin, hour_cos"

LOAD_TRAIN_EVENTS_SQL = f"""
SELECT {_TYPED_COLUMNS},
       CASE WHEN isnan(session_value) THEN NULL ELSE session_value END AS session_value, {_CALENDAR}
FROM ({sql.TRAIN})
"""

LOAD_TEST_EVENTS_SQL = f"""
SELECT {_TYPED_COLUMNS}, {_CALENDAR} FROM ({sql.TEST})
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT 'train' AS source, event_seq, event_time,
       CASE WHEN event_time IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM train_events WHERE ({sql.PARSED_TIME}) IS NULL
UNION ALL
SELECT 'test', event_seq, event_time,
       CASE WHEN event_time IS NULL THEN 'missing' ELSE 'malformed' END
FROM test_events WHERE ({sql.PARSED_TIME}) IS NULL
"""

EVENT_CALENDAR_COLUMNS_SQL = f"""
SELECT event_seq, ts AS event_time, {_CALENDAR} FROM ({sql.TRAIN})
"""
