"""Session timing jobs: gaps, durations, timing features and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.common import test_events, train_events
from sessionlens.operators import journeys, timing
from sessionlens.plans import features


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.event_gaps(train_events(spark, data_dir))


def session_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.session_gap_stats(train_events(spark, data_dir))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.session_duration(train_events(spark, data_dir))


def session_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session feature matrix extended with the opt-in timing columns."""
    ev = train_events(spark, data_dir)
    return features.session_features(ev).join(timing.session_timing(ev), "user_session", "left")


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.late_events(train_events(spark, data_dir))


def sessions_from_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled log with sessions cut anew at pauses, as for logs without session keys."""
    return journeys.sessions_from_inactivity(train_events(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how many visits purchases took, over both logs."""
    both = train_events(spark, data_dir).unionByName(test_events(spark, data_dir), allowMissingColumns=True)
    return journeys.purchase_journeys(both)


SESSION_TIMING_FEATURES_SQL = f"""
WITH f AS ({features.TRAIN_FEATURE_MATRIX_SQL}),
g AS (SELECT user_session, coalesce(avg(g), 0.0) AS gap_mean,
             coalesce(stddev_samp(g), 0.0) AS gap_std,
             (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
      FROM (SELECT user_session, ts,
                   (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_session
                                                          ORDER BY ts, event_seq))) / 1e6 AS g
            FROM ({timing.sql.TRAIN}) WHERE user_session IS NOT NULL)
      GROUP BY user_session)
SELECT f.*, g.gap_mean, g.gap_std, g.duration_seconds FROM f LEFT JOIN g USING (user_session)
"""
