"""The time-based hold-out: cutoff rule on built rows, and the whole job on a small log."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sessionlens.jobs import features as fj
from sessionlens.jobs import models as mj
from sessionlens.jobs.common import train_events
from sessionlens.operators.funnel import session_starts


def _days(spark, counts):
    rows = [(dt.date(2025, 6, 1) + dt.timedelta(days=i), f"s{i}-{j}")
            for i, n in enumerate(counts) for j in range(n)]
    return spark.createDataFrame(rows + [(None, "undated")], "d date, user_session string")


def test_holdout_by_time_splits_every_labelled_session(spark, data_root):
    path = f"{data_root}/sf0.001"
    row = mj.holdout_by_time(spark, path).collect()[0]
    labelled = fj.stored_training_table(spark, path).filter(F.col("session_value").isNotNull())
    days = (labelled.join(session_starts(train_events(spark, path)), "user_session")
            .groupBy("session_date").count().toPandas().set_index("session_date")["count"].sort_index())
    total = int(days.sum())
    # Brute force: the earliest day (after the first) whose tail holds at most a fifth, else the last day.
    fits = [d for d in days.index[1:] if days[days.index >= d].sum() <= 0.2 * total]
    cutoff = fits[0] if fits else days.index[-1]
    assert row["cutoff_date"] == cutoff
    assert row["holdout_rows"] == int(days[days.index >= cutoff].sum())
    assert row["train_rows"] + row["holdout_rows"] == total == labelled.count()
    assert math.isfinite(row["model_mse"]) and math.isfinite(row["mean_mse"])
