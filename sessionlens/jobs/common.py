"""Input locations and the typed logs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.sources.events import parsed_events, quarantined_events, read_events, valid_events
from sessionlens.storage import artefact_dir, current, publish


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "train_events"), labelled=True)


def raw_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "test_events"), labelled=False)


def stored_log(raw: DataFrame, source: str, *inputs: str, again: bool = False) -> DataFrame:
    """The typed log of ``source``, parsed once per set of input files.

    Good and bad rows are written together in one pass, told apart by a column, as
    tasks would have to sort their rows to write them apart.  Bad ones also get
    their own table with a reason.  ``again`` parses the log anew.
    """
    spark = raw.sparkSession
    folder = artefact_dir(spark, f"parsed_{source}", *inputs)
    version = None if again else current(spark, folder)
    if version is None:
        parsed = publish(parsed_events(raw), folder)
        publish(quarantined_events(parsed, source), artefact_dir(spark, f"quarantine_{source}", *inputs))
    else:
        parsed = spark.read.schema(parsed_events(raw).schema).parquet(version)
    return valid_events(parsed)


def train_events(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """Counted rows of the labelled log: valid time, parsed, with calendar columns."""
    return stored_log(raw_train(spark, data_dir), "train", table_path(data_dir, "train_events"), again=again)


def test_events(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """Counted rows of the log to score."""
    return stored_log(raw_test(spark, data_dir), "test", table_path(data_dir, "test_events"), again=again)
