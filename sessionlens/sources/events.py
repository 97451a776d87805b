"""Click-log sources and sinks.

Logs are read with a declared schema (never inferred), from Parquet or from
headered CSV.  ``load_events`` splits a raw log into a typed table of valid
rows and a quarantine of rows whose event time is missing or malformed; the
two together hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.functions.time import calendar_parts, parse_event_time
from sessionlens.schema import TEST_EVENTS_SCHEMA, TRAIN_EVENTS_SCHEMA
from sessionlens.sources.csv_records import MISSING, read_csv

PREDICTION_SCHEMA = "user_session string, session_value double"

def _select_declared(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.dataType.typeName() == "double":
            # NaN is a missing value, never a number to average.
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_events(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read a Parquet click log by its declared schema; NaN labels become null."""
    schema = TRAIN_EVENTS_SCHEMA if labelled else TEST_EVENTS_SCHEMA
    return _select_declared(spark.read.schema(schema).parquet(path), schema)


def read_events_csv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read a headered CSV click log by its declared schema; columns are found by name.

    A log without ``event_seq`` gets each row's position in the file, from 0;
    files of a folder follow each other by name.  Fields may hold line breaks.
    Unquoted empty fields are missing values and quoted empty text stays empty
    text.  Rows that do not fit the schema fail the job instead of silently
    turning into nulls.
    """
    schema = TRAIN_EVENTS_SCHEMA if labelled else TEST_EVENTS_SCHEMA
    raw = read_csv(spark, path)
    if "event_seq" not in raw.columns:
        raw = raw.withColumnRenamed("position", "event_seq")
    return _select_declared(raw, schema)


def parsed_events(raw: DataFrame) -> DataFrame:
    """All rows with their parsed time and calendar columns, the time's text where it can't be read, and ``valid``."""
    time = parse_event_time(F.col("event_time"))
    parsed = raw.withColumns({
        "event_time": time, "time_text": F.when(time.isNull(), F.col("event_time")), "valid": time.isNotNull()
    })
    return calendar_parts(parsed)


def valid_events(parsed: DataFrame) -> DataFrame:
    """The typed event table, as :func:`load_events` returns it, from parsed rows."""
    return parsed.filter("valid").drop("valid", "time_text")


def quarantined_events(parsed: DataFrame, source: str) -> DataFrame:
    """Parsed rows whose event time is missing or malformed, with the reason."""
    return parsed.filter("not valid").select(
        F.lit(source).alias("source"),
        "event_seq",
        F.col("time_text").alias("event_time"),
        F.when(F.col("time_text").isNull(), "missing").otherwise("malformed").alias("reason"),
    )


def load_events(raw: DataFrame) -> DataFrame:
    """Typed event table: valid rows only, parsed time plus calendar columns.

    Text columns pass unchanged and repeated deliveries are kept.
    """
    return valid_events(parsed_events(raw))


def quarantine_events(raw: DataFrame, source: str) -> DataFrame:
    """Rows of a raw log whose event time is missing or malformed, with the reason."""
    return quarantined_events(parsed_events(raw), source)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing whatever an earlier run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_predictions_csv(pred: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``user_session,session_value`` as a headered CSV folder.

    The folder's earlier contents are replaced.  One part file per task by
    default; ``single_file`` funnels the rows through one task and is meant
    only for small submissions.
    """
    out = pred.select("user_session", F.col("session_value").cast("double"))
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction folder written by :func:`write_predictions_csv`."""
    return (
        spark.read.schema(PREDICTION_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("nullValue", MISSING)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
