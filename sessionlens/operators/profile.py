"""Column profiles of a raw log: types, present values, exact cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.schema import CALENDAR_PARTS


def _present(df: DataFrame, name: str):
    col = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return F.count(F.when(~F.isnan(col), col))
    return F.count(col)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, row count, present values.

    One aggregation computes every count; the wide row is then unpivoted.
    """
    names = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[_present(df, n).alias(f"_nn_{i}") for i, n in enumerate(names)],
    )
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(t).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn_{i}").alias("non_null"),
        )
        for i, (n, t) in enumerate(df.dtypes)
    ]
    return stats.select(F.inline(F.array(*entries)))


def distinct_counts(raw: DataFrame, typed: DataFrame, parts=CALENDAR_PARTS) -> DataFrame:
    """Exact distinct non-null values of each raw column and calendar part.

    Raw columns use every row (event_time as text, NaN not a value); the
    calendar parts use the typed (valid-time) rows.
    """
    def _distinct(df: DataFrame, name: str):
        col = F.col(name)
        if dict(df.dtypes)[name] in ("double", "float"):
            col = F.when(~F.isnan(col), col)
        return F.count_distinct(col).alias(name)

    def _long(df: DataFrame, names) -> DataFrame:
        wide = df.agg(*[_distinct(df, n) for n in names])
        return wide.select(
            F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"),
                                        F.col(n).cast("bigint").alias("distinct_values"))
                               for n in names]))
        )

    return _long(raw, raw.columns).unionByName(_long(typed, list(parts)))


PROFILE_COLUMNS_SQL = """
WITH t AS (SELECT * FROM train_events)
SELECT 'event_seq' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS rows, count(event_seq) AS non_null FROM t
UNION ALL SELECT 'event_time', 2, 'string', count(*), count(event_time) FROM t
UNION ALL SELECT 'event_type', 3, 'string', count(*), count(event_type) FROM t
UNION ALL SELECT 'product_id', 4, 'string', count(*), count(product_id) FROM t
UNION ALL SELECT 'category_id', 5, 'string', count(*), count(category_id) FROM t
UNION ALL SELECT 'user_id', 6, 'string', count(*), count(user_id) FROM t
UNION ALL SELECT 'user_session', 7, 'string', count(*), count(user_session) FROM t
UNION ALL SELECT 'session_value', 8, 'double', count(*), count(session_value) FILTER (WHERE NOT isnan(session_value)) FROM t
"""

DISTINCT_COUNTS_SQL = f"""
WITH t AS (SELECT * FROM train_events), v AS ({sql.TRAIN})
SELECT 'event_seq' AS column_name, count(DISTINCT event_seq) AS distinct_values FROM t
UNION ALL SELECT 'event_time', count(DISTINCT event_time) FROM t
UNION ALL SELECT 'event_type', count(DISTINCT event_type) FROM t
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM t
UNION ALL SELECT 'category_id', count(DISTINCT category_id) FROM t
UNION ALL SELECT 'user_id', count(DISTINCT user_id) FROM t
UNION ALL SELECT 'user_session', count(DISTINCT user_session) FROM t
UNION ALL SELECT 'session_value', count(DISTINCT session_value) FILTER (WHERE NOT isnan(session_value)) FROM t
UNION ALL SELECT 'year', count(DISTINCT year) FROM v
UNION ALL SELECT 'month', count(DISTINCT month) FROM v
UNION ALL SELECT 'day', count(DISTINCT day) FROM v
UNION ALL SELECT 'hour', count(DISTINCT hour) FROM v
UNION ALL SELECT 'weekday', count(DISTINCT weekday) FROM v
"""
