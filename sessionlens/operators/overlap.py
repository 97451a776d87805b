"""Key overlap between two logs (users, products or user-product pairs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql


def _keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).dropna()


def shared_keys(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null keys present in both frames."""
    return _keys(a, cols).intersect(_keys(b, cols))


def rows_with_shared_keys(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key also occurs in ``other``; never multiplied."""
    return df.join(_keys(other, cols).distinct(), list(cols), "left_semi").select(*df.columns)


def split_overlap(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Shared distinct keys and the rows of each side that carry them.

    Each side is first reduced to one row per key with its row count (map-side
    combined, so a hot key costs nothing extra); one join of those per-key
    tables then yields all three numbers.
    """
    per_a = _keys(a, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    per_b = _keys(b, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
    return per_a.join(per_b, list(cols), "inner").agg(
        F.count(F.lit(1)).alias("shared_keys"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("test_rows"),
    )


SHARED_USERS_SQL = f"""
SELECT DISTINCT user_id FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL
INTERSECT
SELECT DISTINCT user_id FROM ({sql.TEST}) WHERE user_id IS NOT NULL
"""

TRAIN_ROWS_WITH_SHARED_USERS_SQL = f"""
SELECT event_seq, event_time, event_type, product_id, category_id, user_id, user_session,
       CASE WHEN isnan(session_value) THEN NULL ELSE session_value END AS session_value
FROM ({sql.TRAIN})
WHERE user_id IN (SELECT user_id FROM ({sql.TEST}) WHERE user_id IS NOT NULL)
"""


def _overlap_sql(cols: str, notnull: str) -> str:
    return f"""
WITH a AS (SELECT {cols}, count(*) AS n FROM ({sql.TRAIN}) WHERE {notnull} GROUP BY ALL),
b AS (SELECT {cols}, count(*) AS n FROM ({sql.TEST}) WHERE {notnull} GROUP BY ALL)
SELECT count(*) AS shared_keys, coalesce(sum(a.n), 0)::BIGINT AS train_rows,
       coalesce(sum(b.n), 0)::BIGINT AS test_rows
FROM a JOIN b USING ({cols})
"""


SPLIT_OVERLAP_USERS_SQL = _overlap_sql("user_id", "user_id IS NOT NULL")
SPLIT_OVERLAP_PRODUCTS_SQL = _overlap_sql("product_id", "product_id IS NOT NULL")
SPLIT_OVERLAP_USER_PRODUCTS_SQL = _overlap_sql(
    "user_id, product_id", "user_id IS NOT NULL AND product_id IS NOT NULL"
)
