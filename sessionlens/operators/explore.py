"""Exploration of the labelled log: calendar counts, label by segment, outliers.

Label statistics here are weighted by event row (a session's label counts
once per row), unlike the model's per-session label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.operators.stats import exact_quantiles
from sessionlens.schema import CALENDAR_PARTS, FEATURE_EVENT_TYPES

LABEL = "session_value"


def calendar_distribution(ev: DataFrame, parts: Sequence[str] = CALENDAR_PARTS) -> DataFrame:
    """Events per value of each calendar part (long form: part, value, events)."""
    long = ev.select(
        F.inline(F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).cast("int").alias("value"))
                           for p in parts]))
    )
    return long.filter(F.col("value").isNotNull()).groupBy("part", "value").agg(
        F.count(F.lit(1)).alias("events")
    )


def _fences(ev: DataFrame, col: str) -> dict:
    """Quartiles, IQR and the 1.5·IQR fences of ``col``, as one collected row."""
    q = exact_quantiles(ev, col, [0.25, 0.5, 0.75], ["q1", "median", "q3"]).collect()[0].asDict()
    iqr = None if q["q1"] is None else q["q3"] - q["q1"]
    return {**q, "iqr": iqr,
            "lower_fence": None if iqr is None else q["q1"] - 1.5 * iqr,
            "upper_fence": None if iqr is None else q["q3"] + 1.5 * iqr}


def _double(value) -> Column:
    return F.lit(value).cast("double")


def box_summary(ev: DataFrame, col: str = LABEL) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count of ``col`` over rows.

    The quartiles are one row; they reach the tail pass as literals, so the
    whiskers and outliers take one more aggregation over the rows.
    """
    f = _fences(ev, col)
    v = F.col(col)
    inside = (v >= _double(f["lower_fence"])) & (v <= _double(f["upper_fence"]))
    return ev.filter(v.isNotNull()).agg(
        F.lit(f["n"]).cast("bigint").alias("n"),
        *[_double(f[k]).alias(k) for k in ("q1", "median", "q3", "iqr", "lower_fence", "upper_fence")],
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


def outlier_rows(ev: DataFrame, col: str = LABEL) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the box-plot fences."""
    f = _fences(ev, col)
    lo, hi = _double(f["lower_fence"]), _double(f["upper_fence"])
    v = F.col(col)
    return ev.filter(v.isNotNull() & ((v < lo) | (v > hi))).select(
        "event_seq", "user_session", col, lo.alias("lower_fence"), hi.alias("upper_fence"))


def target_mean_by(ev: DataFrame, keys: Sequence[str], col: str = LABEL) -> DataFrame:
    """Mean label per group of non-null ``keys``, weighted by row."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return ev.filter(cond).groupBy(*keys).agg(F.avg(col).alias(col))


def above_average_groups(ev: DataFrame, keys: Sequence[str], col: str = LABEL) -> DataFrame:
    """Groups whose mean label is strictly above the plain mean of group means.

    The threshold weighs each group once (not each row).  It is a single
    number, collected and applied as a literal.
    """
    means = target_mean_by(ev, keys, col).filter(F.col(col).isNotNull())
    threshold = _double(means.agg(F.avg(col)).collect()[0][0])
    return means.filter(F.col(col) > threshold).select(*keys, col, threshold.alias("threshold"))


def high_value_pivot(ev: DataFrame, col: str = LABEL) -> DataFrame:
    """Above-average (event type, category) pairs as event type × category.

    The pivot's column list is the categories of those pairs, collected
    first (bounded by the category count); absent cells stay null.
    """
    pairs = above_average_groups(ev, ["event_type", "category_id"], col)
    cats = sorted(r[0] for r in pairs.select("category_id").distinct().collect())
    return pairs.groupBy("event_type").pivot("category_id", cats).agg(F.first(col))


def target_pivot(ev: DataFrame, row: str, col_key: str, values: Sequence[str],
                 col: str = LABEL) -> DataFrame:
    """Mean label by ``row`` × ``col_key`` with a fixed column list.

    Only rows with a non-null ``col_key`` form groups; empty cells are null.
    """
    return (
        ev.filter(F.col(row).isNotNull() & F.col(col_key).isNotNull())
        .groupBy(row)
        .agg(*[F.avg(F.when(F.col(col_key) == F.lit(v), F.col(col))).alias(v) for v in values])
    )


def weekday_type_pivot(ev: DataFrame, types: Sequence[str] = FEATURE_EVENT_TYPES) -> DataFrame:
    return target_pivot(ev, "weekday", "event_type", types)


CALENDAR_DISTRIBUTION_SQL = f"""
WITH v AS ({sql.TRAIN})
SELECT 'year' AS part, year AS value, count(*) AS events FROM v GROUP BY year
UNION ALL SELECT 'month', month, count(*) FROM v GROUP BY month
UNION ALL SELECT 'day', day, count(*) FROM v GROUP BY day
UNION ALL SELECT 'hour', hour, count(*) FROM v GROUP BY hour
UNION ALL SELECT 'weekday', weekday, count(*) FROM v GROUP BY weekday
"""

SESSION_VALUE_BOX_SUMMARY_SQL = f"""
WITH v AS (SELECT session_value AS x FROM ({sql.TRAIN}) WHERE session_value IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
             q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       (SELECT min(x) FROM v WHERE x BETWEEN f.lower_fence AND f.upper_fence) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x BETWEEN f.lower_fence AND f.upper_fence) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < f.lower_fence OR x > f.upper_fence) AS outliers
FROM f
"""

SESSION_VALUE_OUTLIERS_SQL = f"""
WITH ev AS ({sql.TRAIN}),
q AS (SELECT quantile_cont(session_value, 0.25) AS q1, quantile_cont(session_value, 0.75) AS q3
      FROM ev WHERE session_value IS NOT NULL),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT ev.event_seq, ev.user_session, ev.session_value, f.lower_fence, f.upper_fence
FROM ev, f
WHERE ev.session_value < f.lower_fence OR ev.session_value > f.upper_fence
"""


def _mean_by_sql(keys: str, notnull: str) -> str:
    return f"""
SELECT {keys}, avg(session_value) AS session_value
FROM ({sql.TRAIN}) WHERE {notnull} GROUP BY {keys}
"""


TARGET_MEAN_BY_WEEKDAY_SQL = _mean_by_sql("weekday", "weekday IS NOT NULL")
TARGET_MEAN_BY_HOUR_SQL = _mean_by_sql("hour", "hour IS NOT NULL")
TARGET_MEAN_BY_EVENT_TYPE_SQL = _mean_by_sql("event_type", "event_type IS NOT NULL")
TARGET_MEAN_BY_CATEGORY_SQL = _mean_by_sql("category_id", "category_id IS NOT NULL")
TARGET_MEAN_BY_TYPE_CATEGORY_SQL = _mean_by_sql(
    "event_type, category_id", "event_type IS NOT NULL AND category_id IS NOT NULL"
)


def _above_average_sql(keys: str, notnull: str) -> str:
    return f"""
WITH m AS (SELECT {keys}, avg(session_value) AS session_value
           FROM ({sql.TRAIN}) WHERE {notnull} GROUP BY {keys}
           HAVING avg(session_value) IS NOT NULL),
t AS (SELECT avg(session_value) AS threshold FROM m)
SELECT m.*, t.threshold FROM m, t WHERE m.session_value > t.threshold
"""


ABOVE_AVERAGE_CATEGORIES_SQL = _above_average_sql("category_id", "category_id IS NOT NULL")
ABOVE_AVERAGE_TYPE_CATEGORIES_SQL = _above_average_sql(
    "event_type, category_id", "event_type IS NOT NULL AND category_id IS NOT NULL"
)

WEEKDAY_EVENT_TYPE_TARGET_PIVOT_SQL = f"""
SELECT weekday,
       avg(session_value) FILTER (WHERE event_type = 'ADD_CART') AS ADD_CART,
       avg(session_value) FILTER (WHERE event_type = 'BUY') AS BUY,
       avg(session_value) FILTER (WHERE event_type = 'REMOVE_CART') AS REMOVE_CART,
       avg(session_value) FILTER (WHERE event_type = 'VIEW') AS VIEW
FROM ({sql.TRAIN}) WHERE event_type IS NOT NULL GROUP BY weekday
"""
