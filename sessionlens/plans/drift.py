"""How far the distributions of session features differ between two logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.ordered import running_totals
from sessionlens.plans.features import TEST_FEATURE_MATRIX_SQL, TRAIN_FEATURE_MATRIX_SQL
from sessionlens.schema import feature_columns

#: Values are compared after rounding to so many decimals, which hides computing noise.
DECIMALS = 6


def _long(df: DataFrame, features: Sequence[str], train: int) -> DataFrame:
    pairs = [F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias("value")) for f in features]
    return df.select(F.inline(F.array(*pairs))).withColumn("train", F.lit(train))


def feature_drift(train: DataFrame, test: DataFrame, features: Sequence[str]) -> DataFrame:
    """Nulls, means and the Kolmogorov-Smirnov distance of each feature in two tables.

    ``ks`` is the largest difference, over all numbers x, between the shares of
    values up to x on both sides: 0 for equal distributions, 1 for ranges that
    don't meet, null where a side has no values.  Equal values are first counted
    together, and all features' cumulative counts come from one ordered scan.
    """
    rows = _long(train, features, 1).unionByName(_long(test, features, 0))
    side = lambda t, v: F.when(F.col("train") == t, v)
    present = F.col("value").isNotNull()
    totals = rows.groupBy("feature").agg(
        F.count_if((F.col("train") == 1) & ~present).alias("train_nulls"), F.count_if((F.col("train") == 0) & ~present).alias("test_nulls"),
        F.avg(side(1, F.col("value"))).alias("train_mean"), F.avg(side(0, F.col("value"))).alias("test_mean"),
        F.count(side(1, F.col("value"))).alias("_train"), F.count(side(0, F.col("value"))).alias("_test"),
    )
    counts = rows.filter(present).groupBy("feature", F.round("value", DECIMALS).alias("value")).agg(
        F.count_if(F.col("train") == 1).alias("a"), F.count_if(F.col("train") == 0).alias("b")
    )
    shares = running_totals(counts, "feature", ["value"], ["a", "b"]).join(F.broadcast(totals.select("feature", "_train", "_test")), "feature")
    distance = F.abs(F.try_divide("a", "_train") - F.try_divide("b", "_test"))
    found = shares.groupBy("feature").agg(F.max(distance).alias("ks"))
    return totals.join(found, "feature", "left").select("feature", "train_nulls", "test_nulls", "train_mean", "test_mean", "ks")


def _drift_sql() -> str:
    cast = ", ".join(f'CAST("{f}" AS DOUBLE) AS "{f}"' for f in feature_columns())
    side = lambda matrix: f"(SELECT feature, value FROM (SELECT {cast} FROM ({matrix})) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*))))"
    return f"""
WITH r AS (SELECT *, 1 AS a, 0 AS b FROM {side(TRAIN_FEATURE_MATRIX_SQL)}
           UNION ALL SELECT *, 0, 1 FROM {side(TEST_FEATURE_MATRIX_SQL)}),
t AS (SELECT feature, count(*) FILTER (WHERE a = 1 AND value IS NULL) AS train_nulls,
             count(*) FILTER (WHERE b = 1 AND value IS NULL) AS test_nulls,
             avg(value) FILTER (WHERE a = 1) AS train_mean, avg(value) FILTER (WHERE b = 1) AS test_mean,
             count(value) FILTER (WHERE a = 1) AS na, count(value) FILTER (WHERE b = 1) AS nb
      FROM r GROUP BY feature),
v AS (SELECT feature, round(value, 6) AS x, sum(a) AS a, sum(b) AS b FROM r WHERE value IS NOT NULL GROUP BY ALL),
c AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b FROM v WINDOW w AS (PARTITION BY feature ORDER BY x))
SELECT feature, train_nulls, test_nulls, any_value(train_mean) AS train_mean, any_value(test_mean) AS test_mean,
       max(abs(a / na - b / nb)) AS ks
FROM t LEFT JOIN c USING (feature) GROUP BY feature, train_nulls, test_nulls
"""


TRAIN_TEST_FEATURE_DRIFT_SQL = _drift_sql()
