"""Cheap approximate statistics for profiling at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald–Khanna sketch (``percentile_approx``), and heavy hitters
use Misra–Gries summaries built per partition and merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import sql

# Relative standard deviation of the distinct-count sketch: a 5% bound is
# five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Counters per Misra–Gries summary: undercount at most n / (k + 1).
HEAVY_HITTER_COUNTERS = 2000


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values per column (long form)."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_estimate"))
        for c in cols
    ])))


def approx_quartiles(df: DataFrame, col: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """q1, median and q3 from one quantile sketch; each is a value of the data."""
    q = df.filter(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"key": summary.index.astype(str), "count": summary.values.astype("int64")})

    return summarise


def approx_top_products(ev: DataFrame, k: int = 20, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The ``k`` most frequent products with undercounts of at most n / (counters + 1).

    Each partition keeps a Misra–Gries summary of ``counters`` keys; the sum
    of the partition summaries is a summary of the whole log with the same
    relative bound, so only a few thousand rows per partition are shuffled.
    ``k`` is the size of the report, not a cap on the data read.
    """
    keys = ev.filter(F.col("product_id").isNotNull()).select(F.col("product_id").alias("key"))
    summaries = keys.mapInPandas(_misra_gries(counters), "key string, count long")
    merged = summaries.groupBy("key").agg(F.sum("count").alias("events_estimate"))
    ranked = merged.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("events_estimate"), F.asc("key"))).cast("int")
    )
    return ranked.filter(F.col("rank") <= k).select(
        F.col("key").alias("product_id"), "events_estimate", "rank"
    )


APPROX_DISTINCT_COUNTS_SQL = """
SELECT 'user_id' AS column_name, CAST(count(DISTINCT user_id) AS DOUBLE) AS distinct_estimate FROM train_events
UNION ALL SELECT 'user_session', count(DISTINCT user_session) FROM train_events
UNION ALL SELECT 'product_id', count(DISTINCT product_id) FROM train_events
UNION ALL SELECT 'category_id', count(DISTINCT category_id) FROM train_events
"""

TOP_PRODUCTS_EXACT_SQL = f"""
SELECT product_id, count(*) AS events FROM ({sql.TRAIN}) WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY events DESC, product_id LIMIT 20
"""
