"""Exact order statistics without funnelling values through one task.

Values are first reduced to (value, count) pairs, so a value held by a third
of all rows is one row.  An ordered scan in blocks then ranks the distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.ordered import BLOCK, in_blocks, with_earlier

def ranked_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values with their 0-based first and last rank.

    Returns ``value, c, lo_rank, hi_rank``: the value occupies ranks
    ``lo_rank .. hi_rank`` of the sorted multiset.  The counts are stored once.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("c")
    )
    blocked = with_earlier(in_blocks(counts, ["value"], "value-counts"), _before=(F.sum("c"), F.sum))
    inside = Window.partitionBy(BLOCK).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.withColumn("hi_rank", F.coalesce("_before", F.lit(0)) + F.sum("c").over(inside) - 1)
        .withColumn("lo_rank", F.col("hi_rank") - F.col("c") + 1)
        .select("value", "c", "lo_rank", "hi_rank")
    )


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row: ``n`` and each quantile by linear interpolation at ``p·(n−1)``.

    Only the total count reaches the driver; the target ranks follow from it,
    and one aggregation over the ranked values picks the values at those ranks.
    """
    ranked = ranked_values(df, col)
    n = int(ranked.agg(F.sum("c")).collect()[0][0] or 0)

    def at(k: int):
        hit = (F.col("lo_rank") <= F.lit(k)) & (F.col("hi_rank") >= F.lit(k))
        return F.max(F.when(hit, F.col("value")))

    picks = []
    for p, name in zip(probs, names):
        if n == 0:
            picks.append(F.lit(None).cast("double").alias(name))
            continue
        pos = float(p) * (n - 1)
        k0 = math.floor(pos)
        k1 = min(k0 + 1, n - 1)
        picks.append((at(k0) + F.lit(pos - k0) * (at(k1) - at(k0))).alias(name))
    # A global aggregate always yields one row: empty input gives n = 0 and null quantiles.
    return ranked.agg(F.lit(n).cast("bigint").alias("n"), *picks)
