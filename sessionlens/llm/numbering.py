"""Gapless numbers within groups of any size, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000


def numbered(df: DataFrame, within: list[str], order: list[str], name: str, rows: int) -> DataFrame:
    """Number the rows of each group from 0 in a new long column ``name``.

    ``df`` should be a stored table, as it is read twice; ``rows`` is its row
    count.  A group is dealt into hashed blocks of about ``BLOCK_ROWS`` rows.
    Rows are numbered within their block, after all rows of the blocks before.
    """
    blocks = 1 + rows // BLOCK_ROWS
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*within, "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select(*within, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    own = F.row_number().over(Window.partitionBy(*within, "_block").orderBy(*order))
    ranked = dealt.withColumn("_rank", own)
    return (
        ranked.join(offsets, [*within, "_block"])
        .withColumn(name, F.col("_rank") - 1 + F.col("_offset"))
        .select(*df.columns, name)
    )
