"""Computations that follow an order, over tables of any size.

Rows are dealt into blocks of consecutive rows and stored, so that the blocks
hold still.  A window works inside each block, and a table with one row per
block carries what the blocks before it contribute.  No task holds more than a
block, also where one key has most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.storage import stored

BLOCK = "_block"
#: Rows of a block, about, where their number is known.
BLOCK_ROWS = 200_000


def in_blocks(df: DataFrame, order: Sequence[str], kind: str = "ordered-rows", rows: int = 0) -> DataFrame:
    """Store ``df`` with a column ``_block`` that rises along ``order``; equal rows share a block.

    Given the number of ``rows`` (or more), larger tables get more blocks, not larger ones.
    """
    blocks = [max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // BLOCK_ROWS))] if rows > BLOCK_ROWS else []
    return stored(df.repartitionByRange(*blocks, *order).withColumn(BLOCK, F.spark_partition_id()), kind)


def with_earlier(blocked: DataFrame, **carried: tuple[Column, Callable[[Column], Column]]) -> DataFrame:
    """Add what all earlier blocks contribute, null in the first block.

    Each named column has an aggregate, computed per block, and the function that
    combines these aggregates over the earlier blocks.
    """
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    per_block = blocked.groupBy(BLOCK).agg(*[aggregate.alias(name) for name, (aggregate, _) in carried.items()])
    sums = per_block.select(BLOCK, *[combine(F.col(name)).over(earlier).alias(name) for name, (_, combine) in carried.items()])
    return blocked.join(F.broadcast(sums), BLOCK)


def apart(blocked: DataFrame) -> DataFrame:
    """Deal many blocks to as many tasks, so that a window over ``_block`` sorts few of them at a time."""
    blocks = len(blocked.inputFiles())
    return blocked.repartition(blocks, BLOCK) if blocks > blocked.sparkSession.sparkContext.defaultParallelism else blocked


def numbered(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number all rows from 0 along ``order``, which should name a unique row."""
    blocked = apart(with_earlier(in_blocks(df, order, rows=df.count()), _before=(F.count(F.lit(1)), F.sum)))
    inside = F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order))
    return blocked.withColumn(name, F.coalesce("_before", F.lit(0)) + inside - 1).drop(BLOCK, "_before")


def running_totals(df: DataFrame, key: str, order: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """Replace each column in ``totals`` by its sum over the key's rows so far, this one included.

    ``key`` must not be null.  Rows follow ``order`` within their key.
    """
    blocked = in_blocks(df, [key, *order])
    # Only the last key of a block can go on in the next one.
    last = blocked.groupBy(BLOCK).agg(F.max(key).alias(key))
    sums = blocked.join(F.broadcast(last), [BLOCK, key]).groupBy(BLOCK, key).agg(*[F.sum(c).alias(f"_{c}") for c in totals])
    so_far = Window.partitionBy(key).orderBy(BLOCK)
    carried = sums.select(
        F.lead(BLOCK).over(Window.orderBy(BLOCK)).alias(BLOCK), key, *[F.sum(f"_{c}").over(so_far).alias(f"_{c}") for c in totals]
    )
    inside = Window.partitionBy(BLOCK, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.join(F.broadcast(carried), [BLOCK, key], "left")
        .withColumns({c: F.coalesce(f"_{c}", F.lit(0)) + F.sum(c).over(inside) for c in totals})
        .select(*df.columns)
    )
