"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.storage import discard, stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it is connected to.

    ``links`` has two long columns ``a`` and ``b``, in any order and repeated at
    will; links with a null or to itself join nothing.  Returns ``node`` and
    ``component`` for all linked nodes but the smallest of each component.

    Each pass hangs all neighbours of a node under the smallest of them, once for
    the larger and once for the smaller neighbours, until every component is a
    star.  Passes are stored tables, so lost executors cost one pass at most;
    only the last one stays.
    """
    stars = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "component-links",
    )
    before, now = None, _state(stars)
    while now != before:
        last, stars = stars, stored(_lower(_raise(stars)), "component-stars")
        discard(last)
        before, now = now, _state(stars)
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())


def _raise(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    sides = stars.unionAll(stars.select("component", "node")).toDF("node", "other")
    top = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    return sides.filter("other > node").join(top, "node").select(F.col("other").alias("node"), "component").distinct()


def _lower(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    top = stars.groupBy("node").agg(F.min("component").alias("top"))
    moved = stars.join(top, "node").filter("component <> top").select("component", "top")
    return moved.unionAll(top).toDF("node", "component").distinct()
