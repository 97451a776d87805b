"""Bounded samples that depend on the rows alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sampled(wanted: int, total: int, *keys: str | Column) -> Column:
    """Whether a row is among about ``wanted`` of ``total``, by hash of its ``keys``; all are if there are no more."""
    if total <= wanted:
        return F.lit(True)
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) < int(wanted / total * (1 << 40))
