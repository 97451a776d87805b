"""Smoothed ratios and the log scale of the session label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.schema import EPS


def smoothed_ratio(num: Column, den: Column, eps: float = EPS) -> Column:
    """``num / (den + eps)`` in double precision.

    A zero denominator gives ``num / eps`` (one buy and no view is 1e6);
    the result is deliberately not clamped.
    """
    return num.cast("double") / (den.cast("double") + F.lit(eps))


def log_target(col: Column) -> Column:
    """``ln(1 + x)``; null for a null label or one at or below -1."""
    return F.when(col > -1.0, F.log1p(col))


def restore_target(col: Column) -> Column:
    """Inverse of :func:`log_target`: ``e^x - 1``."""
    return F.expm1(col)
