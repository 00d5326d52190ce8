"""Threshold and band predicates used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def above(col: str, threshold: float) -> Column:
    """Strictly above ``threshold``; NULL is never above."""
    return F.coalesce(F.col(col) > threshold, F.lit(False))


def at_least(col: str, threshold: float) -> Column:
    return F.coalesce(F.col(col) >= threshold, F.lit(False))


def in_band(col: str, low: float, high: float) -> Column:
    """Inside the closed range [low, high]; NULL lies outside every band."""
    return F.coalesce(F.col(col).between(low, high), F.lit(False))
