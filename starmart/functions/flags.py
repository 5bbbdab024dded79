"""Measurement flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_exceeds(value: Column | str, limit: Column | str) -> Column:
    """True only when ``value > limit``; equal values and missing values give false."""
    return F.coalesce(_as_col(value) > _as_col(limit), F.lit(False))


def nan_to_null(c: Column | str) -> Column:
    """Turn a NaN reading into a missing one (NaN compares greater than every number)."""
    s = _as_col(c)
    return F.when(~F.isnan(s), s)
