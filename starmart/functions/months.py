"""Month cleaning.

Raw feeds write a month as ``yyyy-MM`` but also as ``yyyy-M``, as a full ``yyyy-MM-dd`` date,
or as junk.  Every spelling of one calendar month must become the same ``(year, month)`` pair,
and anything that is not a real date becomes ``(NULL, NULL)``.  Parsing is strict: the shape
is checked with a regular expression first, so ANSI mode never raises on junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted month spellings: yyyy-M or yyyy-MM, and yyyy-MM-dd.
YEAR_MONTH_PATTERN = r"^[0-9]{4}-[0-9]{1,2}\z"
FULL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_parts(raw: Column | str) -> tuple[Column, Column]:
    """``(year, month)`` int columns for a month text, both NULL unless it is a real date.

    ``2015-3``, ``2015-03`` and ``2015-03-09`` all give ``(2015, 3)``; ``2015-13``,
    ``2015-02-30``, ``n/a``, empty and NULL give ``(NULL, NULL)``.
    """
    s = _as_col(raw)
    short = s.rlike(YEAR_MONTH_PATTERN)
    full = s.rlike(FULL_DATE_PATTERN)
    year = F.substring(s, 1, 4).try_cast("int")
    short_month = F.substring_index(s, "-", -1).try_cast("int")
    valid_short = short & short_month.between(1, 12)
    full_date = F.try_to_date(s, "yyyy-MM-dd")
    valid_full = full & full_date.isNotNull()
    out_year = F.when(valid_short, year).when(valid_full, F.year(full_date))
    out_month = F.when(valid_short, short_month).when(valid_full, F.month(full_date))
    return out_year.cast("int"), out_month.try_cast("int")


def outcome_month_parts(piece: Column | str) -> tuple[Column, Column]:
    """``(year, month)`` of a fixed-width outcome month field, valid only as yyyy-M or yyyy-MM."""
    s = _as_col(piece)
    shaped = s.rlike(YEAR_MONTH_PATTERN)
    year = F.substring(s, 1, 4).try_cast("int")
    month = F.substring_index(s, "-", -1).try_cast("int")
    ok = shaped & month.between(1, 12)
    return F.when(ok, year).cast("int"), F.when(ok, month).try_cast("int")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so differences count calendar months."""
    return _as_col(year) * F.lit(12) + _as_col(month)
