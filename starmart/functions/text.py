"""Text extraction for the fixed-width outcome feed.

Positions follow Spark's ``substring``: one-based and counted in Unicode characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_field(c: Column | str, sep: str, index: int) -> Column:
    """Element ``index`` (zero-based) of ``c`` split on the literal ``sep``; NULL when absent."""
    return F.get(F.split(_as_col(c), re.escape(sep)), index)


def fixed_width(c: Column | str, start: int, length: int) -> Column:
    """One-based fixed-width field; shorter or empty when the text ends early."""
    return _as_col(c).substr(start, length)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_as_col(c))


def head_before(c: Column | str, sep: str = ":") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_as_col(c), sep, 1)


def text_after_first(c: Column | str, sep: str = ":") -> Column:
    """Everything after the first ``sep`` (later separators included); NULL when absent."""
    s = _as_col(c)
    pos = F.instr(s, sep)
    return F.when(pos > 0, s.substr(pos + F.lit(len(sep)), F.length(s) + F.lit(1)))


def slice_string(c: Column | str, lo: int | Column, hi: int | Column) -> Column:
    """Zero-based, end-exclusive slice with bounds clamped, like a sequence slice.

    Characters from ``max(lo, 0)`` up to ``max(hi, max(lo, 0))``; empty when the text is
    shorter than the start.
    """
    s = _as_col(c)
    if isinstance(lo, int) and isinstance(hi, int):
        start = max(lo, 0)
        stop = max(hi, start)
        return s.substr(F.lit(start + 1), F.lit(stop - start))
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    start_c = F.greatest(lo_c, F.lit(0))
    stop_c = F.greatest(hi_c, start_c)
    return s.substr(start_c + F.lit(1), stop_c - start_c)
