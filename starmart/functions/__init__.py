"""Column expressions used by the loads.  All are built-in Spark expressions (no Python UDFs),
so they run inside whole-stage code generation over entire columns."""

from starmart.functions.flags import flag_exceeds, nan_to_null
from starmart.functions.months import month_parts, outcome_month_parts, month_index
from starmart.functions.text import (
    fixed_width,
    head_before,
    slice_string,
    split_field,
    text_after_first,
    trim_spaces,
)

__all__ = [
    "flag_exceeds",
    "nan_to_null",
    "month_parts",
    "outcome_month_parts",
    "month_index",
    "fixed_width",
    "head_before",
    "slice_string",
    "split_field",
    "text_after_first",
    "trim_spaces",
]
