"""Column expressions shared by the operators and reports."""

from quarry.functions.numbers import (
    integer_text,
    is_missing,
    nan_to_null,
    numeric_text,
    percent,
    truncate_to_int,
    whole_number,
)
from quarry.functions.text import (
    contains_ignoring_case,
    part_from_right,
    recode_yes_no,
    split_at_first_comma,
    to_day,
)

__all__ = [
    "contains_ignoring_case",
    "integer_text",
    "is_missing",
    "nan_to_null",
    "numeric_text",
    "part_from_right",
    "percent",
    "recode_yes_no",
    "split_at_first_comma",
    "to_day",
    "truncate_to_int",
    "whole_number",
]
