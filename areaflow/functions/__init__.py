"""Column expressions shared by the jobs; all are native Spark expressions."""

from areaflow.functions.months import (
    month_sequence, month_windows, year_of_int_month, year_of_text_month,
    month_of_label,
)
from areaflow.functions.numbers import plain_int, plain_long, is_plain_integer
from areaflow.functions.text import clean_text, strip_text, UNICODE_WHITESPACE

__all__ = [
    "UNICODE_WHITESPACE", "clean_text", "strip_text", "plain_int", "plain_long",
    "is_plain_integer", "month_sequence", "month_windows", "year_of_int_month",
    "year_of_text_month", "month_of_label",
]
