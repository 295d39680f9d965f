"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from trendlens.functions.parse import (
    counter_text_is_valid,
    date_text_is_valid,
    parse_counter,
    parse_trending_date,
)
from trendlens.functions.text import (
    field,
    has_pipe,
    line_field,
    python_tuple_text,
    split_fields,
    strip_line,
    two_decimals,
)

__all__ = [
    "counter_text_is_valid",
    "date_text_is_valid",
    "field",
    "has_pipe",
    "line_field",
    "parse_counter",
    "parse_trending_date",
    "python_tuple_text",
    "split_fields",
    "strip_line",
    "two_decimals",
]
