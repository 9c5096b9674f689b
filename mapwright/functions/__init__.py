"""Column-level functions: ``Column -> Column`` building blocks.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation and never raise on malformed input under ANSI
mode: text that cannot be read gives NULL.
"""

from mapwright.functions.dates import (
    change_date_format, epoch_seconds, format_date, is_iso_date, lenient_date,
    load_timestamp, strict_timestamp_ntz, strict_timestamp_seconds, year_month,
)
from mapwright.functions.numbers import (
    cast_int, date_part_sum, parse_amount,
)
from mapwright.functions.text import (
    blank_non_date, code_numeric_part, concat_columns, flag_date_shape,
    flag_too_long, flag_unknown, keep_datetime_chars, keep_text_chars,
    null_non_date, regex_replace_by_column, split_item, squeeze_whitespace,
    typed_literal,
)

__all__ = [
    "blank_non_date", "cast_int", "change_date_format", "code_numeric_part",
    "concat_columns", "epoch_seconds", "flag_date_shape",
    "flag_too_long", "flag_unknown", "format_date", "is_iso_date",
    "keep_datetime_chars", "keep_text_chars", "lenient_date", "load_timestamp",
    "null_non_date", "parse_amount", "regex_replace_by_column", "split_item",
    "squeeze_whitespace", "strict_timestamp_ntz", "strict_timestamp_seconds",
    "typed_literal", "year_month",
]
