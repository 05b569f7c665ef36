"""Column expressions shared by the decoders and operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from moodring.functions.columns import (
    descending_key,
    epoch_millis_to_date,
    epoch_seconds_to_date,
    is_integer_text,
    is_number_text,
    let,
    millis_to_timestamp,
    nan_to_null,
    parse_slash_date,
)

__all__ = [
    "descending_key",
    "epoch_millis_to_date",
    "epoch_seconds_to_date",
    "is_integer_text",
    "is_number_text",
    "let",
    "millis_to_timestamp",
    "nan_to_null",
    "parse_slash_date",
]
