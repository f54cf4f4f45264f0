"""Column expressions shared by the jobs. All of them stay inside the JVM."""
from brightwell.functions.numbers import digits_to_long, int32_or_null, known_seconds, require_int32
from brightwell.functions.ranking import format_ranked_list
from brightwell.functions.text import (
    pair_text,
    split_fields,
    utf16_length,
    valid_utf8_text,
)

__all__ = [
    "digits_to_long",
    "format_ranked_list",
    "int32_or_null",
    "known_seconds",
    "pair_text",
    "require_int32",
    "split_fields",
    "utf16_length",
    "valid_utf8_text",
]
