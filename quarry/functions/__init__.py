"""Column expressions built from Spark's own functions."""

from quarry.functions.common import as_col, typed_null
from quarry.functions.hashing import sha1_hex
from quarry.functions.nested import first_field_or_default, has_all, lead_name, parse_json, to_json_keep_nulls
from quarry.functions.parse import (english_date, iso_date, lenient_decimal, lenient_double, remove_chars,
                                    strict_number, whole_number)
from quarry.functions.text import has_any_word, match_text, space_tokens, strip_chars, whole_word_pattern

__all__ = [
    "as_col", "typed_null", "sha1_hex", "first_field_or_default", "has_all", "lead_name", "parse_json",
    "to_json_keep_nulls", "english_date", "iso_date", "lenient_decimal", "lenient_double", "remove_chars",
    "strict_number", "whole_number", "has_any_word", "match_text", "space_tokens", "strip_chars",
    "whole_word_pattern",
]
