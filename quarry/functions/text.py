"""Text predicates and transformations."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_col

# A word character is a letter, a digit or an underscore; anything else, or
# the ends of the text, bounds a word.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def whole_word_pattern(words: Iterable[str]) -> str:
    """Java regex matching any of ``words`` as a whole word, case-sensitive."""
    alternatives = "|".join(re.escape(w) for w in words)
    return rf"(?<!{_WORD_CHAR})(?:{alternatives})(?!{_WORD_CHAR})"


def has_any_word(col: Column | str, words: Iterable[str]) -> Column:
    """True when the text holds any listed whole word ('Comedy,Drama' holds 'Drama',
    'Melodrama' does not). NULL text gives NULL, which a filter drops."""
    return as_col(col).rlike(whole_word_pattern(words))


def strip_chars(col: Column | str, chars: str | None = None) -> Column:
    """Removes surrounding characters: white space by default, or the listed ones."""
    return F.btrim(as_col(col), F.lit(" \t\n\r\x0b\x0c" if chars is None else chars))


def match_text(col: Column | str) -> Column:
    """Loose comparison key: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(as_col(col), r"(?U)^\s+|\s+$", ""))


def space_tokens(col: Column | str) -> Column:
    """Array of tokens: the text split into lines, then each line at every single
    space. Empty tokens are kept, so two adjacent spaces yield an empty token."""
    lines = F.split(as_col(col), r"\r\n|\r|\n")
    return F.flatten(F.transform(lines, lambda line: F.split(line, " ")))
