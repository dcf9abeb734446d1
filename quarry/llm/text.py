"""Text conventions that the operators share.

Texts reach Python as UTF-8 bytes: ``bytes.split`` without an argument splits
at exactly the space and the bytes 09 to 0D, and ``bytes.translate`` changes
case for A-Z alone, so neither depends on a locale or on Unicode tables.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def utf8(text: Column) -> Column:
    """The text's bytes; NULL counts as empty."""
    return F.coalesce(text.cast("binary"), F.lit(bytearray()))
