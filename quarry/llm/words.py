"""Word expressions shared by the text operators; built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII but lower-case letters and digits parts words; all other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only (``lower`` also maps accented letters; on pure ASCII text it does the same, faster)."""
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mapped)


def split_words(lowered: Column) -> Column:
    """Words of a text that is lower-cased already; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")
