"""Word tokens: lower-cased runs of two or more Unicode letters, digits or underscores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; \p{L} and \p{N} make letters and digits of every script count.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text) -> Column:
    """Array of word tokens of a text column; null text gives an empty array."""
    text_col = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.coalesce(text_col, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
