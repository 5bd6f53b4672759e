"""Text normalisation used to suggest the dimension key a misspelled value meant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width characters that are removed before comparing: zero-width space,
# zero-width non-joiner, zero-width joiner, word joiner and byte-order mark.
ZERO_WIDTH = r"[\u200B\u200C\u200D\u2060\uFEFF]"

# White space of any kind at either end.
OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Runs that collapse to one space: spaces, tabs and non-breaking spaces.
BLANK_RUN = r"[ \t\u00A0]+"


def normalised_key(col: str | Column) -> Column:
    """Trim outer white space, collapse inner blank runs, drop zero-width marks, lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    no_zw = F.regexp_replace(c, ZERO_WIDTH, "")
    trimmed = F.regexp_replace(no_zw, OUTER_SPACE, "")
    return F.lower(F.regexp_replace(trimmed, BLANK_RUN, " "))
