"""Folding the free-text closing reasons that CRM managers type by hand.

The same reason arrives as 'Не дозвонились', '  Не дозвонились' or
'НЕ ДОЗВОНИЛИСЬ'. For grouping, runs of whitespace become one space, the
ends are trimmed and the text is lower-cased. Nothing else changes and the
whole text is kept: long call notes are never cut to a prefix, so two notes
that differ only at the end stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters folded into one space: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"


def normalised_reason(reason: str | Column = "closing_reason") -> Column:
    """The folded reason; NULL when the reason is NULL or only whitespace."""
    r = F.col(reason) if isinstance(reason, str) else reason
    folded = F.lower(F.trim(F.regexp_replace(r, WHITESPACE_RUN, " ")))
    return F.nullif(folded, F.lit(""))
