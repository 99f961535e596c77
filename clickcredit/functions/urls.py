"""Parameters of landing page URLs, and tidy UTM values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = "[89ABab][0-9A-Fa-f]"
# Escapes of one character each: valid UTF-8 of one to four bytes.
_ESCAPED = [
    "%([0-7][0-9A-Fa-f])",
    f"%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%({_BYTE})",
    f"(?!%[Ee]0%[89]|%[Ee][Dd]%[ABab])%([Ee][0-9A-Fa-f])%({_BYTE})%({_BYTE})",
    f"(?!%[Ff]0%8|%[Ff]4%[9ABab])%([Ff][0-4])%({_BYTE})%({_BYTE})%({_BYTE})",
]
# Stands for the % of a valid escape while the others are protected.
_MARK = "\x01"


def percent_decoded(value: Column) -> Column:
    """``value`` with + as a space and escapes decoded as UTF-8; malformed escapes stay as written."""
    marked = F.replace(value, F.lit(_MARK), F.lit("%01"))
    for groups, escape in enumerate(_ESCAPED, 1):
        marked = F.regexp_replace(marked, escape, "".join(f"{_MARK}${i}" for i in range(1, groups + 1)))
    protected = F.replace(F.replace(marked, F.lit("%"), F.lit("%25")), F.lit(_MARK), F.lit("%"))
    return F.url_decode(protected)


def query_parameter(url: Column, name: str) -> Column:
    """The first value of the parameter ``name``, decoded; NULL or empty if it is missing or empty.

    Parameters are name=value pairs joined by & after the first ?, up to any #.
    """
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    return percent_decoded(F.regexp_extract(query, f"(?:^|&){name}=([^&]*)", 1))


def tidy(value: Column) -> Column:
    """``value`` in lower case without white space of any kind at its ends; NULL if nothing is left."""
    space = r"\p{IsWhite_Space}+"
    return F.nullif(F.lower(F.regexp_replace(value, rf"\A{space}|{space}\z", "")), F.lit(""))
