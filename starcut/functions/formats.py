"""A catalogue of stock formats for member fields.

Each entry is a regular expression that must match the whole value, case
counting.  These are the formats the member feeds use.
"""

from __future__ import annotations

from pyspark.sql import Column

from starcut.functions.text import full_match

# Stock formats: number, name, date (no calendar check), gender words, five-digit ZIP,
# and ZIP / ZIP+4 / Canadian postcode.
NAMED_FORMATS: dict[str, str] = {
    "number": r"\d+",
    "name": r"[A-Za-z0-9_']+\s?",
    "date": r"\d{4}-(0?[1-9]|1[012])-(0?[1-9]|[12][0-9]|3[01])",
    "gender": r"m|M|male|Male|f|F|female|Female",
    "zip5": r"\d{5}",
    "postal": r"\d{5}|\d{5}-\d{4}|[A-Z]\d[A-Z] \d[A-Z]\d",
}


def matches_format(c: Column, name: str) -> Column:
    """Boolean column: does the whole value match the named stock format?"""
    try:
        pattern = NAMED_FORMATS[name]
    except KeyError:
        raise ValueError(f"unknown format {name!r}; known: {sorted(NAMED_FORMATS)}") from None
    return full_match(c, pattern)
