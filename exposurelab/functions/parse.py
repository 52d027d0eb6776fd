"""Parsing helpers for loosely typed text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as booleans after trimming and lower-casing; everything else is missing.
TRUE_SPELLINGS = ("true", "t")
FALSE_SPELLINGS = ("false", "f")
WHITE_SPACE = " \t\n\r\f\v"

# Levels of nested objects that are taken out when looking for the digits of a number.
_NESTED = 3
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "mode": "PERMISSIVE"}


def json_value(col, key: str = "value") -> Column:
    """Text of a top-level key of a JSON object, as written.

    JSON true gives 'true', a JSON string gives its exact text (white space kept), a number keeps
    its digits as written, nested values give their JSON text. A missing key, JSON null, NULL input
    or text that does not parse as a JSON object, with nothing after it, gives NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    value = F.from_json(col, "map<string,string>", _JSON_OPTIONS).getItem(key)
    # The parser rewrites numbers (1.00 as 1.0); their digits are looked up with nested objects taken out.
    flat = col
    for _ in range(_NESTED):
        flat = F.regexp_replace(flat, r"([:,\[]\s*)\{[^{}]*\}", "$1null")
    written = F.regexp_extract(flat, rf'"{re.escape(key)}"\s*:\s*(-?[0-9][-+.0-9eE]*)\s*[,}}]', 1)
    same = written.try_cast("double") == value.try_cast("double")
    # Outside strings, an object may only be followed by the rest of what holds it.
    outline = F.regexp_replace(col, r'"(?:[^"\\]|\\.)*+"', "0")
    whole = outline.rlike(r"(?s)^\s*\{.*\}\s*$") & ~outline.rlike(r"\}\s*[^\s,\]}]")
    return F.when(whole, F.when(same, written).otherwise(value))


def to_boolean(col) -> Column:
    """Read text as a boolean: 'true'/'t' and 'false'/'f' in any case after trimming, else NULL."""
    norm = F.lower(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE)))
    return F.when(norm.isin(*TRUE_SPELLINGS), F.lit(True)).when(norm.isin(*FALSE_SPELLINGS), F.lit(False))
