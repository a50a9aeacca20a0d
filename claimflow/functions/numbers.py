"""Text to numbers with junk giving NULL, the same under any ANSI setting.

An accepted number is an optional sign, then digits with an optional fraction
(or a bare fraction such as '.5'), with surrounding white space ignored.
Exponents, thousands separators and placeholders such as '?' or 'N/A' are junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# The signed whole part of a number that has one, and a number that has none.
WHOLE_PART = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
BARE_FRACTION = r"^\s*[+-]?\.\d+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(text: Column | str) -> Column:
    """INT truncated toward zero ('12.7' is 12, '-12.7' is -12); out of range gives NULL."""
    t = _col(text)
    whole = F.nullif(F.regexp_extract(t, WHOLE_PART, 1), F.lit(""))
    return F.coalesce(whole.try_cast("int"), F.when(t.rlike(BARE_FRACTION), F.lit(0)))


def to_double(text: Column | str) -> Column:
    """DOUBLE from a decimal number; junk gives NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def to_number(text: Column | str, type_name: str) -> Column:
    if type_name == "int":
        return to_int(text)
    if type_name == "double":
        return to_double(text)
    raise ValueError(f"unsupported numeric type {type_name!r}")
