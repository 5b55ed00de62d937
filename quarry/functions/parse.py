"""Strict text-to-type conversions used by the loaders.

Each ``parse_*`` returns null when the text is not valid; ``*_invalid`` is true
for a non-null text that does not parse, so a check can tell a blank from a
bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A local date-time: YYYY-MM-DD[ T]HH:MM[:SS[.fraction]], or a bare date.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_int32(c: Column) -> Column:
    """Optional sign and ASCII digits within the 32-bit range, else null."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_decimal(c: Column, precision: int = 9, scale: int = 6) -> Column:
    """A plain decimal number rounded half up to ``scale`` digits; null if it does not fit."""
    wide = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(38,30)"))
    rounded = F.round(wide, scale)
    limit = 10 ** (precision - scale)
    return F.when(F.abs(rounded) < limit, rounded.cast(f"decimal({precision},{scale})"))


def parse_local_datetime(c: Column) -> Column:
    """A local date-time or bare date as ``timestamp_ntz``; impossible dates give null."""
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def invalid(text: Column, parsed: Column) -> Column:
    """True when a non-null text failed to parse."""
    return text.isNotNull() & parsed.isNull()
