"""Timestamp arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (bigint).

    Subtracting local timestamps ignores the session time zone, which
    ``timestamp_diff`` does not: there, an hour is missing each spring.
    """
    gap = end - start
    part = lambda field: F.extract(F.lit(field), gap).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), gap) * 1_000_000
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60_000_000 + seconds.cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a local timestamp."""
    return micros_between(F.expr(_EPOCH), ts)


def plus_seconds(ts: Column, seconds) -> Column:
    seconds = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return ts + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def plus_minutes(ts: Column, minutes: Column) -> Column:
    return ts + F.make_dt_interval(mins=minutes.cast("int"))


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a local timestamp."""
    return F.pmod(epoch_micros(ts), F.lit(86_400_000_000))


def hour_start(ts: Column) -> Column:
    """The full hour that a local timestamp lies in."""
    return plus_seconds(F.expr(_EPOCH), F.floor(epoch_micros(ts) / 3_600_000_000) * 3600)


def parse_time_of_day(text: str) -> int:
    """Microseconds since midnight of ``H:MM[:SS[.f]]``; ``24:00`` is the end of the day."""
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?", text.strip())
    if not m:
        raise ValueError(f"not a time of day: {text!r}")
    h, mi, s, frac = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0), (m.group(4) or "").ljust(6, "0")
    if h > 24 or mi > 59 or s > 59:
        raise ValueError(f"not a time of day: {text!r}")
    return ((h * 60 + mi) * 60 + s) * 1_000_000 + int(frac)
