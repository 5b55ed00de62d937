"""Whitespace stripping with the same character set as Python's ``str.strip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: Unicode White_Space plus the separators 0x1C-0x1F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WHITESPACE = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (Unicode, tab, no-break space, 0x1C-0x1F).

    A value whose first and last characters are printable ASCII has nothing
    to strip; only the others go through the Unicode regular expression.
    """
    col = _col(c)
    return F.when(_is_plain(col), col).otherwise(_strip_any(col))


def _is_plain(col: Column) -> Column:
    """Whether first and last character are printable ASCII other than a space, by comparing whole strings."""
    last = F.substring(col, -1, 1)
    return (col >= "!") & (col < "\x7f") & (last >= "!") & (last < "\x7f")


def _strip_any(col: Column) -> Column:
    return F.regexp_replace(col, F.lit(_EDGE_WHITESPACE), F.lit(""))


def clean(c) -> Column:
    """Strip, then turn an empty result into null."""
    col = _col(c)
    return F.when(_is_plain(col), col).otherwise(F.nullif(_strip_any(col), F.lit("")))


def split_whitespace(c) -> Column:
    """Python ``str.split()``: split on runs of white space, no empty parts."""
    parts = F.split(strip(c), r"(?U)" + WHITESPACE_CLASS + "+")
    return F.filter(parts, lambda p: p != "")


def split_strip_commas(c) -> Column:
    """Split on commas, strip each part and drop empty parts."""
    parts = F.transform(F.split(_col(c), ","), strip)
    return F.filter(parts, lambda p: p != "")
