"""Integrity operators: row rules, first-row-wins deduplication and foreign keys.

A rule is a (rule name, column name, condition) triple; a row breaking it is a
violation.  Checks are attached to each row as an array of structs, so one scan
yields both the clean rows and every violation, one per rule and column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHECK_TYPE = "array<struct<rule:string,column_name:string>>"


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row before anything above reads it.

    The optimizer pushes filters below projections by substituting each column
    with its defining expression, so a filter over many checks of cleaned and
    parsed text would repeat the cleaning and parsing in every check.  A filter
    cannot move below a generator's output, so passing the row through a
    one-element ``inline`` keeps the expensive expressions in one projection.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def _met(entries: Sequence[tuple[str, str, Column]]) -> Column:
    """The (rule, column_name) pairs whose condition is true.

    Most rows break no rule; they get the empty array without looking at the
    rules one by one.
    """
    if not entries:
        return F.array().cast(CHECK_TYPE)
    pairs = [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))) for rule, column, cond in entries]
    broken = reduce(or_, (F.coalesce(cond, F.lit(False)) for _, _, cond in entries))
    return F.when(broken, F.filter(F.array(*pairs), lambda x: x.isNotNull())).otherwise(F.array().cast(CHECK_TYPE))


def attach_checks(df: DataFrame, rules: Sequence[tuple[str, str, Column]], name: str = "_checks") -> DataFrame:
    """Add an array of the (rule, column_name) pairs each row breaks.

    Rule conditions are evaluated over the columns of ``df`` as already
    computed (see ``evaluate_once``), not over re-inlined expressions.
    """
    return evaluate_once(df).withColumn(name, _met(rules))


def passing(df: DataFrame, name: str = "_checks") -> DataFrame:
    return df.where(F.size(name) == 0)


def explode_checks(df: DataFrame, table_name: str, name: str = "_checks") -> DataFrame:
    """One violation row per broken rule and column."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        "src_file",
        "src_line",
        F.explode(name).alias("_v"),
    ).select("table_name", "src_file", "src_line", "_v.rule", "_v.column_name")


def first_row_wins(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key in the given order; later rows are skipped silently.

    Shuffles once on the key.  Spark pushes the ``rank = 1`` limit below the
    shuffle (a partial group limit), so repeated keys collapse map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def later_duplicates(key: str, order: Sequence[str]) -> Column:
    """A column that is true for every row whose non-null key appeared on an earlier row."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return F.col(key).isNotNull() & (F.row_number().over(w) > 1)


def attach_foreign_keys(
    df: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
    name: str = "_fk",
) -> DataFrame:
    """Add an array of ``foreign_key`` violations: a non-null column value with no parent row.

    Each reference is (child column, parent DataFrame, parent column); the
    parent column must be unique, as a loaded table's key is.  Spark broadcasts
    a parent only when its measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    out = df
    flags = []
    for i, (child_col, parent, parent_col) in enumerate(references):
        marker = f"_fk_ok_{i}"
        keys = parent.select(F.col(parent_col).alias(f"_fk_key_{i}")).withColumn(marker, F.lit(True))
        out = out.join(keys, out[child_col] == keys[f"_fk_key_{i}"], "left").drop(f"_fk_key_{i}")
        flags.append((child_col, marker))
    out = out.withColumn(name, _met([("foreign_key", child, F.col(child).isNotNull() & F.col(marker).isNull()) for child, marker in flags]))
    return out.drop(*[m for _, m in flags])


def too_long(c: str, width: int) -> Column:
    return F.char_length(F.col(c)) > width
