"""Projections, filters, renames and limits."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_all(df: DataFrame) -> DataFrame:
    """Keep every column."""
    return df.select("*")


def select_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Keep the columns whose names end with ``suffix`` (case-sensitive)."""
    return df.select([F.col(f"`{c}`") for c in df.columns if c.endswith(suffix)])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column in place."""
    return df.withColumnRenamed(old, new)


def copy_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Add a copy of a column under another name."""
    return df.withColumn(new, F.col(f"`{old}`"))


def filter_equals(df: DataFrame, a: str, x, b: str, y) -> DataFrame:
    """Keep rows where ``a == x`` and ``b == y``."""
    return df.filter((F.col(f"`{a}`") == F.lit(x)) & (F.col(f"`{b}`") == F.lit(y)))


def filter_expr(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows matching a SQL predicate string; NULL counts as false."""
    return df.filter(F.expr(predicate))


def filter_in(df: DataFrame, c, values) -> DataFrame:
    """Keep rows whose value is one of ``values``."""
    c = F.col(f"`{c}`") if isinstance(c, str) else c
    return df.filter(c.isin(list(values)))


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*names)


def preview_limit(df: DataFrame, keys, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def _replace(value: Column, pattern: str, replacement: str) -> Column:
    """Replace a regex; one that only stands for itself is searched as plain text, which is faster."""
    if pattern and not set(pattern) & set("\\.[]{}()*+?^$|") and not set(replacement) & set("\\$"):
        return F.replace(value, F.lit(pattern), F.lit(replacement))
    return F.regexp_replace(value, pattern, replacement)


def replace_all_columns(df: DataFrame, steps, text_casts: dict[str, Column] | None = None
                        ) -> DataFrame:
    """Apply ordered regex replacements to every column, making all text.

    ``steps`` is a list of ``(pattern, replacement)`` pairs applied in order.
    ``text_casts`` optionally gives the text form of non-string columns.
    """
    text_casts = text_casts or {}

    def as_text(name: str) -> Column:
        return text_casts.get(name, F.col(f"`{name}`").cast("string"))

    return df.select([
        functools.reduce(lambda e, s: _replace(e, *s), steps, as_text(c)).alias(c)
        for c in df.columns
    ])
