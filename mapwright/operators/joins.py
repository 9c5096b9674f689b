"""The effective-dated join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def effective_date_join(df: DataFrame, right: DataFrame, pairs, at, lo, hi,
                        how: str = "left") -> DataFrame:
    """Join on key pairs plus ``lo <= at <= hi`` (both ends inclusive).

    ``pairs`` lists ``(left_column, right_column)`` equalities; at least one
    pair is required so Spark plans an equi-join with the range as a residual
    condition rather than a nested loop.  ``at``, ``lo`` and ``hi`` are
    column names or Columns of comparable types (for example epoch seconds).
    Overlapping intervals on the right multiply left rows.
    """
    if not pairs:
        raise ValueError("effective_date_join needs at least one key pair")

    def L(c):
        return df[c] if isinstance(c, str) else c

    def R(c):
        return right[c] if isinstance(c, str) else c

    cond: Column = F.lit(True)
    for a, b in pairs:
        cond = cond & (L(a) == R(b))
    cond = cond & (L(at) >= R(lo)) & (L(at) <= R(hi))
    return df.join(right, cond, how)
