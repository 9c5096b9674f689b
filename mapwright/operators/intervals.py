"""Closed time intervals: month buckets, range lookups, overlap pairs and
merging of touching periods.

Intervals are given in epoch seconds.  Range joins key on the interval's
calendar months as well as the equality keys, so a hot key is spread over
its months and each candidate pair shares at least one month; no job
compares every pair of intervals within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwright.functions._util import as_col
from mapwright.operators.sweep import stretch


def month_index(seconds) -> Column:
    """Months since 1970-01 of an epoch-seconds value."""
    day = F.date_from_unix_date(F.floor(as_col(seconds) / 86400).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def range_lookup(left: DataFrame, right: DataFrame, pairs, at: str, lo: str, hi: str,
                 within: tuple, how: str = "left", cuts: list[int] = ()) -> DataFrame:
    """Join ``left`` rows to the ``right`` intervals that contain ``at``.

    Equality on ``pairs`` plus ``lo <= at <= hi``, both ends inclusive.  The
    right side is exploded into its months and both sides also join on the
    month of ``at``; every match is found exactly once.  ``within`` holds the
    least and the greatest ``at`` (None if there is none): intervals are cut to the
    months between them, so an open end costs no more rows than that.  ``cuts`` are
    times that divide crowded months further, see
    :func:`~mapwright.operators.sweep.time_cuts`.  Left rows with a NULL ``at`` or key
    find nothing (and are kept by a left join).
    """
    def cell(seconds) -> Column:
        # Both parts only grow with time, so every month and cut begins a cell.
        return month_index(seconds) + stretch(seconds, cuts)

    first, last = (F.lit(x).cast("bigint") for x in within)
    r = right.where((F.col(lo) <= F.col(hi)) & (F.col(lo) <= last) & (F.col(hi) >= first))
    r = r.withColumn("__rbucket", F.explode(F.sequence(cell(F.greatest(F.col(lo), first)),
                                                       cell(F.least(F.col(hi), last)))))
    lft = left.withColumn("__lbucket", cell(at))
    cond = lft["__lbucket"] == r["__rbucket"]
    for a, b in pairs:
        cond = cond & (lft[a] == r[b])
    cond = cond & (lft[at] >= r[lo]) & (lft[at] <= r[hi])
    return lft.join(r, cond, how).drop("__lbucket", "__rbucket")


def overlap_pairs(df: DataFrame, keys, id_col: str, lo: str, hi: str, carry=()) -> DataFrame:
    """Pairs of intervals with equal ``keys`` whose closed periods overlap.

    One row per pair with ``a.id < b.id``; columns ``<id>_a``, ``<id>_b``,
    the keys, ``lo``/``hi`` and the ``carry`` columns of both sides suffixed
    ``_a`` and ``_b``.  Of two overlapping intervals, the one that starts first
    contains the start of the other, so each pair meets in one month: that of the later
    start.  Open ends cost no more rows than the months up to the last start.
    """
    cols = [id_col, lo, hi, *carry]
    last_start = F.lit(df.agg(F.max(lo)).first()[0]).cast("bigint")
    months = F.sequence(month_index(lo), month_index(F.least(F.col(hi), last_start)))
    row = F.struct(*cols)
    earlier = df.where(F.col(lo) <= F.col(hi)).select(*keys, row.alias("__x"), F.explode(months).alias("__bucket"))
    later = df.where(F.col(lo) <= F.col(hi)).select(*keys, row.alias("__y"), month_index(lo).alias("__bucket"))
    x, y = F.col("__x"), F.col("__y")
    starts_first = (x[lo] < y[lo]) | ((x[lo] == y[lo]) & (x[id_col] < y[id_col]))
    # Spark takes the rows spread over months for as few as the intervals, and would
    # broadcast them all to every task.
    pairs = earlier.hint("merge").join(later, [*keys, "__bucket"]).where(starts_first & (y[lo] <= x[hi]))
    in_order = x[id_col] < y[id_col]
    pairs = pairs.select(*keys, F.when(in_order, x).otherwise(y).alias("__a"),
                         F.when(in_order, y).otherwise(x).alias("__b"))
    return pairs.select(*keys, *[F.col(f"__{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in cols])


def _merge_sorted(df: DataFrame, keys, lo: str, hi: str, gap: int) -> DataFrame:
    """Sort by start within the key and start a new island where the start passes
    the running maximum end plus ``gap``."""
    order = Window.partitionBy(*keys).orderBy(lo, hi)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max(hi).over(before)
    starts = F.when(prev_end.isNull() | (F.col(lo) > prev_end + gap), 1).otherwise(0)
    islands = (df.withColumn("__start", starts)
               .withColumn("__island", F.sum("__start").over(upto)))
    return (islands.groupBy(*keys, "__island")
            .agg(F.min(lo).alias(lo), F.max(hi).alias(hi), F.sum("rates").alias("rates"))
            .drop("__island"))


def merge_touching(df: DataFrame, keys, lo: str, hi: str, gap: int = 1) -> DataFrame:
    """Merge intervals of equal ``keys`` that overlap or touch.

    Two intervals join when one starts at most ``gap`` after the other ends;
    joining is transitive.  Intervals that start in the same month are merged
    first, so a key with very many of them is sorted month by month and only
    the merged stretches meet.  Returns keys, ``lo`` (earliest start), ``hi``
    (latest end) and ``rates`` (intervals merged).
    """
    rows = df.select(*keys, lo, hi, month_index(lo).alias("__month"), F.lit(1).alias("rates"))
    monthly = _merge_sorted(rows, [*keys, "__month"], lo, hi, gap).drop("__month")
    return _merge_sorted(monthly, keys, lo, hi, gap)
