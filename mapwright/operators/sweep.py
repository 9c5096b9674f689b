"""Running totals over rows in time order, also where one key has most of the rows.

A window over a key brings all its rows into one task.  Here long tables are cut in
time, at quantiles of their own times, so that no stretch between two cuts has more
than its share of rows however they are spread.  Running values are computed
within each stretch of a key and completed with what the stretches before it add up
to, of which there is one row per key and stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwright.functions._util import as_col

ROWS_PER_CUT = 2_000_000
MOST_CUTS = 128


def time_cuts(df: DataFrame, at: str, rows_per_cut: int | None = None, table: DataFrame | None = None) -> list[int]:
    """Times that cut ``df`` into stretches of about ``rows_per_cut`` rows.

    A table with fewer rows has no cuts.  The quantiles come from one sketch.  If
    ``df`` is derived from a ``table`` with no fewer rows, that is cheaper to count.
    """
    wanted = min((df if table is None else table).count() // (rows_per_cut or ROWS_PER_CUT), MOST_CUTS)
    if not wanted:
        return []
    shares = [i / (wanted + 1) for i in range(1, wanted + 1)]
    return sorted({int(t) for t in df.approxQuantile(at, shares, 0.2 / (wanted + 1))})


def crowded_keys(df: DataFrame, keys, rows_per_cut: int | None = None) -> Column | None:
    """A condition that holds for keys with too many rows for one task; None if there are none.

    A key is crowded above ``rows_per_cut`` rows and above its share of a table that
    has the most cuts, so there are never more than ``MOST_CUTS`` such keys.
    """
    most, rows = rows_per_cut or ROWS_PER_CUT, df.count()
    if rows <= most:
        return None
    crowded = (df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
               .where(F.col("__rows") > max(most, rows // MOST_CUTS)).select(*keys).collect())
    return F.struct(*keys).isin([F.struct(*[F.lit(v) for v in key]) for key in crowded]) if crowded else None


def stretch(at, cuts: list[int]) -> Column:
    """How many of the cuts lie at or before a time."""
    return sum((F.when(as_col(at) >= c, 1).otherwise(0) for c in cuts), F.lit(0))


# How values of a stretch and of those before it are put together.
_MERGE = {
    "sum": (F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0))),
    "max": (F.max, F.greatest),
    "last": (lambda c: F.last(c, ignorenulls=True), lambda before, own: F.coalesce(own, before)),
}


def running(df: DataFrame, keys, order, values: dict[str, tuple[str, str]], cuts: list[int] = (),
            current: bool = True) -> DataFrame:
    """Add running values over the rows of each key.

    ``order`` names the columns to sort by, the first being the time that ``cuts``
    refer to.  ``values`` maps new columns to a function (``sum``, ``max`` or
    ``last``, the last value that is not NULL) and its column.  Without
    ``current`` a row does not count for itself.  Before the first value ``max`` and
    ``last`` are NULL and ``sum`` is 0.
    """
    df = df.withColumn("__stretch", stretch(order[0], cuts))
    upto = Window.currentRow if current else -1
    rows = Window.partitionBy(*keys, "__stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    found = df.withColumns({name: _MERGE[how][0](c).over(rows) for name, (how, c) in values.items()})
    if not cuts:
        return found.withColumns({name: F.coalesce(name, F.lit(0)) for name, (how, _) in values.items()
                                  if how == "sum"}).drop("__stretch")
    # The last value of a stretch is the one at its greatest order.
    place = F.struct(*order)
    totals = df.groupBy(*keys, "__stretch").agg(*[
        (F.max_by(c, F.when(F.col(c).isNotNull(), place)) if how == "last" else _MERGE[how][0](c)).alias(f"__{name}")
        for name, (how, c) in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    at = [*keys, "__stretch"]
    before = totals.select(*[F.col(c).alias(f"__at{i}") for i, c in enumerate(at)], *[
        _MERGE[how][0](f"__{name}").over(earlier).alias(f"__{name}") for name, (how, _) in values.items()])
    same = F.lit(True)
    for i, c in enumerate(at):
        same = same & F.col(c).eqNullSafe(F.col(f"__at{i}"))
    return found.join(before, same).withColumns({
        name: _MERGE[how][1](F.col(f"__{name}"), F.col(name)) for name, (how, _) in values.items()}).drop(
        "__stretch", *[f"__at{i}" for i in range(len(at))], *[f"__{name}" for name in values])
