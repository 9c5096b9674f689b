"""Invoice-line de-duplication and the per-line helpers most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwright.session import stage
from mapwright.sources.tables import INVOICE_COLUMNS, LINE_KEY


def distinct_lines(lines: DataFrame, columns=None) -> DataFrame:
    """One row per distinct ``(file_name, line_no)``.

    Rows that agree on the line key are copies of each other (loader double
    inserts), so the distinct rows of the key plus any other columns are
    exactly one row per line.  Only ``columns`` (plus the key) are carried
    through the shuffle.  A plain ``distinct`` plans as a hash aggregate that
    combines copies on each map task (keeping other columns with ``first``
    would force a sort-based aggregate), so a heavily copied line never lands
    whole on one task.
    """
    columns = list(columns) if columns is not None else INVOICE_COLUMNS
    keep = LINE_KEY + [c for c in columns if c not in LINE_KEY]
    # The key is never NULL.  Saying so up front gives every branch that
    # joins on it the same plan below the shuffle, so Spark can reuse it.
    has_key = F.col("file_name").isNotNull() & F.col("line_no").isNotNull()
    return lines.select(*keep).where(has_key).distinct()


# Up to this many keys of copied lines are sent to every task.
MOST_COPIED = 4_000_000


def split_copied_lines(lines: DataFrame, most_copied: int = MOST_COPIED) -> tuple[DataFrame, DataFrame] | None:
    """The lines that come once, and those that may have copies, without a shuffle of either.

    Hashes of the line keys tell them apart.  None if more than ``most_copied`` repeat.
    """
    key = F.xxhash64(*LINE_KEY)
    copied = stage(lines.sparkSession, lines.groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
                   .where("__rows > 1").select("__key"), "copied-lines")
    if copied.count() > most_copied:
        return None
    copied, same = F.broadcast(copied), key == F.col("__key")
    return lines.join(copied, same, "left_anti"), lines.join(copied, same, "left_semi")


def distinct_lines_in_place(lines: DataFrame, columns=None, most_copied: int = MOST_COPIED) -> DataFrame:
    """The same rows as :func:`distinct_lines`, for large tables with few copies.

    Hashes of the line keys say which lines may have copies.  Only those are shuffled
    and compared; all others stay where they are, and no task holds more of them than
    their hashes.  Where more than ``most_copied`` keys repeat, all lines are shuffled.
    """
    split = split_copied_lines(lines, most_copied)
    if split is None:
        return distinct_lines(lines, columns)
    again = distinct_lines(split[1], columns)
    once = split[0].where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
    return once.select(*again.columns).unionByName(again)


def dedupe_with_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct stored row with ``copies``, how often it occurs.

    Groups on every column (NULL equal to NULL) with a hash aggregate.
    """
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """The row of each key that sorts last by ``order`` (NULL sorts first).

    Implemented as ``max_by`` over a struct of the order columns, which
    aggregates partially on each map task: a key with many versions never
    has to be gathered in one place.  If the order has all columns, it is the row.
    """
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    picked = (F.max(order_key) if set(others) <= set(order)
              else F.max_by(F.struct(*[F.col(c) for c in others]), order_key))
    return (df.groupBy(*keys).agg(picked.alias("__row"))
            .select(*keys, *[F.col("__row." + c).alias(c) for c in others])
            .select(*df.columns))
