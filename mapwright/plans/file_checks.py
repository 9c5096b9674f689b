"""What the lines of a whole file say about it: the order of its dates, and whether
its quantities are like those of earlier files."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mapwright.functions.dates import parse_date
from mapwright.functions.numbers import cast_int
from mapwright.operators.lines import distinct_lines
from mapwright.operators.routing import file_stem
from mapwright.session import job_dir
from mapwright.sources.tables import invoice_lines


def date_votes(lines: DataFrame, date: str = "accounting_date") -> DataFrame:
    """Per file, the ``order`` in which its dates with slashes have day and month.

    Each distinct line whose date reads in one order only is a vote; with equal votes
    a file has no order and no row.
    """
    found = distinct_lines(lines, [date]).select("file_name", *_readings(date))
    one_way = found.where(F.col("day_first").isNull() != F.col("month_first").isNull())
    votes = one_way.groupBy("file_name").agg(
        F.sum(F.when(F.col("day_first").isNotNull(), 1).otherwise(-1)).alias("balance"))
    return votes.where("balance != 0").select(
        "file_name", F.when(F.col("balance") > 0, "day_first").otherwise("month_first").alias("order"))


def _readings(date: str) -> list[Column]:
    return [parse_date(date, "dd/MM/yyyy").alias("day_first"), parse_date(date, "MM/dd/yyyy").alias("month_first")]


def with_repaired_dates(lines: DataFrame, votes: DataFrame, date: str = "accounting_date") -> DataFrame:
    """Add ``repaired_date``: what a date such as ``03/04/2024`` means in its file.

    It is NULL for texts of another form, impossible dates, and dates that read in
    two ways where the file has no order.  A date that reads in one way only keeps that
    reading whatever its file's order.
    """
    day_first, month_first = _readings(date)
    two_ways = day_first.isNotNull() & month_first.isNotNull() & (day_first != month_first)
    # Lines without such a date need no vote and must not meet in one task.
    marked = lines.withColumn("__file", F.when(two_ways, F.col("file_name")))
    votes = votes.select(F.col("file_name").alias("__file"), "order")
    open_ = marked.where("__file IS NOT NULL").join(votes, "__file", "left").withColumn(
        "repaired_date", F.when(F.col("order") == "day_first", day_first).when(F.col("order") == "month_first", month_first))
    clear = marked.where("__file IS NULL").withColumn("repaired_date", F.coalesce(day_first, month_first))
    return clear.unionByName(open_.drop("order")).drop("__file")


def repair_invoice_dates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read accounting dates written with slashes in the order of their file.

    Writes all invoice lines to ``<out_dir>/lines`` with the repaired dates in place,
    as ``yyyy-MM-dd``, and returns every line with such a date and its repair.
    """
    lines = invoice_lines(spark, base_dir)
    votes = date_votes(lines)
    repaired = F.coalesce(F.date_format("repaired_date", "yyyy-MM-dd"), "accounting_date")
    (with_repaired_dates(lines, votes).withColumn("accounting_date", repaired).select(*lines.columns)
     .write.parquet(os.path.join(out_dir or job_dir(spark, "repair_invoice_dates"), "lines")))
    dated = distinct_lines(lines, ["accounting_date"]).where(
        F.col("accounting_date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"))
    return with_repaired_dates(dated, votes)


REPAIR_INVOICE_DATES_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, accounting_date,
                  CAST(try_strptime(accounting_date, '%d/%m/%Y') AS DATE) AS dm,
                  CAST(try_strptime(accounting_date, '%m/%d/%Y') AS DATE) AS md
           FROM invoice_lines WHERE regexp_full_match(accounting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')),
v AS (SELECT file_name, count(*) FILTER (WHERE md IS NULL AND dm IS NOT NULL)
                        - count(*) FILTER (WHERE dm IS NULL AND md IS NOT NULL) AS balance FROM l GROUP BY 1)
SELECT file_name, line_no, accounting_date,
       CASE WHEN dm IS NULL OR md IS NULL OR dm = md THEN coalesce(dm, md)
            WHEN balance > 0 THEN dm WHEN balance < 0 THEN md END AS repaired_date
FROM l JOIN v USING (file_name)
"""

# Quantiles compared per file, and the size of the sketches that they come from.  The
# distance is off by about 0.01 at most.
QUANTILES = 500
SKETCH_SIZE = 1000


@F.pandas_udf(DoubleType())
def _largest_difference(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The largest difference between two distribution functions given by quantiles."""
    def distance(a, b) -> float:
        points = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, points, "right") - np.searchsorted(b, points, "right")).max() / len(a))

    for left, right in parts:
        yield pd.Series([distance(a, b) for a, b in zip(left, right)], dtype=float)


def quantity_drift(lines: DataFrame) -> DataFrame:
    """Compare the quantities of each file with those of earlier files of its kind.

    Returns ``file_name``, ``kind`` (the stem), ``lines``, ``earlier_lines`` and
    ``distance``, the largest difference between the shares of quantities up to any
    number: 0 for the same distribution, 1 for quantities that do not overlap.  Files
    loaded at the same time are not compared.  Files without readable quantities or
    earlier files have no row.

    Every file is read once and kept as a quantile sketch; the sketches of earlier
    files are merged, however many lines they stand for.
    """
    counted = distinct_lines(lines, ["loaded_at", "quantity"]).select(
        "file_name", "loaded_at", cast_int("quantity").cast("bigint").alias("quantity"))
    # The time of a file counts all its lines, also those without a quantity.
    files = counted.groupBy("file_name").agg(
        F.min("loaded_at").alias("time"), F.count("quantity").alias("lines"),
        F.kll_sketch_agg_bigint("quantity", F.lit(SKETCH_SIZE)).alias("sketch")).where("lines > 0")
    place = F.dense_rank().over(Window.partitionBy("kind").orderBy("time"))
    earlier = Window.partitionBy("kind").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ranks = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    return (files.withColumn("kind", file_stem("file_name")).withColumn("place", place)
            .withColumns({"earlier_lines": F.sum("lines").over(earlier),
                          "history": F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).over(earlier)})
            .where("earlier_lines > 0")
            .select("file_name", "kind", "lines", "earlier_lines", _largest_difference(
                F.kll_sketch_get_quantile_bigint("sketch", ranks),
                F.kll_sketch_get_quantile_bigint("history", ranks)).alias("distance")))


def file_quantity_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unlike earlier files of its kind each invoice file's quantities are."""
    return quantity_drift(invoice_lines(spark, base_dir))
