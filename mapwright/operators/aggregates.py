"""Grouped aggregates and table profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys, c, name: str = "Sum") -> DataFrame:
    """Sum per group as a 64-bit integer (or the input's sum type)."""
    c = F.col(c) if isinstance(c, str) else c
    return df.groupBy(*keys).agg(F.sum(c).alias(name))


def group_count_distinct(df: DataFrame, keys, c, name: str = "n") -> DataFrame:
    """Exact number of distinct non-NULL values per group."""
    c = F.col(c) if isinstance(c, str) else c
    return df.groupBy(*keys).agg(F.count_distinct(c).alias(name))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def column_min_max(df: DataFrame, names) -> DataFrame:
    """Minimum and maximum of each named column, each in its own type."""
    aggs = []
    for name in names:
        aggs.append(F.min(F.col(f"`{name}`")).alias(f"min_{name}"))
        aggs.append(F.max(F.col(f"`{name}`")).alias(f"max_{name}"))
    return df.agg(*aggs)


def describe_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """count, mean, stddev, min and max per column in one pass.

    ``columns`` maps output names to expressions.  Numeric columns are
    described as doubles; text columns get NULL mean and stddev and their
    extremes in code-point order.  The result has one row per statistic.
    """
    aggs = []
    numeric = {}
    for name, expr in columns.items():
        dtype = df.select(expr).schema[0].dataType.typeName()
        is_text = dtype == "string"
        numeric[name] = not is_text
        aggs += [F.count(expr).alias(f"{name}__count"),
                 F.min(expr).alias(f"{name}__min"),
                 F.max(expr).alias(f"{name}__max")]
        if not is_text:
            aggs += [F.avg(expr).alias(f"{name}__mean"),
                     F.stddev_samp(expr).alias(f"{name}__stddev")]
    stats = df.agg(*aggs)
    out_type = {n: ("double" if numeric[n] else "string") for n in columns}

    def stat(name: str, s: str) -> Column:
        if s in ("mean", "stddev") and not numeric[name]:
            return F.lit(None).cast(out_type[name])
        return F.col(f"{name}__{s}").cast(out_type[name])

    rows = [F.struct(F.lit(s).alias("summary"),
                     *[stat(n, s).alias(n) for n in columns])
            for s in ("count", "mean", "stddev", "min", "max")]
    return stats.select(F.inline(F.array(*rows)))


def describe_table(df: DataFrame) -> DataFrame:
    """Spark's ``describe``: count, mean, stddev, min and max as text.

    Numeric and text columns are described (Spark skips other types).
    Columns are renamed around the call so names with dots, spaces or
    hyphens are described like any other.
    """
    safe = {f"c{i}": name for i, name in enumerate(df.columns)}
    out = df.toDF(*safe).describe()
    return out.toDF(*[safe.get(c, c) for c in out.columns])




def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, NULLs, empty texts and white-space-only texts."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if field.dataType.typeName() == "string":
            aggs.append(F.count_if(c == "").alias(f"e{i}"))
            aggs.append(F.count_if(c.rlike(r"^[ \t\n\x0B\f\r]+\z")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col("__total").alias("total"),
                     F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").alias("empties"),
                     F.col(f"b{i}").alias("blanks"))
            for i, f in enumerate(df.schema.fields)]
    return stats.select(F.inline(F.array(*rows)))


def column_distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL values in every column.

    Values are unpivoted into ``(column_name, value)`` pairs, de-duplicated
    with a map-side combine, then counted per column.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"`{f.name}`").cast("string").alias("value"))
        for f in df.schema.fields]))
    return (df.select(pairs.alias("p")).select("p.*")
            .where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
