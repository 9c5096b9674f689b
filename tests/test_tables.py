"""Projections, filters, limits and profiles on small hand-built tables."""

from pyspark.sql import functions as F

from mapwright.operators import aggregates as A
from mapwright.operators import tables as T

# made-up rows with awkward column names for the tests
ROWS = [("a", "AIR", "Oslo", 1, "x-1"), ("b", None, "Lima", 2, "y-2"), ("c", "SEA", "Oslo", 3, None)]
SCHEMA = "`Invoice Id` string, mode string, City string, `n.value` int, `code-Id` string"


def df_of(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_select_rename_copy_drop(spark):
    df = df_of(spark)
    assert T.select_all(df).columns == df.columns
    assert T.select_by_suffix(df, "Id").columns == ["Invoice Id", "code-Id"]
    assert T.rename_column(df, "n.value", "n").columns[3] == "n"
    assert T.copy_column(df, "code-Id", "copy").select("copy").collect()[0][0] == "x-1"
    assert T.drop_columns(df, ["City", "absent"]).columns == ["Invoice Id", "mode", "n.value", "code-Id"]


def test_filters(spark):
    df = df_of(spark)
    assert T.filter_equals(df, "mode", "AIR", "City", "Oslo").count() == 1
    assert T.filter_in(df, "mode", ["AIR", "SEA"]).count() == 2
    assert T.filter_expr(df, 'mode NOT IN ("AIR", "LTL")').count() == 1   # NULL dropped


def test_preview_and_replace_all(spark):
    df = df_of(spark)
    assert [r[0] for r in T.preview_limit(df, [F.col("`n.value`").desc()], 2).collect()] == ["c", "b"]
    out = T.replace_all_columns(df, [("-", '"'), ('"', '"""')])
    assert dict(out.dtypes)["n.value"] == "string"
    assert [r["code-Id"] for r in out.collect()] == ['x"""1', 'y"""2', None]


def test_plain_patterns_are_replaced_without_a_regex(spark):
    df = spark.createDataFrame([("a-b.c$",), (None,)], "c string")
    plain = T.replace_all_columns(df, [("-", '"'), ("b", "")])
    assert "regexp_replace" not in plain._jdf.queryExecution().optimizedPlan().toString()
    assert [r["c"] for r in plain.collect()] == ['a".c$', None]
    assert T.replace_all_columns(df, [("[a-c]", "x"), (r"\.", "$0$0")]).first()["c"] == "x-x..x$"


def test_aggregates(spark):
    df = df_of(spark)
    assert A.row_count(df).first()["n"] == 3
    assert sorted(tuple(r) for r in A.group_sum(df, ["City"], "`n.value`").collect()) == [("Lima", 2), ("Oslo", 4)]
    assert sorted(tuple(r) for r in A.group_count_distinct(df, ["City"], "mode").collect()) == [("Lima", 0), ("Oslo", 2)]
    mm = A.column_min_max(df, ["n.value", "City"]).first()
    assert (mm["min_n.value"], mm["max_n.value"], mm["min_City"], mm["max_City"]) == (1, 3, "Lima", "Oslo")
    d = {r["summary"]: r for r in A.describe_table(df).collect()}
    assert d["count"]["n.value"] == "3" and d["max"]["City"] == "Oslo"


def test_profiles(spark):
    # made-up text values for the test
    df = spark.createDataFrame([("", 1), (" \t", None), (None, 3), ("x", 3)], "t string, n int")
    prof = {r["column_name"]: tuple(r)[1:] for r in A.column_null_profile(df).collect()}
    assert prof == {"t": (4, 1, 1, 1), "n": (4, 1, 0, 0)}
    dist = {r["column_name"]: r["distinct_values"] for r in A.column_distinct_counts(df).collect()}
    assert dist == {"t": 3, "n": 2}
