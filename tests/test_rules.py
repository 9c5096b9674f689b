"""Rule engine: order, duplicates, checks, and batched versus step-by-step application."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mapwright.operators import rules as R

# made-up invoice rows for the tests
ROWS = [("2021-03-09", "AB-1", "AIR", "Oslo", None),
        ("2021-02-30", "", "SEA", None, "1.00"),
        (None, None, None, "Lima", ""),
        ("09/03/2021", " ", "air", "X", None)]
SCHEMA = "accounting_date string, code string, ship_mode string, city string, amount string"


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_reader_of_an_overridden_rule_is_checked_against_the_table(df):
    rules = [R.Rule("m", None, "Substring", "accounting_date|6|2", seq=1),
             R.Rule("x", None, "DirectMap", "m", seq=2),
             R.Rule("M", None, "Substring", "accounting_date|1|4", seq=3)]
    with pytest.raises(R.RuleError, match="seq 2"):
        R.apply_rules(df, rules)


def test_a_column_written_twice_has_one_long_form_row(df):
    rules = [R.Rule("filled", None, "FillNull", "0|amount", seq=1),
             R.Rule("Amount", None, "AddPrefix", "amount|EUR ", seq=2)]
    out = R.apply_rules_long(df.withColumn("k", F.monotonically_increasing_id()), rules, ["k"])
    assert sorted(r["value"] for r in out.collect()) == ["EUR ", "EUR 0", "EUR 0", "EUR 1.00"]
    assert {r["output_column"] for r in out.collect()} == {"Amount"}


def test_invalid_rules_of_a_table_match_the_check_before_mapping(spark, df):
    rows = [(1, "a", "x", None, "DirectMap", "posting_date"), (2, "A", "b", None, "Substring", "city|1"),
            (3, "a", "c", None, "AddPrefx", "code|L-"), (4, "a", "d", None, "Substring", "absent|x|+2"),
            (5, "a", "e", None, "AddPrefixIfNotNull", "P"), (6, "a", "f", "CITY", "AddPrefixIfNotNull", None),
            (7, "a", "g", None, "IfNullThenCol", "later|F"), (8, "a", "later", None, "StaticValue", None),
            (9, "a", "h", None, "FillNull", "0|absent"), (10, "other", "i", None, "DirectMap", "later"),
            (11, "a", "j", None, None, "city"), (12, "a", "k", None, "DirectMap", None)]
    schema = ("seq int, transformation string, output_column string, dependent_column string, "
              "command string, logic string")
    mappings = spark.createDataFrame(rows, schema)
    known = F.array(*[F.lit(c) for c in df.columns])
    found = sorted((r["seq"], r["reason"]) for r in R.invalid_rules(mappings, known).collect())
    want = [(r.seq, why) for name in ("a", "other") for r, why in R.check_rules(R.load_rules(mappings, name), df.columns)]
    assert found == sorted(want)
    assert (4, "bad_number") in found and (7, "unknown_column") in found and (10, "unknown_column") in found


def test_overridden_rule_is_dropped(df):
    rules = [R.Rule("m", None, "Substring", "accounting_date|6|2", seq=1),
             R.Rule("M", None, "Substring", "accounting_date|1|4", seq=2)]
    out = R.apply_rules(df, rules)
    assert out.columns == df.columns + ["M"]
    assert [r["M"] for r in out.collect()] == ["2021", "2021", None, "09/0"]


def test_rules_see_earlier_outputs(df):
    rules = [R.Rule("ref", None, "AddPrefix", "code|INV-", seq=1),
             R.Rule("key", None, "AddSuffix", "ref|-L", seq=2)]
    out = R.apply_rules(df, rules)
    assert [r["key"] for r in out.collect()] == ["INV-AB-1-L", "INV--L", None, "INV- -L"]


def test_fill_null_in_place_and_missing_column_skipped(df):
    rules = [R.Rule("amount", "amount", "FillNull", "0.00|amount", seq=1),
             R.Rule("weight", "weight", "FillNull", "0|weight", seq=2)]
    out = R.apply_rules(df, rules)
    assert out.columns == df.columns
    assert [r["amount"] for r in out.collect()] == ["0.00", "1.00", "", "0.00"]


def test_if_eq_else_and_if_null(df):
    rules = [R.Rule("a", None, "IfEqValueThenColElseCol", "ship_mode|AIR|city", seq=1),
             R.Rule("b", None, "IfNullThenCol", "city|ship_mode", seq=2)]
    out = R.apply_rules(df, rules).collect()
    assert [r["a"] for r in out] == ["AIR", None, "Lima", "X"]
    assert [r["b"] for r in out] == ["Oslo", "SEA", "Lima", "X"]


def test_static_and_null_columns(df):
    rules = [R.Rule("s", None, "StaticValue", "ERP|EU", seq=1),
             R.Rule("e", None, "StaticValue", "", seq=2),
             R.Rule("n", None, "NullColumn", "null", seq=3)]
    out = R.apply_rules(df, rules)
    assert dict(out.dtypes)["n"] == "string"
    assert {(r["s"], r["e"], r["n"]) for r in out.collect()} == {("ERP|EU", "", None)}


def test_check_reasons(df):
    rules = [R.Rule("a", None, "DirectMap", "posting_date", seq=1),
             R.Rule("b", None, "Substring", "accounting_date|1", seq=2),
             R.Rule("c", None, "AddPrefx", "code|L-", seq=3),
             R.Rule("d", None, "Substring", "accounting_date|x|y", seq=4),
             R.Rule("e", "nope", "AddPrefixIfNotNull", "P", seq=5),
             R.Rule("f", None, "IfNullThenCol", "b|city", seq=6),
             R.Rule("g", None, "FillNull", "0|absent", seq=7),
             R.Rule("h", None, "AddSuffix", "city|", seq=8)]
    got = [(r.seq, why) for r, why in R.check_rules(rules, df.columns)]
    assert got == [(1, "unknown_column"), (2, "too_few_arguments"), (3, "unknown_command"),
                   (4, "bad_number"), (5, "unknown_column")]


def test_bad_rule_fails_before_reading(df):
    rules = [R.Rule("a", None, "DirectMap", "city", seq=1),
             R.Rule("b", None, "Nope", "x", seq=2),
             R.Rule("c", None, "DirectMap", "absent", seq=3)]
    with pytest.raises(R.RuleError, match="seq 2"):
        R.apply_rules(df, rules)


def test_long_form(df):
    rules = [R.Rule("Ref", None, "AddPrefix", "code|X", seq=1),
             R.Rule("amount", None, "FillNull", "0|amount", seq=2)]
    out = R.apply_rules_long(df.withColumn("k", F.monotonically_increasing_id()), rules, ["k"])
    assert out.columns == ["k", "output_column", "value"]
    assert sorted({r["output_column"] for r in out.collect()}) == ["Ref", "amount"]
    assert out.count() == 2 * len(ROWS)


COLUMN_NAMES = ["accounting_date", "code", "ship_mode", "city", "amount"]


@st.composite
def rule_lists(draw):
    outputs = ["o1", "o2", "O1", "city", "amount"]
    rules = []
    for seq in range(1, draw(st.integers(1, 6)) + 1):
        known = COLUMN_NAMES + [r.output_column for r in rules]
        cmd = draw(st.sampled_from(["DirectMap", "StaticValue", "AddPrefix", "Substring",
                                    "AddSuffix", "IfEqValueThenColElseCol", "IfNullThenCol",
                                    "FillNull", "NullColumn"]))
        c1, c2 = draw(st.sampled_from(known)), draw(st.sampled_from(known))
        logic = {"DirectMap": c1, "StaticValue": "v|w", "AddPrefix": f"{c1}|p",
                 "Substring": f"{c1}|{draw(st.integers(-3, 3))}|{draw(st.integers(0, 4))}",
                 "AddSuffix": f"{c1}|s", "IfEqValueThenColElseCol": f"{c1}|AIR|{c2}",
                 "IfNullThenCol": f"{c1}|{c2}", "FillNull": f"F|{c1}", "NullColumn": ""}[cmd]
        out = c1 if cmd == "FillNull" else draw(st.sampled_from(outputs))
        rules.append(R.Rule(out, None, cmd, logic, seq=seq))
    return rules


def step_by_step(df, rules):
    """Reference: one withColumn per effective rule, in order."""
    for rule in R.effective_rules(rules):
        if rule.command == "FillNull":
            target = rule.args[1]
            if target.lower() in [c.lower() for c in df.columns]:
                df = df.na.fill(rule.args[0], [target])
            continue
        df = df.withColumn(rule.output_column, R.rule_column(rule))
    return df


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rules=rule_lists())
def test_compiled_projection_equals_step_by_step(spark, rules):
    df = spark.createDataFrame(ROWS, SCHEMA)
    counted = R.effective_rules(rules)
    if R.check_rules(counted, df.columns):
        return
    got = R.apply_rules(df, rules, check=False)
    want = step_by_step(df, rules)
    assert got.count() == df.count()
    assert sorted(c.lower() for c in got.columns) == sorted(c.lower() for c in want.columns)
    cols = [c for c in want.columns]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)


def test_apply_ruleset_from_a_rule_table(spark, df):
    mappings = spark.createDataFrame(
        [(1, "Set_A", "m", "accounting_date", "Substring", "accounting_date|6|2"),
         (2, "set_a", "amount", "amount", "FillNull", "0|amount"),
         (3, "other", "z", None, "Nope", "x")],
        "seq int, transformation string, output_column string, dependent_column string, "
        "command string, logic string")
    out = R.apply_ruleset(df, mappings, "SET_A")
    assert [r["m"] for r in out.collect()] == ["03", "02", None, "/2"]
    assert R.apply_ruleset(df, mappings, "missing").columns == df.columns
    with pytest.raises(R.RuleError, match="seq 3"):
        R.apply_ruleset(df, mappings, "other")
