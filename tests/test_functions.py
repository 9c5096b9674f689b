"""Column functions on small hand-built rows, odd values included."""

import pytest
from pyspark.sql import functions as F

from mapwright.functions import checks, dates, numbers, text


def run(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_add_prefix_and_suffix_keep_null(spark):
    from mapwright.operators.rules import Rule, rule_column
    prefix = Rule("o", None, "AddPrefix", "v|P-")
    suffix = Rule("o", None, "AddSuffix", "v|-S")
    assert run(spark, ["AB", "", None], lambda c: rule_column(prefix)) == ["P-AB", "P-", None]
    assert run(spark, ["AB", "", None], lambda c: rule_column(suffix)) == ["AB-S", "-S", None]


@pytest.mark.parametrize("pos,n,expected", [
    (0, 4, ["2021", "ab", None, ""]),
    (1, 4, ["2021", "ab", None, ""]),
    (6, 2, ["03", "", None, ""]),
    (-2, 5, ["09", "ab", None, ""]),
    (-5, 2, ["03", "", None, ""]),
    (2, -1, ["", "", None, ""]),
])
def test_substring_rule(spark, pos, n, expected):
    from mapwright.operators.rules import Rule, rule_column
    rule = Rule("o", None, "Substring", f"v|{pos}|{n}")
    assert run(spark, ["2021-03-09", "ab", None, ""], lambda c: rule_column(rule)) == expected


def test_change_date_format_is_strict(spark):
    got = run(spark, ["2021-03-09", "2021-02-30", "2021-3-9", "2021-03-09 14:05:00", " 2021-03-09",
                      None, "", "2021-03-09\n"],
              lambda c: dates.change_date_format(c, "yyyy-MM-dd", "dd-MM-yyyy"))
    assert got == ["09-03-2021", None, None, None, None, None, None, None]


def test_change_date_format_with_time_and_literals(spark):
    got = run(spark, ["2024-01-05 23:59:59", "2024-01-05 24:00:00", "2024-01-05"],
              lambda c: dates.change_date_format(c, "yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy"))
    assert got == ["05.01.2024", None, None]
    got = run(spark, ["09/03/2021", "2021-03-09"],
              lambda c: dates.change_date_format(c, "dd/MM/yyyy", "yyyy'T'MM"))
    assert got == ["2021'T'03", None]


def test_prefix_if_not_null(spark):
    from mapwright.operators.rules import Rule, rule_column
    rule = Rule("o", "v", "AddPrefixIfNotNull", "P-")
    assert run(spark, ["AB", "", " ", None], lambda c: rule_column(rule)) == ["P-AB", "", "P- ", None]


def test_cast_int(spark):
    got = run(spark, [" 7 ", "7.9", "-7.9", "x", "6000000000", "1e2", "1,200", "", None, ".5",
                      "2147483647", "2147483648", "-2147483648", "\t12\n", "1.2.3", "+4", "1e-1"],
              numbers.cast_int)
    assert got == [7, 7, -7, None, None, 100, None, None, None, 0, 2147483647, None, -2147483648,
                   12, None, 4, 0]


def test_split_item_and_numeric_part(spark):
    assert run(spark, ["AB-007", "A-B-C", "AB-", "AB", None],
               text.code_numeric_part) == ["007", "B", "", None, None]
    assert run(spark, ["a-b-c"], lambda c: text.split_item(c, "-", 2)) == ["c"]


def test_keep_text_chars(spark):
    got = run(spark, ["San  José, CR", "a/b_[c]", 'Q"x\'y:;<>.-!', None], text.keep_text_chars)
    assert got == ["SanJosCR", "ab_[c]", 'Q"x\'y:;<>.-!', None]


def test_keep_datetime_chars(spark):
    got = run(spark, ["2021-03-09 14:05:00", "09/03/2021", "x\t1\n2", "٣", None],
              text.keep_datetime_chars)
    assert got == ["2021-03-09 14:05:00", "09032021", "\t12", "", None]


def test_flag_unknown(spark):
    assert run(spark, ["UnKnown-1", "known", None, "UNKNOWN"],
               text.flag_unknown) == ["more", "less", "less", "more"]


def test_squeeze_whitespace(spark):
    assert run(spark, [" a\t b ", "a\x0bb", "a\r\n\fb", None],
               text.squeeze_whitespace) == [" a b ", "a b", "a b", None]


def test_flag_date_shape(spark):
    got = run(spark, ["2021-02-30", "xNULLx", "null", "on 2021-03-09", None, "٢٠٢١-03-09"],
              text.flag_date_shape)
    assert got == ["more", "more", "less", "less", "less", "less"]


def test_blank_and_null_non_dates(spark):
    assert run(spark, ["2021-03-09 x", "a\nb", None, "x\n2021-03-09"],
               text.blank_non_date) == ["2021-03-09 x", "", None, ""]
    assert run(spark, ["2021-03-09", "09/03/2021", " 2021-03-09", "NULL", "", None],
               text.null_non_date) == ["2021-03-09", None, None, None, None, None]


def test_regex_replace_with_null_replacement_is_null(spark):
    got = run(spark, ["2021-03-09", "x"],
              lambda c: text.regex_replace_by_column(c, F.lit("x"), F.lit(None).cast("string")))
    assert got == [None, None]


def test_epoch_seconds_24_hour(spark):
    got = run(spark, ["2021-03-09 00:00:00", "2021-03-09 12:00:00", "junk", "2021-03-09",
                      "2021-03-09 12:00:00 PM", "2021-02-30 00:00:00", "2021-03-09 24:00:00", None],
              dates.epoch_seconds)
    assert got == [1615248000, 1615291200, None, None, None, None, None, None]


def test_epoch_seconds_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run(spark, ["2021-03-09 00:00:00"], dates.epoch_seconds) == [1615248000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_part_sum(spark):
    got = run(spark, ["2021-03-09 14:05:00", "2021-02-30", "09/03/2021", None, " 2021-03-09",
                      "2021--09", "2021-3-9", "2147483647-1", "\t2021-03-09"],
              numbers.date_part_sum)
    assert got == [2033, 2053, None, None, None, None, 2033, None, 2033]


def test_format_date_lenient(spark):
    got = run(spark, ["2023-3-9", "2023-03-09 10:00:00", "09/03/2023", "2023-02-30", "2023",
                      " 2023-03-09\t", "2023-03-09T08", "2023-03", None],
              lambda c: dates.format_date(c, "MM/dd/yyyy"))
    assert got == ["03/09/2023", "03/09/2023", None, None, None, "03/09/2023", "03/09/2023", None,
                   None]


def test_is_iso_date(spark):
    got = run(spark, ["2024-02-29", "2023-02-29", "2023-2-09", "2023-02-09 ", None],
              dates.is_iso_date)
    assert got == [True, False, False, False, False]


def test_parse_amount(spark):
    got = run(spark, ["12.00", "-1.5", "1,234.50", "USD 12.00", "", None, "12.345", "7", "12.00\n"],
              numbers.parse_amount)
    assert [None if g is None else float(g) for g in got] == [12.0, -1.5, None, None, None, None,
                                                              None, 7.0, None]


def test_line_checks(spark):
    # made-up invoice fields for the test
    rows = [("2023-01-02", "5", "1234567890", "1", "ABCDE-01234"),
            ("2023-02-30", "0", "12345678901", "01", "abcde-01234"),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "accounting_date string, quantity string, invoice_id string, "
                                     "invoice_line_number string, erp_commodity_id string")
    got = [r[0] for r in df.select(checks.line_check_failures()).collect()]
    assert got[0] == []
    assert got[1] == list(checks.LINE_CHECKS)
    assert got[2] == list(checks.LINE_CHECKS)


def test_canonical_forms(spark):
    assert run(spark, [" abcde01234 ", "ABCDE-01234", "MISC", "AB-CD-E", None, "abcde-01234"],
               checks.canonical_commodity) == ["ABCDE-01234", "ABCDE-01234", None, None, None,
                                               "ABCDE-01234"]
    assert run(spark, ["  San\t José ", "OSLO", None], checks.canonical_city) == \
        ["san josé", "oslo", None]


def test_cast_int_cuts_long_fractions(spark):
    values = {"0.9999999999999999999": 0, "-1.99999999999999999999": -1, "1.5": 1, "12e1": 120}
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert {r.t: r.n for r in df.select("t", numbers.cast_int("t").alias("n")).collect()} == values


def test_short_and_long_digits_read_alike(spark):
    rows = [("7", 7), ("000000007", 7), ("0000000007", 7), ("999999999", 999999999), ("2147483647", 2147483647),
            ("2147483648", None), ("7\n", 7), ("", None), (None, None)]
    found = spark.createDataFrame(rows, "text string, want int").select(numbers.cast_int("text").alias("got"), "want").collect()
    assert [r["got"] for r in found] == [r["want"] for r in found]
