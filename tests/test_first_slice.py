from mapwright.plans import invoice_reports
from tests.oracle import assert_same


def test_monthly_quantity_matches_sql(spark, small_dir):
    df = invoice_reports.monthly_quantity(spark, small_dir)
    assert_same(df, small_dir, invoice_reports.MONTHLY_QUANTITY_SQL)


def test_monthly_quantity_on_odd_rows(spark, odd_dir):
    df = invoice_reports.monthly_quantity(spark, odd_dir)
    assert_same(df, odd_dir, invoice_reports.MONTHLY_QUANTITY_SQL)
