"""Rule-driven mapping jobs: single commands, named rule sets, rule checks,
routing reports and the end-to-end route-and-map job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.operators import rules as R
from mapwright.operators.lines import distinct_lines
from mapwright.operators.routing import file_stem, route_files as route_files_op, winning_routes
from mapwright.session import job_dir
from mapwright.sources import csv as csv_io
from mapwright.sources.tables import (
    LINE_KEY, file_routes, invoice_lines, landed_files, rule_mappings, shipments,
)


def _single_rule(spark, base_dir, rule: R.Rule, value_name: str = "value") -> DataFrame:
    lines = invoice_lines(spark, base_dir)
    lines = distinct_lines(lines, R.referenced_columns([rule], lines.columns))
    long = R.apply_rules_long(lines, [rule], LINE_KEY)
    return long.select(*LINE_KEY, F.col("value").alias(value_name))


def rule_direct_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """DirectMap: copy the accounting date."""
    return _single_rule(spark, base_dir, R.Rule("value", "accounting_date", "DirectMap",
                                                "accounting_date"))


def rule_static_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """StaticValue: the whole logic text, pipes included."""
    return _single_rule(spark, base_dir, R.Rule("value", None, "StaticValue", "ERP|EU"))


def rule_add_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """AddPrefix: 'INV-' before the invoice id."""
    return _single_rule(spark, base_dir, R.Rule("value", "invoice_id", "AddPrefix", "invoice_id|INV-"))


def rule_null_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """NullColumn: an all-NULL text column."""
    return _single_rule(spark, base_dir, R.Rule("value", None, "NullColumn", "null"))


def rule_substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Substring: the first four characters of the accounting date."""
    return _single_rule(spark, base_dir, R.Rule("value", "accounting_date", "Substring",
                                                "accounting_date|0|4"))


def rule_add_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """AddSuffix: '-S' after the commodity code."""
    return _single_rule(spark, base_dir, R.Rule("value", "erp_commodity_id", "AddSuffix",
                                                "erp_commodity_id|-S"))


def rule_change_date_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """ChangeDateFormat: yyyy-MM-dd reprinted as dd-MM-yyyy."""
    return _single_rule(spark, base_dir, R.Rule("value", "accounting_date", "ChangeDateFormat",
                                                "accounting_date|yyyy-MM-dd|dd-MM-yyyy"))


def rule_prefix_if_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """AddPrefixIfNotNull: 'CMD-' before a non-empty commodity code."""
    return _single_rule(spark, base_dir, R.Rule("value", "erp_commodity_id", "AddPrefixIfNotNull",
                                                "CMD-"))


def rule_if_eq_else(spark: SparkSession, base_dir: str) -> DataFrame:
    """IfEqValueThenColElseCol: the ship mode where it is 'AIR', else the city."""
    return _single_rule(spark, base_dir, R.Rule("value", "ship_mode", "IfEqValueThenColElseCol",
                                                "ship_mode|AIR|city"))


def rule_fill_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """FillNull: missing amounts become '0.00', in place."""
    return _single_rule(spark, base_dir, R.Rule("amount", "amount", "FillNull", "0.00|amount"),
                        value_name="amount")


def rule_if_null_then_col(spark: SparkSession, base_dir: str) -> DataFrame:
    """IfNullThenCol: the city, or the ship mode where the city is NULL."""
    return _single_rule(spark, base_dir, R.Rule("value", "city", "IfNullThenCol", "city|ship_mode"))


RULE_DIRECT_MAP_SQL = "SELECT DISTINCT file_name, line_no, accounting_date AS value FROM invoice_lines"
RULE_STATIC_VALUE_SQL = "SELECT DISTINCT file_name, line_no, 'ERP|EU' AS value FROM invoice_lines"
RULE_ADD_PREFIX_SQL = "SELECT DISTINCT file_name, line_no, 'INV-' || invoice_id AS value FROM invoice_lines"
RULE_NULL_COLUMN_SQL = "SELECT DISTINCT file_name, line_no, NULL::VARCHAR AS value FROM invoice_lines"
RULE_SUBSTRING_SQL = ("SELECT DISTINCT file_name, line_no, substring(accounting_date, 1, 4) AS value "
                      "FROM invoice_lines")
RULE_ADD_SUFFIX_SQL = ("SELECT DISTINCT file_name, line_no, erp_commodity_id || '-S' AS value "
                       "FROM invoice_lines")
RULE_PREFIX_IF_NOT_NULL_SQL = """
SELECT DISTINCT file_name, line_no,
       CASE WHEN erp_commodity_id = '' THEN '' ELSE 'CMD-' || erp_commodity_id END AS value
FROM invoice_lines
"""
RULE_IF_EQ_ELSE_SQL = """
SELECT DISTINCT file_name, line_no,
       CASE WHEN ship_mode = 'AIR' THEN ship_mode ELSE city END AS value
FROM invoice_lines
"""
RULE_FILL_NULL_SQL = ("SELECT DISTINCT file_name, line_no, coalesce(amount, '0.00') AS amount "
                      "FROM invoice_lines")
RULE_IF_NULL_THEN_COL_SQL = ("SELECT DISTINCT file_name, line_no, coalesce(city, ship_mode) AS value "
                             "FROM invoice_lines")
RULE_CHANGE_DATE_FORMAT_SQL = r"""
SELECT DISTINCT file_name, line_no,
       CASE WHEN regexp_full_match(accounting_date, '\d{4}-\d{2}-\d{2}')
            THEN strftime(try_strptime(accounting_date, '%Y-%m-%d'), '%d-%m-%Y') END AS value
FROM invoice_lines
"""


# The eight built-in derivation rules of the fixed mapping job, in order.
FIXED_RULES = [
    R.Rule("direct_map_column", "accounting_date", "DirectMap", "accounting_date", seq=1),
    R.Rule("static_value_column", None, "StaticValue", "ERP", seq=2),
    R.Rule("add_prefix_column", "accounting_date", "AddPrefix", "accounting_date|myPrefix", seq=3),
    R.Rule("null_column", None, "NullColumn", "null", seq=4),
    R.Rule("substring_column", "accounting_date", "Substring", "accounting_date|0|4", seq=5),
    R.Rule("change_date_column", "accounting_date", "ChangeDateFormat",
           "accounting_date|yyyy-MM-dd|dd-MM-yyyy", seq=6),
    R.Rule("add_prefix_if_not_null", "erp_commodity_id", "AddPrefixIfNotNull", "PREFIX123-", seq=7),
    R.Rule("amount", "amount", "FillNull", "0.00|amount", seq=8),
]


def map_invoices_fixed_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Apply the eight built-in rules to every stored line and export CSV.

    Row count is unchanged.  The mapped lines are written as CSV with a
    header to ``out_dir`` (a fresh folder below the shared folder by
    default); the mapped DataFrame is returned.
    """
    mapped = R.apply_rules(invoice_lines(spark, base_dir), FIXED_RULES)
    out_dir = out_dir or os.path.join(job_dir(spark, "map_invoices_fixed_rules"), "mapped")
    csv_io.csv_sink(csv_io.text_columns(mapped), out_dir)
    return mapped


MAP_INVOICES_FIXED_RULES_SQL = r"""
SELECT file_name, line_no, loaded_at, accounting_date, quantity, invoice_id, invoice_line_number,
       erp_commodity_id, coalesce(amount, '0.00') AS amount, city, ship_mode,
       accounting_date AS direct_map_column, 'ERP' AS static_value_column,
       'myPrefix' || accounting_date AS add_prefix_column, NULL::VARCHAR AS null_column,
       substring(accounting_date, 1, 4) AS substring_column,
       CASE WHEN regexp_full_match(accounting_date, '\d{4}-\d{2}-\d{2}')
            THEN strftime(try_strptime(accounting_date, '%Y-%m-%d'), '%d-%m-%Y') END AS change_date_column,
       CASE WHEN erp_commodity_id = '' THEN '' ELSE 'PREFIX123-' || erp_commodity_id END
         AS add_prefix_if_not_null
FROM invoice_lines
"""

NAMED_RULESET = "invoice_std"


def apply_named_ruleset(spark: SparkSession, base_dir: str, name: str = NAMED_RULESET) -> DataFrame:
    """Map every distinct line with one named rule set, in long form.

    The set's rules are checked before any line is read; the first invalid
    rule (by seq) fails the job.
    """
    table = invoice_lines(spark, base_dir)
    counted = R.checked_ruleset(rule_mappings(spark, base_dir), name, table.columns)
    lines = distinct_lines(table, R.referenced_columns(counted, table.columns))
    return R.apply_rules_long(lines, counted, LINE_KEY, check=False)


def validate_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule that cannot be applied, one row per reason.

    Each set is checked in seq order against the columns of the table it
    maps plus the outputs of its earlier rules.  A set maps shipments if only
    the stem ``shipments`` routes to it, otherwise invoice lines.
    """
    def names(table: DataFrame):
        return F.array(*[F.lit(c.lower()) for c in table.columns])

    targets = file_routes(spark, base_dir).groupBy(F.lower("transformation").alias("__set")).agg(
        F.every(F.lower("file_config_name") == "shipments").alias("__ships"))
    rules = rule_mappings(spark, base_dir)
    rules = rules.join(targets, F.lower("transformation") == F.col("__set"), "left")
    known = F.when(F.col("__ships"), names(shipments(spark, base_dir))).otherwise(
        names(invoice_lines(spark, base_dir)))
    return R.invalid_rules(rules, known).select("seq", "transformation", "output_column", "command", "reason")


def ruleset_effective_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule set, the rules that take effect after later duplicates win.

    The rule table is small control data; the window runs per rule set.
    """
    from pyspark.sql import Window
    rules = rule_mappings(spark, base_dir).withColumn("ruleset", F.lower("transformation"))
    name = F.lower(F.col("output_column"))
    rules = rules.withColumn("__name", name)
    by_name = Window.partitionBy("ruleset", "__name").orderBy(F.col("seq").desc())
    ranked = (rules.withColumn("__k", F.row_number().over(by_name))
              .withColumn("shadowed", F.count(F.lit(1)).over(Window.partitionBy("ruleset", "__name"))
                          - 1))
    eff = ranked.where(F.col("__k") == 1)
    pos = Window.partitionBy("ruleset").orderBy("seq")
    return eff.select("ruleset", "seq", "output_column", "command", "logic",
                      F.row_number().over(pos).alias("position"),
                      F.col("shadowed").cast("bigint").alias("shadowed"))


def route_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file with its stem and the rule set of its first route."""
    return route_files_op(landed_files(spark, base_dir), file_routes(spark, base_dir)).select(
        "file_path", "stem", "ruleset")


ROUTE_FILES_SQL = """
SELECT f.file_path, s.stem,
       (SELECT arg_min(transformation, seq) FROM file_routes r WHERE lower(r.file_config_name) = s.stem)
         AS ruleset
FROM landed_files f,
     LATERAL (SELECT lower(split_part(regexp_replace(f.file_path, '^.*/', ''), '.', 1)) AS stem) s
"""


def unrouted_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed files no route matches, written to a quarantine table."""
    routed = route_files_op(landed_files(spark, base_dir), file_routes(spark, base_dir))
    unrouted = routed.where(F.col("ruleset").isNull()).select(
        "file_path", "feed", "received_at", "stem", "declared_rows")
    out_dir = out_dir or os.path.join(job_dir(spark, "unrouted_files"), "quarantine")
    unrouted.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def route_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stem seen in the landing area: route, shadowed routes, files, lines."""
    files = (landed_files(spark, base_dir).groupBy(file_stem("file_path").alias("stem"))
             .agg(F.count(F.lit(1)).alias("files")))
    lines = (invoice_lines(spark, base_dir).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(file_stem("file_name").alias("stem")).agg(F.sum("n").alias("lines")))
    routes = winning_routes(file_routes(spark, base_dir))
    rule_counts = (rule_mappings(spark, base_dir)
                   .groupBy(F.lower("transformation").alias("__rs"))
                   .agg(F.count(F.lit(1)).alias("ruleset_rules")))
    out = (files.join(lines, "stem", "left")
           .join(routes, "stem", "left")
           .join(rule_counts, F.lower(F.col("ruleset")) == F.col("__rs"), "left"))
    return out.select(
        "stem", "files",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "ruleset",
        F.coalesce(F.col("routes") - 1, F.lit(0)).cast("bigint").alias("shadowed_routes"),
        F.coalesce("ruleset_rules", F.lit(0)).cast("bigint").alias("ruleset_rules"))


RULESET_EFFECTIVE_RULES_SQL = """
WITH r AS (SELECT *, lower(transformation) AS ruleset, lower(output_column) AS nm FROM rule_mappings),
k AS (SELECT *, row_number() OVER (PARTITION BY ruleset, nm ORDER BY seq DESC) AS k,
             count(*) OVER (PARTITION BY ruleset, nm) - 1 AS shadowed FROM r)
SELECT ruleset, seq, output_column, command, logic,
       CAST(row_number() OVER (PARTITION BY ruleset ORDER BY seq) AS INTEGER) AS position,
       CAST(shadowed AS BIGINT) AS shadowed
FROM k WHERE k = 1
"""

_STEM_SQL = "lower(split_part(regexp_replace({0}, '^.*/', ''), '.', 1))"

UNROUTED_FILES_SQL = f"""
SELECT file_path, feed, received_at, {_STEM_SQL.format("file_path")} AS stem, declared_rows
FROM landed_files
WHERE {_STEM_SQL.format("file_path")} NOT IN (SELECT lower(file_config_name) FROM file_routes)
"""

ROUTE_COVERAGE_SQL = f"""
WITH f AS (SELECT {_STEM_SQL.format("file_path")} AS stem, count(*) AS files FROM landed_files GROUP BY 1),
l AS (SELECT {_STEM_SQL.format("file_name")} AS stem, count(*) AS lines FROM invoice_lines GROUP BY 1),
r AS (SELECT lower(file_config_name) AS stem, arg_min(transformation, seq) AS ruleset, count(*) AS n
      FROM file_routes GROUP BY 1),
m AS (SELECT lower(transformation) AS rs, count(*) AS n FROM rule_mappings GROUP BY 1)
SELECT f.stem, f.files, coalesce(l.lines, 0)::BIGINT AS lines, r.ruleset,
       coalesce(r.n - 1, 0)::BIGINT AS shadowed_routes, coalesce(m.n, 0)::BIGINT AS ruleset_rules
FROM f LEFT JOIN l USING (stem) LEFT JOIN r USING (stem) LEFT JOIN m ON m.rs = lower(r.ruleset)
"""

APPLY_NAMED_RULESET_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM invoice_lines),
v AS (SELECT file_name, line_no,
        accounting_date AS src_date, 'ERP|EU' AS source_system, 'INV-' || invoice_id AS invoice_ref,
        NULL::VARCHAR AS blank_col, substring(accounting_date, 1, 4) AS period_year,
        CASE WHEN regexp_full_match(accounting_date, '\d{4}-\d{2}-\d{2}')
             THEN strftime(try_strptime(accounting_date, '%Y-%m-%d'), '%d-%m-%Y') END AS date_dmy,
        CASE WHEN erp_commodity_id = '' THEN '' ELSE 'CMD-' || erp_commodity_id END AS commodity_ref,
        coalesce(amount, '0.00') AS amount, 'INV-' || invoice_id || '-L' AS line_key,
        CASE WHEN ship_mode = 'AIR' THEN ship_mode ELSE city END AS mode_or_city,
        coalesce(city, ship_mode) AS city_or_mode, substring(accounting_date, 6, 3) AS period_month
      FROM d)
SELECT file_name, line_no, output_column, value FROM v
UNPIVOT INCLUDE NULLS (value FOR output_column IN (src_date, source_system, invoice_ref, blank_col,
  period_year, date_dmy, commodity_ref, amount, line_key, mode_or_city, city_or_mode, period_month))
"""
