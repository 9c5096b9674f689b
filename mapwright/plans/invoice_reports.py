"""Aggregated reports over invoice lines: monthly totals, per-file quality,
profiles, normalisation reports and outliers.

Aggregations group with a map-side partial aggregate, so a hot commodity code
or a huge file is combined on every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwright.functions import checks, dates, numbers, text
from mapwright.operators import aggregates as A
from mapwright.operators.lines import distinct_lines
from mapwright.plans.sql_fragments import WS, amount as amount_sql, iso_date_ok, qty
from mapwright.sources.tables import invoice_lines

# Month rule of the standard rule set: two characters from the 6th.
MONTH_POSITION, MONTH_LENGTH = 6, 2


def monthly_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per month, the month taken by the rule-table substring rule."""
    from mapwright.operators.rules import Rule, rule_column
    month_rule = Rule(output_column="month", dependent_column="accounting_date",
                      command="Substring",
                      logic=f"accounting_date|{MONTH_POSITION}|{MONTH_LENGTH}")
    lines = invoice_lines(spark, base_dir)
    return A.group_sum(lines.select(rule_column(month_rule).alias("month"),
                                    numbers.cast_int("quantity").alias("qty")),
                       ["month"], F.col("qty").cast("bigint"), "quantity_sum")


MONTHLY_QUANTITY_SQL = r"""
SELECT substring(accounting_date, 6, 2) AS month,
       CAST(sum(CASE WHEN regexp_full_match(quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(trunc(try_cast(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                                         AS DECIMAL(38, 18))) AS INTEGER) END) AS BIGINT) AS quantity_sum
FROM invoice_lines GROUP BY 1
"""


def quantity_by_line_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total quantity per raw invoice line number text."""
    lines = invoice_lines(spark, base_dir)
    return A.group_sum(lines, ["invoice_line_number"],
                       numbers.cast_int("quantity").cast("bigint"), "Sum")


QUANTITY_BY_LINE_NUMBER_SQL = f"""
SELECT invoice_line_number, CAST(sum({qty("quantity")}) AS BIGINT) AS "Sum"
FROM invoice_lines GROUP BY 1
"""


def commodity_distinct_per_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct commodity codes per raw ship mode."""
    return A.group_count_distinct(invoice_lines(spark, base_dir), ["ship_mode"], "erp_commodity_id")


COMMODITY_DISTINCT_PER_MODE_SQL = """
SELECT ship_mode, count(DISTINCT erp_commodity_id) AS n FROM invoice_lines GROUP BY 1
"""


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: NULL, empty and blank counts over all rows."""
    return A.column_null_profile(invoice_lines(spark, base_dir))


def column_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    return A.column_distinct_counts(invoice_lines(spark, base_dir))


def unknown_city_share_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, the share of lines whose city says unknown."""
    lines = distinct_lines(invoice_lines(spark, base_dir), ["city"])
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(checks.says_unknown("city")).alias("unknown_lines"))
            .withColumn("share", F.col("unknown_lines") / F.col("lines")))


UNKNOWN_CITY_SHARE_BY_FILE_SQL = """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(city, '(?i)unknown')) AS unknown_lines,
       count(*) FILTER (WHERE regexp_matches(city, '(?i)unknown')) / count(*) AS share
FROM (SELECT DISTINCT file_name, line_no, city FROM invoice_lines) GROUP BY 1
"""


def date_shape_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, accounting dates that look like dates, do not, or are missing."""
    lines = distinct_lines(invoice_lines(spark, base_dir), ["accounting_date"])
    d = F.col("accounting_date")
    shape = text.flag_date_shape(d)
    return (lines.groupBy("file_name")
            .agg(F.count_if(d.isNull()).alias("null_lines"),
                 F.count_if(d.isNotNull() & (shape == "more")).alias("more_lines"),
                 F.count_if(d.isNotNull() & (shape == "less")).alias("less_lines"),
                 F.count_if(dates.is_iso_date(d)).alias("valid_lines")))


DATE_SHAPE_BY_FILE_SQL = f"""
SELECT file_name,
       count(*) FILTER (WHERE accounting_date IS NULL) AS null_lines,
       count(*) FILTER (WHERE accounting_date IS NOT NULL
                        AND regexp_matches(accounting_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|NULL')) AS more_lines,
       count(*) FILTER (WHERE accounting_date IS NOT NULL
                        AND NOT regexp_matches(accounting_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|NULL')) AS less_lines,
       count(*) FILTER (WHERE {iso_date_ok("accounting_date")}) AS valid_lines
FROM (SELECT DISTINCT file_name, line_no, accounting_date FROM invoice_lines) GROUP BY 1
"""


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines loaded more than thirty days after their accounting date."""
    lines = distinct_lines(invoice_lines(spark, base_dir), ["accounting_date", "loaded_at"])
    days_late = F.datediff(F.to_date("loaded_at"), dates.iso_date("accounting_date"))
    return (lines.select("file_name", "line_no", "accounting_date", "loaded_at",
                         days_late.alias("days_late"))
            .where(F.col("days_late") > 30))


LATE_LINE_REPORT_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT file_name, line_no, accounting_date, loaded_at,
         CAST(date_diff('day', CAST(try_strptime(accounting_date, '%Y-%m-%d') AS DATE),
                        CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
  FROM invoice_lines WHERE {iso_date_ok("accounting_date")})
WHERE days_late > 30
"""


def _valid_month_lines(spark, base_dir, columns):
    lines = distinct_lines(invoice_lines(spark, base_dir), ["accounting_date", *columns])
    return (lines.where(dates.is_iso_date("accounting_date"))
            .withColumn("month", F.substring("accounting_date", 1, 7)))


def monthly_amount_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly amount after filling missing amounts with 0.00."""
    lines = _valid_month_lines(spark, base_dir, ["amount"])
    filled = F.coalesce(F.col("amount"), F.lit("0.00"))
    return (lines.groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("amount").isNull()).alias("filled_lines"),
                 F.sum(numbers.parse_amount(filled)).try_cast("decimal(18,2)").alias("amount_total")))


MONTHLY_AMOUNT_FILLED_SQL = f"""
SELECT substring(accounting_date, 1, 7) AS month, count(*) AS lines,
       count(*) FILTER (WHERE amount IS NULL) AS filled_lines,
       CAST(sum({amount_sql("coalesce(amount, '0.00')")}) AS DECIMAL(18, 2)) AS amount_total
FROM (SELECT DISTINCT file_name, line_no, accounting_date, amount FROM invoice_lines)
WHERE {iso_date_ok("accounting_date")} GROUP BY 1
"""


def monthly_quantity_by_commodity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per month and raw commodity code over distinct lines."""
    lines = _valid_month_lines(spark, base_dir, ["erp_commodity_id", "quantity"])
    return (lines.where(F.col("erp_commodity_id").isNotNull())
            .groupBy("month", F.col("erp_commodity_id").alias("commodity"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(numbers.cast_int("quantity")).cast("bigint").alias("total_qty")))


MONTHLY_QUANTITY_BY_COMMODITY_SQL = f"""
SELECT substring(accounting_date, 1, 7) AS month, erp_commodity_id AS commodity, count(*) AS lines,
       CAST(sum({qty("quantity")}) AS BIGINT) AS total_qty
FROM (SELECT DISTINCT file_name, line_no, accounting_date, erp_commodity_id, quantity FROM invoice_lines)
WHERE {iso_date_ok("accounting_date")} AND erp_commodity_id IS NOT NULL GROUP BY 1, 2
"""

TOP_N_COMMODITIES = 10


def top_commodities_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten commodity codes with the highest quantity in each month.

    ``row_number() <= 10`` lets Spark insert a group limit on both sides of
    the shuffle, so each map task forwards at most ten codes per month.
    """
    totals = monthly_quantity_by_commodity(spark, base_dir).where(F.col("total_qty").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("total_qty").desc(), F.col("commodity").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= TOP_N_COMMODITIES)
            .select("month", "rank", "commodity", "total_qty"))


TOP_COMMODITIES_BY_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, commodity, total_qty FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_qty DESC, commodity COLLATE "C" ASC) AS rank
  FROM (""" + MONTHLY_QUANTITY_BY_COMMODITY_SQL + """) WHERE total_qty IS NOT NULL)
WHERE rank <= 10
"""


def city_normalization_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How raw city spellings collapse under the canonical form."""
    lines = invoice_lines(spark, base_dir).where(F.col("city").isNotNull())
    per_city = (lines.groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
                .withColumn("canonical", checks.canonical_city("city")))
    w = Window.partitionBy("canonical")
    return per_city.select("city", "canonical", "lines",
                           F.count(F.lit(1)).over(w).alias("spellings"))


CITY_NORMALIZATION_REPORT_SQL = f"""
SELECT city, canonical, lines, count(*) OVER (PARTITION BY canonical) AS spellings FROM (
  SELECT city, lower(trim(regexp_replace(city, '{WS}+', ' ', 'g'), ' ')) AS canonical, count(*) AS lines
  FROM invoice_lines WHERE city IS NOT NULL GROUP BY city)
"""


def commodity_code_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical commodity codes with the lines and raw spellings behind them."""
    per_raw = (invoice_lines(spark, base_dir).groupBy("erp_commodity_id")
               .agg(F.count(F.lit(1)).alias("lines"))
               .withColumn("code", checks.canonical_commodity("erp_commodity_id"))
               .where(F.col("code").isNotNull()))
    return (per_raw.groupBy("code")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("spellings")))


COMMODITY_CODE_NORMALIZATION_SQL = f"""
WITH c AS (
  SELECT erp_commodity_id, count(*) AS n,
         regexp_replace(translate(trim(erp_commodity_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                        '^([A-Z]{{5}})([0-9]{{5}})$', '\\1-\\2') AS code
  FROM invoice_lines GROUP BY 1)
SELECT code, sum(n)::BIGINT AS lines, count(*) AS spellings FROM c
WHERE regexp_full_match(code, '[A-Z]{{5}}-[0-9]{{5}}') GROUP BY 1
"""

OUTLIER_MIN_LINES = 20
OUTLIER_FACTOR = 10


def quantity_outliers_by_commodity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose quantity is more than ten times their commodity's lower median.

    The median is exact (``percentile_disc``), computed from per-value counts
    that combine map-side, so a hot commodity needs no gathering of its rows.
    """
    lines = (distinct_lines(invoice_lines(spark, base_dir), ["erp_commodity_id", "quantity"])
             .select("file_name", "line_no", F.col("erp_commodity_id").alias("commodity"),
                     numbers.cast_int("quantity").alias("qty"))
             .where(F.col("commodity").isNotNull() & F.col("qty").isNotNull()))
    medians = (lines.groupBy("commodity")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY qty)").alias("median_qty"))
               .where(F.col("n") >= OUTLIER_MIN_LINES)
               .select("commodity", F.col("median_qty").cast("int").alias("median_qty")))
    return (lines.join(medians, "commodity")
            .where(F.col("qty") > F.col("median_qty").cast("bigint") * OUTLIER_FACTOR)
            .select("file_name", "line_no", "commodity", "qty", "median_qty"))


QUANTITY_OUTLIERS_BY_COMMODITY_SQL = f"""
WITH l AS (SELECT file_name, line_no, erp_commodity_id AS commodity, {qty("quantity")} AS qty
           FROM (SELECT DISTINCT file_name, line_no, erp_commodity_id, quantity FROM invoice_lines)),
k AS (SELECT * FROM l WHERE commodity IS NOT NULL AND qty IS NOT NULL),
m AS (SELECT commodity, CAST(quantile_disc(qty, 0.5) AS INTEGER) AS median_qty FROM k
      GROUP BY 1 HAVING count(*) >= 20)
SELECT file_name, line_no, commodity, qty, median_qty FROM k JOIN m USING (commodity)
WHERE qty > 10 * median_qty
"""


REVIEW_SAMPLE_SIZE = 5
REVIEW_SAMPLE_SEED = 17


def review_sample_per_file(spark: SparkSession, base_dir: str, k: int = REVIEW_SAMPLE_SIZE,
                           seed: int = REVIEW_SAMPLE_SEED) -> DataFrame:
    """A seeded sample of ``k`` distinct lines from every file.

    Lines are ranked by a seeded hash of their key, so the choice does not
    depend on where rows are stored.  Each file's lines are dealt into a few groups;
    ``k`` lines are no higher than the ``k``-th lowest of the groups' lowest hashes, so
    only lines up to there are ranked and no task sorts whole files.  ``dense_rank``
    gives copies of a line the same rank.
    """
    lines = invoice_lines(spark, base_dir)
    h = F.xxhash64(F.lit(seed), "file_name", "line_no")
    lowest = lines.groupBy("file_name", F.pmod(h, F.lit(4 * k)).alias("__group")).agg(F.min(h).alias("__h"))
    limits = lowest.groupBy(F.col("file_name").alias("__file")).agg(
        F.get(F.sort_array(F.collect_list("__h")), F.lit(k - 1)).alias("__limit"))
    near = lines.join(F.broadcast(limits), F.col("file_name").eqNullSafe(F.col("__file"))).where(
        F.col("__limit").isNull() | (h <= F.col("__limit"))).select(*lines.columns)
    w = Window.partitionBy("file_name").orderBy(h, F.col("line_no"))
    picked = near.withColumn("__r", F.dense_rank().over(w)).where(F.col("__r") <= k)
    return picked.drop("__r").dropDuplicates(["file_name", "line_no"])


def approx_distinct_commodities_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct commodity codes per month (1% target error)."""
    lines = invoice_lines(spark, base_dir).where(dates.is_iso_date("accounting_date"))
    return (lines.groupBy(F.substring("accounting_date", 1, 7).alias("month"))
            .agg(F.approx_count_distinct("erp_commodity_id", 0.01).alias("distinct_est")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_quantity_quantiles_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of quantity per raw ship mode.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across tasks.
    """
    lines = (distinct_lines(invoice_lines(spark, base_dir), ["ship_mode", "quantity"])
             .select("ship_mode", numbers.cast_int("quantity").alias("qty"))
             .where(F.col("qty").isNotNull()))
    q = F.percentile_approx("qty", list(QUANTILES), 10000)
    return (lines.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("ship_mode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


HEAVY_SHARE = 0.01


def approx_heavy_commodities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commodity codes carrying at least 1% of all distinct lines.

    Counts per code combine map-side.  The total is a scalar subquery over
    the same per-code aggregate, so Spark reuses its shuffle instead of
    reading the lines twice, and no single task sees every code.
    """
    lines = distinct_lines(invoice_lines(spark, base_dir), ["erp_commodity_id"])
    per_code = lines.groupBy(F.col("erp_commodity_id").alias("commodity")).agg(
        F.count(F.lit(1)).alias("lines_est"))
    n_lines = per_code.agg(F.sum("lines_est")).scalar()
    # The NULL-code test reads the aggregated count too, so the optimizer
    # cannot push it below the aggregate; both branches then plan the same
    # shuffle and Spark runs it once.
    counted = F.when(F.col("commodity").isNotNull(), F.col("lines_est"))
    return (per_code.where(counted >= n_lines * HEAVY_SHARE)
            .select("commodity", "lines_est"))


COLUMN_NULL_PROFILE_SQL = """
SELECT column_name, total, nulls, empties, blanks FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS o, '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = '') AS empties, "
       f"count(*) FILTER (WHERE regexp_full_match({c}, '{WS}+')) AS blanks"
       if t == "s" else "0::BIGINT AS empties, 0::BIGINT AS blanks")
    + " FROM invoice_lines"
    for i, (c, t) in enumerate([("file_name", "s"), ("line_no", "n"), ("loaded_at", "n"),
                                ("accounting_date", "s"), ("quantity", "s"), ("invoice_id", "s"),
                                ("invoice_line_number", "s"), ("erp_commodity_id", "s"),
                                ("amount", "s"), ("city", "s"), ("ship_mode", "s")])) + ") ORDER BY o"

COLUMN_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM invoice_lines"
    for c in ["file_name", "line_no", "loaded_at", "accounting_date", "quantity", "invoice_id",
              "invoice_line_number", "erp_commodity_id", "amount", "city", "ship_mode"])
