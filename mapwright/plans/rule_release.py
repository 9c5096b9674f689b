"""Dry run of a new rule file: what would change if it went live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.operators import rules as R
from mapwright.operators.lines import distinct_lines_in_place
from mapwright.plans.route_and_map import routing_plan, tag_lines
from mapwright.sources.csv import control_table
from mapwright.sources.tables import LINE_KEY, file_routes, invoice_lines, read_table, rule_mappings

RULE_COLUMNS = ["transformation", "output_column", "dependent_column", "command", "logic"]


def _final_text(compiled: R.CompiledRules, name: str) -> Column:
    """The text of a column after mapping; NULL if the table does not have it."""
    found = {column.lower(): value for column, value in compiled.columns}
    return found.get(name, F.lit(None)).cast("string")


def release_impact(lines: DataFrame, routes: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the lines whose mapped values differ between two versions of the rules.

    Returns one row per rule set that lines are routed to and column that either
    version writes: ``ruleset``, ``output_column``, ``lines``, ``changed`` and
    ``status`` ``ok``.  A set with a rule that cannot be applied gives one row that
    says which version is invalid; a set without rules in both gives none.
    """
    columns, schema = lines.columns, lines.schema
    plans = [routing_plan(routes, version, columns) for version in (old, new)]
    bad_old, bad_new = ({row["__set"] for row in plan.routes.where("status = 'bad_rules'").select("__set")
                         .distinct().collect()} for plan in plans)
    rules = [rule for plan in plans for found in plan.rules.values() for rule in found]
    written = {rule.output_column.lower() for rule in rules}
    needed = {*LINE_KEY, *R.referenced_columns(rules, columns), *[c for c in columns if c.lower() in written]}
    cases = F.when(F.lit(False), F.array(F.struct(
        F.lit("").alias("output_column"), F.lit(False).alias("changed"), F.lit("").alias("status"))))
    for ruleset in sorted(bad_old | bad_new):
        status = ("both_invalid" if ruleset in bad_old & bad_new
                  else "old_invalid" if ruleset in bad_old else "new_invalid")
        cases = cases.when(F.col("__set") == ruleset, F.array(F.struct(
            F.lit(None).cast("string").alias("output_column"), F.lit(None).cast("boolean").alias("changed"),
            F.lit(status).alias("status"))))
    for ruleset in sorted({*plans[0].rules, *plans[1].rules} - bad_old - bad_new):
        before, after = (R.compile_rules(plan.rules.get(ruleset, []), schema) for plan in plans)
        outputs = sorted({name.lower() for version in (before, after) for name, _ in version.outputs})
        if outputs:
            cases = cases.when(F.col("__set") == ruleset, F.array(*[F.struct(
                F.lit(name).alias("output_column"),
                (~_final_text(before, name).eqNullSafe(_final_text(after, name))).alias("changed"),
                F.lit("ok").alias("status")) for name in outputs]))
    tagged = tag_lines(distinct_lines_in_place(lines, [c for c in columns if c in needed]), plans[0])
    return (tagged.select(F.col("__set").alias("ruleset"), F.inline(cases))
            .groupBy("ruleset", "output_column", "status")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("changed").cast("bigint")).alias("changed"))
            .select("ruleset", "output_column", "lines", "changed", "status"))


def rule_release_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the rule table in use with the next release of its control file."""
    release = control_table(read_table(spark, base_dir, "control_csv"), "mappings.csv", RULE_COLUMNS)
    return release_impact(invoice_lines(spark, base_dir), file_routes(spark, base_dir),
                          rule_mappings(spark, base_dir), release)
