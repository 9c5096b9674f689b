"""Rule-driven column mapping.

A rule derives one output column with one of eleven commands.  Its ``logic``
field holds the command's arguments separated by ``|`` (empty pieces kept).
Rules of a set apply in ``seq`` order and each sees the results of earlier
rules; when two rules write the same name (ignoring case) only the one with
the highest ``seq`` takes effect, at its own position.

Rules are small control data: they are collected to the driver, checked, and
compiled into one projection of native column expressions.  Applying a rule
set never shuffles and never calls Python per row.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwright.functions import dates


@dataclass(frozen=True)
class CommandSpec:
    """How a command reads its ``logic`` pieces."""

    arity: int                       # pieces it needs
    columns: tuple[int, ...] = ()    # pieces naming input columns
    numbers: tuple[int, ...] = ()    # pieces that must be integers
    reads_dependent: bool = False    # reads ``dependent_column``


# The eleven rule commands.
COMMANDS: dict[str, CommandSpec] = {
    "DirectMap": CommandSpec(1, (0,)),
    "StaticValue": CommandSpec(0),
    "AddPrefix": CommandSpec(2, (0,)),
    "NullColumn": CommandSpec(0),
    "Substring": CommandSpec(3, (0,), (1, 2)),
    "AddSuffix": CommandSpec(2, (0,)),
    "ChangeDateFormat": CommandSpec(3, (0,)),
    "AddPrefixIfNotNull": CommandSpec(0, reads_dependent=True),
    "IfEqValueThenColElseCol": CommandSpec(3, (0, 2)),
    "FillNull": CommandSpec(2),
    "IfNullThenCol": CommandSpec(2, (0, 1)),
}

# Reasons a rule cannot be applied, in reporting order.
REASONS = ("unknown_command", "too_few_arguments", "bad_number", "unknown_column")

_INTEGER = re.compile(r"\s*[+-]?\d+\s*")


@dataclass(frozen=True)
class Rule:
    """One derivation rule."""

    output_column: str
    dependent_column: str | None
    command: str
    logic: str | None
    seq: int | None = None
    transformation: str | None = None

    @property
    def args(self) -> list[str]:
        return ("" if self.logic is None else self.logic).split("|")

    def describe(self) -> str:
        where = f"seq {self.seq}" if self.seq is not None else "rule"
        return f"{where} ({self.command} -> {self.output_column!r}, logic {self.logic!r})"


class RuleError(ValueError):
    """A rule set contains a rule that cannot be applied."""


def rule_problems(rule: Rule, known: Iterable[str]) -> list[str]:
    """Reasons ``rule`` cannot be applied given the known column names.

    ``known`` holds lower-cased names: the input columns and the outputs of
    earlier rules.  A FillNull on an absent column is valid (it is skipped).
    """
    spec = COMMANDS.get(rule.command)
    if spec is None:
        return ["unknown_command"]
    known = set(known)
    args = rule.args
    reasons = []
    if len(args) < spec.arity:
        reasons.append("too_few_arguments")
    if any(i < len(args) and not _INTEGER.fullmatch(args[i]) for i in spec.numbers):
        reasons.append("bad_number")
    missing = [args[i] for i in spec.columns if i < len(args) and args[i].lower() not in known]
    if spec.reads_dependent and (rule.dependent_column is None
                                 or rule.dependent_column.lower() not in known):
        missing.append(rule.dependent_column)
    if missing:
        reasons.append("unknown_column")
    return reasons


def check_rules(rules: list[Rule], input_columns: Iterable[str]) -> list[tuple[Rule, str]]:
    """All problems of a rule list, each rule seeing the outputs of earlier ones."""
    known = {c.lower() for c in input_columns}
    problems = []
    for rule in rules:
        problems += [(rule, r) for r in rule_problems(rule, known)]
        if rule.command != "FillNull":
            known.add(rule.output_column.lower())
    return problems


def effective_rules(rules: list[Rule]) -> list[Rule]:
    """Drop rules overridden by a later rule with the same output column
    (ignoring case).

    ``rules`` must be in ``seq`` order; the survivors keep that order.
    """
    last = {r.output_column.lower(): i for i, r in enumerate(rules)}
    return [r for i, r in enumerate(rules) if last[r.output_column.lower()] == i]


def referenced_columns(rules: list[Rule], columns) -> list[str]:
    """The input columns (of ``columns``) that ``rules`` read or fill, in
    table order.  Names compare ignoring case."""
    wanted = set()
    for rule in rules:
        spec = COMMANDS.get(rule.command)
        if spec is None:
            continue
        args = rule.args
        wanted.update(args[i].lower() for i in spec.columns if i < len(args))
        if spec.reads_dependent and rule.dependent_column:
            wanted.add(rule.dependent_column.lower())
        if rule.command == "FillNull" and len(args) >= 2:
            wanted.add(args[1].lower())
    return [c for c in columns if c.lower() in wanted]


def _ref(env: dict, name: str) -> Column:
    return env[name.lower()][1]


def _substring_bounds(position: int, length: int) -> tuple[int, int]:
    """The same stretch of any text with both numbers in the 32-bit range."""
    most = (1 << 31) - 1
    if position < -most:
        position, length = -most, length + position + most
    return min(position, most), max(-most, min(length, most))


def rule_column(rule: Rule, env: dict | None = None) -> Column:
    """The column expression of one rule (FillNull excepted).

    ``env`` maps lower-cased names to ``(name, Column)`` for columns that
    earlier rules produced; other names resolve to input columns.
    """
    env = env or {}

    def ref(name: str) -> Column:
        return _ref(env, name) if name.lower() in env else F.col(f"`{name}`")

    a = rule.args
    cmd = rule.command
    if cmd == "DirectMap":
        return ref(a[0])
    if cmd == "StaticValue":
        return F.lit("" if rule.logic is None else rule.logic)
    if cmd == "AddPrefix":
        return F.concat(F.lit(a[1]), ref(a[0]).cast("string"))
    if cmd == "NullColumn":
        return F.lit(None).cast("string")
    if cmd == "Substring":
        return F.substring(ref(a[0]).cast("string"), *_substring_bounds(int(a[1]), int(a[2])))
    if cmd == "AddSuffix":
        return F.concat(ref(a[0]).cast("string"), F.lit(a[1]))
    if cmd == "ChangeDateFormat":
        return dates.change_date_format(ref(a[0]).cast("string"), a[1], a[2])
    if cmd == "AddPrefixIfNotNull":
        dep = ref(rule.dependent_column).cast("string")
        return F.when(dep == "", dep).otherwise(F.concat(F.lit("" if rule.logic is None else rule.logic), dep))
    if cmd == "IfEqValueThenColElseCol":
        c = ref(a[0]).cast("string")
        return F.when(c == F.lit(a[1]), c).otherwise(ref(a[2]).cast("string"))
    if cmd == "IfNullThenCol":
        return F.coalesce(ref(a[0]).cast("string"), ref(a[1]).cast("string"))
    raise RuleError(f"{rule.describe()}: unknown command {cmd!r}")


@dataclass
class CompiledRules:
    """A rule list compiled against an input schema."""

    columns: list[tuple[str, Column]]     # final wide projection, in order
    outputs: list[tuple[str, Column]]     # (spelling, value) per written column


def compile_rules(rules: list[Rule], schema) -> CompiledRules:
    """Compile effective, checked rules into one projection over ``schema``.

    Expressions of earlier rules are inlined where later rules read them, so
    the whole set becomes a single projection that Catalyst can prune.
    """
    string_cols = {f.name.lower() for f in schema.fields if f.dataType.typeName() == "string"}
    env: dict[str, tuple[str, Column]] = {f.name.lower(): (f.name, F.col(f"`{f.name}`"))
                                          for f in schema.fields}
    input_order = [f.name.lower() for f in schema.fields]
    added: list[str] = []
    outputs: dict[str, str] = {}          # the last rule that writes a column spells it
    for rule in rules:
        if rule.command == "FillNull":
            target = rule.args[1]
            key = target.lower()
            if key not in env:
                continue          # absent column: the rule is skipped
            if key in input_order and key not in string_cols:
                continue          # only text columns are filled
            name, expr = env[key]
            env[key] = (name, F.coalesce(expr, F.lit(rule.args[0])))
            outputs[key] = target
            continue
        key = rule.output_column.lower()
        env[key] = (rule.output_column, rule_column(rule, env))
        if key not in input_order and key not in added:
            added.append(key)
        outputs[key] = rule.output_column
    columns = [(env[k][0], env[k][1]) for k in input_order + added]
    return CompiledRules(columns=columns,
                         outputs=[(spelling, env[key][1]) for key, spelling in outputs.items()])


def column_definitions(rules: list[Rule], schema) -> dict[str, str]:
    """What each column that effective, checked ``rules`` write is made of.

    Maps lower-cased column names to a digest of the command, its arguments and,
    for columns among them, their own definitions down to the input columns.  Two
    rule lists give a column the same values if its definition is the same, however
    the other rules differ.
    """
    text_columns = {f.name.lower() for f in schema.fields if f.dataType.typeName() == "string"}
    inputs, made = {f.name.lower() for f in schema.fields}, {}

    def source(name: str | None) -> tuple:
        key = (name or "").lower()
        return ("made", made[key]) if key in made else ("input", key)

    for rule in rules:
        key, parts = rule.output_column.lower(), list(rule.args)
        if rule.command == "FillNull":
            key = parts[1].lower()
            if key not in made and key not in text_columns & inputs:
                continue
            parts = [parts[0], source(key)]
        else:
            spec = COMMANDS[rule.command]
            parts = [source(part) if i in spec.columns else part for i, part in enumerate(parts)]
            if spec.reads_dependent:
                parts.append(source(rule.dependent_column))
        made[key] = hashlib.sha256(repr((rule.command, parts)).encode()).hexdigest()
    return made


def apply_rules(df: DataFrame, rules: list[Rule], check: bool = True) -> DataFrame:
    """Apply a rule list to a table: every input column kept, outputs appended
    or replaced in place.  Row count is unchanged.

    Overridden rules are dropped first; with ``check`` the remaining rules are
    validated against the table's columns and the first bad rule (by seq)
    raises ``RuleError`` before any data is read.
    """
    rules = effective_rules(rules)
    if check:
        raise_on_problems(rules, df.columns)
    compiled = compile_rules(rules, df.schema)
    return df.select([expr.alias(name) for name, expr in compiled.columns])


def raise_on_problems(rules: list[Rule], input_columns) -> None:
    problems = check_rules(rules, input_columns)
    if problems:
        rule, reason = min(problems, key=lambda p: (p[0].seq is None, p[0].seq or 0))
        raise RuleError(f"invalid rule {rule.describe()}: {reason}")


def long_form_values(compiled: CompiledRules) -> Column:
    """Array of ``(output_column, value)`` structs, one per written column."""
    return F.array(*[F.struct(F.lit(name).alias("output_column"),
                              expr.cast("string").alias("value"))
                     for name, expr in compiled.outputs])


def apply_rules_long(df: DataFrame, rules: list[Rule], keys, check: bool = True) -> DataFrame:
    """Apply rules and return one row per input row and written column:
    ``keys`` + ``output_column`` + ``value`` (the column's final text)."""
    rules = effective_rules(rules)
    if check:
        raise_on_problems(rules, df.columns)
    compiled = compile_rules(rules, df.schema)
    if not compiled.outputs:
        return df.select(*keys, F.lit(None).cast("string").alias("output_column"),
                         F.lit(None).cast("string").alias("value")).where(F.lit(False))
    return (df.select(*keys, F.inline(long_form_values(compiled)))
            .select(*keys, "output_column", "value"))


def rules_from_rows(rows) -> list[Rule]:
    """Rules from collected rule-table rows, in ``seq`` order."""
    rules = [Rule(output_column=r["output_column"], dependent_column=r["dependent_column"],
                  command=r["command"], logic=r["logic"], seq=r["seq"],
                  transformation=r["transformation"]) for r in rows]
    return sorted(rules, key=lambda r: r.seq)


def load_rules(mappings: DataFrame, ruleset: str | None = None) -> list[Rule]:
    """Collect the rules of one set (matched ignoring case), or all rules."""
    if ruleset is not None:
        mappings = mappings.where(F.lower("transformation") == ruleset.lower())
    return rules_from_rows(mappings.select("seq", "transformation", "output_column", "dependent_column",
                                           "command", "logic").collect())


def checked_ruleset(mappings: DataFrame, name: str, input_columns) -> list[Rule]:
    """The rules that take effect in the set ``name`` (matched ignoring case).

    The first of them (by seq) that cannot be applied raises ``RuleError``.
    """
    rules = effective_rules(load_rules(mappings, name))
    raise_on_problems(rules, input_columns)
    return rules


def apply_ruleset(table: DataFrame, mappings: DataFrame, name: str) -> DataFrame:
    """Map ``table`` with the rules of the set ``name`` (matched ignoring case).

    The set's rules are collected from the rule table ``mappings``, checked
    before any row is read (the first bad rule by seq raises ``RuleError``)
    and applied as one projection.  An unknown set name has no rules and
    returns the table unchanged.
    """
    return apply_rules(table, checked_ruleset(mappings, name, table.columns), check=False)


def invalid_rules(mappings: DataFrame, input_columns: Column) -> DataFrame:
    """The rows of a rule table that cannot be applied, once per ``reason``.

    ``input_columns`` gives the lower-cased column names of the table that a
    rule's set maps.  A rule may also read what rules before it in its set write.
    """
    def per_command(value) -> Column:
        entries = [x for name, spec in COMMANDS.items() for x in (F.lit(name), value(spec))]
        return F.try_element_at(F.create_map(*entries), F.coalesce("command", F.lit("")))

    def positions(found) -> Column:
        return F.array(*map(F.lit, found)).cast("array<int>")

    ruleset, within = F.lower("transformation"), lambda i: i < F.size("args")
    rules = mappings.withColumns({
        "ruleset": ruleset, "known": input_columns,
        "args": F.split(F.coalesce("logic", F.lit("")), r"\|", -1),
        "arity": per_command(lambda spec: F.lit(spec.arity))})
    names = F.transform(F.filter(per_command(lambda spec: positions(spec.columns)), within),
                        lambda i: F.get("args", i))
    dependent = F.when(per_command(lambda spec: F.lit(spec.reads_dependent)), F.array("dependent_column"))
    no_integer = F.exists(F.filter(per_command(lambda spec: positions(spec.numbers)), within),
                          lambda i: ~F.get("args", i).rlike(r"^\s*[+-]?[0-9]+\s*$"))
    own = rules.withColumn("reason", F.explode(F.array_compact(F.array(
        F.when(F.col("arity").isNull(), "unknown_command"),
        F.when(F.size("args") < F.col("arity"), "too_few_arguments"),
        F.when(no_integer, "bad_number")))))
    written = (rules.where(~F.col("command").eqNullSafe("FillNull"))
               .groupBy("ruleset", F.lower("output_column").alias("name")).agg(F.min("seq").alias("since")))
    read = rules.withColumn("name", F.explode(F.coalesce(dependent, names))).withColumn("name", F.lower("name"))
    known = F.array_contains("known", F.col("name")) | (F.col("since") < F.col("seq"))
    unknown = (read.join(written, ["ruleset", "name"], "left").where(~F.coalesce(known, F.lit(False)))
               .withColumn("reason", F.lit("unknown_column")))
    columns = [*mappings.columns, "reason"]
    return own.select(columns).unionByName(unknown.select(columns).distinct())
