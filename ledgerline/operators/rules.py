"""Business rules kept as data and applied as native Spark expressions.

A rule is a condition and a list of assignments, all Spark SQL expressions over
the typed record's columns. Applying a rule set is a row-wise projection: every
record is its own fact, so no rule sees two records and nothing is shuffled.

Semantics of a rule set:
- every condition reads the input record; NULL counts as false;
- firing rules act in position order and each sees the writes of earlier ones;
- the assignments of one rule read the same state and are set together;
- each value is converted to its target column's type; later writes win.

Rule text is executable SQL, so a catalog must be trusted like code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import ORDER_ID_THRESHOLD, TYPED_SCHEMA

@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    assignments: tuple[tuple[str, str], ...]
    position: int = 0


@dataclass
class RuleSet:
    name: str
    version: int | None
    rules: list[Rule] = field(default_factory=list)


# The jobs' built-in rule: orders above the threshold get the sum of unit cost
# and the three order totals, added left to right.
BUILTIN_SALES_RULE = Rule(
    name="high_id_total",
    condition=f"orderID > {ORDER_ID_THRESHOLD}",
    assignments=(("total", "unitCost + totalRevenue + totalCost + totalProfit"),),
    position=1,
)


class RuleCatalogError(ValueError):
    """The chosen rule set does not exist or cannot be applied."""


def _flag(i: int, prefix: str) -> str:
    return f"__{prefix}fire_{i}"


def fire_flags(rules: list[Rule], prefix: str = "") -> dict[str, Column]:
    """One boolean column per rule: its condition on the input record, NULL as false."""
    return {_flag(i, prefix): F.coalesce(F.expr(r.condition).cast("boolean"), F.lit(False))
            for i, r in enumerate(rules)}


def apply_rules(df: DataFrame, rules: list[Rule], keep_flags: bool = False,
                prefix: str = "", extra: dict[str, Column] | None = None) -> DataFrame:
    """Apply rules in order to every row; one row out per row in.

    Conditions are evaluated in one projection over the input, then each rule's
    assignments become one `withColumns` step. Catalyst collapses the steps into
    a single Project inside one whole-stage-codegen span. `extra` columns are
    added in the same projection as the conditions.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    first = {**(extra or {}), **(fire_flags(rules, prefix) if rules else {})}
    out = df.withColumns(first) if first else df
    for i, r in enumerate(rules):
        for target, _ in r.assignments:
            if target not in types:
                raise RuleCatalogError(f"rule {r.name!r} assigns unknown column {target!r}")
        fired = F.col(_flag(i, prefix))
        out = out.withColumns({
            target: F.when(fired, F.expr(expression).cast(types[target])).otherwise(F.col(target))
            for target, expression in r.assignments
        })
    if not keep_flags:
        out = out.drop(*[_flag(i, prefix) for i in range(len(rules))])
    return out


def trace_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply rules in order and add `trace`, an array with one struct per rule that fires on
    the row: position, name, total_before, total_after and `changed`, the names of the columns
    whose value the rule changed, in byte order. NULL differs from any value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.withColumns(fire_flags(rules)) if rules else df
    steps = []
    for i, r in enumerate(rules):
        fired = F.col(_flag(i, ""))
        new = {target: F.expr(expression).cast(types[target]) for target, expression in r.assignments}
        changed = F.array_compact(F.array(*[F.when(~F.col(t).eqNullSafe(new[t]), F.lit(t)) for t in sorted(new)]))
        step = F.struct(F.lit(r.position).cast("int").alias("position"), F.lit(r.name).alias("name"),
                        F.col("total").alias("total_before"), new.get("total", F.col("total")).alias("total_after"),
                        changed.cast("array<string>").alias("changed"))
        steps.append(f"__step_{i}")
        out = out.withColumns({steps[-1]: F.when(fired, step),
                               **{t: F.when(fired, value).otherwise(F.col(t)) for t, value in new.items()}})
    trace = F.array_compact(F.array(*steps)) if steps else F.array()
    return out.withColumn("trace", trace).drop(*steps, *[_flag(i, "") for i in range(len(rules))])


def any_fired(rules: list[Rule], prefix: str = "") -> Column:
    """Whether at least one rule fired; needs `keep_flags=True`."""
    if not rules:
        return F.lit(False)
    c = F.col(_flag(0, prefix))
    for i in range(1, len(rules)):
        c = c | F.col(_flag(i, prefix))
    return c


def load_rule_set(catalog: DataFrame, rule_set: str, version: int | None = None,
                  validate: bool = True) -> RuleSet:
    """Read one rule set from the catalog: exact name, given or highest version,
    enabled rules by position. Unknown names or versions are errors, and so is
    any problem other than a case clash with another set's name.

    Only the chosen set's rows reach the driver; they are the code to run.
    """
    # one read of the named set's rows (all versions; bounded like any rule set)
    rows = (catalog.where(F.col("rule_set") == F.lit(rule_set))
            .select("version", "position", "name", "condition", "assignments", "enabled")
            .collect())
    if not rows:
        raise RuleCatalogError(f"unknown rule set {rule_set!r}")
    if version is None:
        version = max(r["version"] for r in rows)
    chosen = [r for r in rows if r["version"] == version]
    if not chosen:
        raise RuleCatalogError(f"unknown version {version} of rule set {rule_set!r}")
    if validate:
        bad = sorted(set(local_problems(catalog.sparkSession, chosen)))
        if bad:
            raise RuleCatalogError(f"rule set {rule_set!r} version {version} has problems: {bad}")
    picked = sorted((r for r in chosen if r["enabled"]), key=lambda r: r["position"])
    rules = [Rule(name=r["name"], condition=r["condition"],
                  assignments=tuple((a["target"], a["expression"]) for a in r["assignments"]),
                  position=r["position"]) for r in picked]
    return RuleSet(name=rule_set, version=version, rules=rules)


def local_problems(spark: SparkSession, rows) -> list[str]:
    """Problems of one collected rule set version (all its rows, enabled or not)."""
    problems = []
    positions = [r["position"] for r in rows]
    if len(set(positions)) != len(positions):
        problems.append("duplicate_position")
    bad_conditions = bad_expressions(spark, {r["condition"] for r in rows}, True)
    bad_values = bad_expressions(spark, {a["expression"] for r in rows for a in r["assignments"] or []}, False)
    for r in rows:
        if r["condition"] in bad_conditions:
            problems.append("bad_condition")
        for a in r["assignments"] or []:
            if a["target"] not in TYPED_SCHEMA.fieldNames():
                problems.append("unknown_target")
            if a["expression"] in bad_values:
                problems.append("bad_expression")
    return problems


def load_latest_rule_sets(catalog: DataFrame, validate: bool = True) -> list[RuleSet]:
    """Every rule set at its highest version, from a single read of the catalog
    (the catalog is code, not data)."""
    rows = catalog.select("rule_set", "version", "position", "name", "condition", "assignments",
                          "enabled").collect()
    top: dict[str, int] = {}
    for r in rows:
        top[r["rule_set"]] = max(top.get(r["rule_set"], r["version"]), r["version"])
    out = []
    for name in sorted(top):
        chosen = [r for r in rows if r["rule_set"] == name and r["version"] == top[name]]
        if validate:
            bad = sorted(set(local_problems(catalog.sparkSession, chosen)))
            if bad:
                raise RuleCatalogError(f"rule set {name!r} version {top[name]} has problems: {bad}")
        picked = sorted((r for r in chosen if r["enabled"]), key=lambda r: r["position"])
        out.append(RuleSet(name=name, version=top[name], rules=[
            Rule(name=r["name"], condition=r["condition"],
                 assignments=tuple((a["target"], a["expression"]) for a in r["assignments"]),
                 position=r["position"]) for r in picked]))
    return out


def bad_expressions(spark: SparkSession, texts: set[str | None], want_boolean: bool) -> set[str | None]:
    """The texts that `check_expression` refuses, and NULL. Sound ones are checked together, in
    one analysis; only if that fails is each one looked at alone."""
    known = sorted(t for t in texts if t is not None)
    bad = texts - set(known)
    if known and not check_expression(spark, known, want_boolean):
        bad |= {t for t in known if not check_expression(spark, [t], want_boolean)}
    return bad


def check_expression(spark: SparkSession, text: str | list[str], want_boolean: bool,
                     schema: T.StructType = TYPED_SCHEMA) -> bool:
    """Whether `text`, or every text of a list, parses and resolves over one record of `schema`
    (and is boolean if asked). Aggregates and window functions read other records and are refused."""
    empty = spark.createDataFrame([], schema)
    try:
        values = [F.expr(t) for t in ([text] if isinstance(text, str) else text)]
        found = empty.where(F.isnull(F.struct(*values))).select(*[v.alias(f"x{i}") for i, v in enumerate(values)]).schema
    except (AnalysisException, ParseException):
        return False
    return not want_boolean or all(isinstance(f.dataType, (T.BooleanType, T.NullType)) for f in found)
