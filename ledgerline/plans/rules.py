"""Rule jobs: apply catalog rule sets to typed sales records.

The catalog is read at every run, so a calculation changes by editing the
catalog, not the job. Rules compile to Column expressions: conditions become
flags and assignments become `when` projections, evaluated inside whole-stage
codegen with no Python in the data path.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.operators import parse
from ledgerline.operators.rule_check import catalog_problems
from ledgerline.operators.rules import (BUILTIN_SALES_RULE, Rule, RuleCatalogError, any_fired, apply_rules, bad_expressions,
                                        load_latest_rule_sets, load_rule_set, trace_rules)
from ledgerline.schema import ORDER_ID_THRESHOLD, TYPED_FIELDS
from ledgerline.sources import tables
from ledgerline.plans.orders import order_current_state
from ledgerline.plans.records_sql import ANY_DATE_SQL, RECORDS_SQL

OUTPUT = ["msg_id"] + TYPED_FIELDS
# First order date of each rule version in use.
DEFAULT_SINCE = {1: dt.date(2012, 1, 1), 2: dt.date(2016, 1, 1)}
GROUP_RULES = [Rule("revenue", "true", (("total", "totalRevenue"),), 1),
               Rule("group_discount", "group_records >= 5", (("total", "total - total * 2 / 100"),), 2)]


def delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records as delivered, repeated messages included. Rules are functions of the
    record, so a job with few output columns applies them first and shuffles only those
    columns to drop repeats."""
    return parse.typed_records(tables.feed(spark, data_dir))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.typed_records(parse.delivered_once(tables.feed(spark, data_dir)))


def above_threshold(df: DataFrame, threshold: int = ORDER_ID_THRESHOLD) -> DataFrame:
    return df.where(F.col("orderID") > F.lit(threshold))


# ---------------------------------------------------------------- apply

def rules_from_catalog(spark: SparkSession, data_dir: str, rule_set: str = "sales",
                       version: int | None = None) -> DataFrame:
    """A rule set chosen by name (and version, default the highest) applied to every record."""
    rs = load_rule_set(tables.catalog(spark, data_dir), rule_set, version)
    return apply_rules(typed(spark, data_dir), rs.rules).select(*OUTPUT)



def sales_rule_totals(spark: SparkSession, data_dir: str, rule_set: str = "sales") -> DataFrame:
    """The named rule set on every typed record; orders above the threshold with their total."""
    rs = load_rule_set(tables.catalog(spark, data_dir), rule_set)
    return apply_rules(above_threshold(typed(spark, data_dir)), rs.rules).select(*OUTPUT)


def run_rule_totals_job(spark: SparkSession, feed_path: str, catalog_path: str, rule_set: str,
                        output_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """File-to-file rule job: typed records above the threshold with totals, and
    the lines that fail typed parsing with their msg_id."""
    feed = tables.read_feed(spark, feed_path)
    rs = load_rule_set(tables.read_catalog(spark, catalog_path), rule_set)
    recs = parse.typed_records(parse.delivered_once(feed))
    apply_rules(above_threshold(recs), rs.rules).select(*OUTPUT).write.mode(mode).parquet(output_path)
    parse.distinct_messages(parse.quarantine(feed)).write.mode(mode).parquet(quarantine_path)


def rules_apply_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in high-order-id rule on every record: one row out per row in."""
    out = apply_rules(delivered(spark, data_dir), [BUILTIN_SALES_RULE], keep_flags=True)
    return parse.distinct_messages(
        out.select("msg_id", "orderID", any_fired([BUILTIN_SALES_RULE]).alias("fired"), "total"))


def before_after(records: DataFrame, rules) -> DataFrame:
    """Each record twice, stage 'before' and 'after', from a single scan."""
    cols = [c for c in records.columns]
    before = F.struct(F.lit("before").alias("stage"), *[F.col(c) for c in cols])
    held = records.withColumn("_before", before)
    after = apply_rules(held, rules)
    after_s = F.struct(F.lit("after").alias("stage"), *[F.col(c) for c in cols])
    return after.select(F.inline(F.array(F.col("_before"), after_s)))


def rules_before_after(spark: SparkSession, data_dir: str, rule_set: str = "sales") -> DataFrame:
    """Records the rule set selects, before and after the rules, with a stage column."""
    rs = load_rule_set(tables.catalog(spark, data_dir), rule_set)
    ba = before_after(above_threshold(typed(spark, data_dir)), rs.rules)
    return ba.select("msg_id", "stage", "orderID", "salesChannel", "unitCost", "totalRevenue",
                     "totalCost", "totalProfit", "total")


def render(df: DataFrame, type_name: str = "SalesRecord") -> DataFrame:
    """A `line` column printing each record as `SalesRecord(v1,...,v15)`.

    Numbers print as the JVM prints them (1.23456785E7), NULL prints as null.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in TYPED_FIELDS]
    return df.withColumn("line", F.concat(F.lit(type_name + "("), F.concat_ws(",", *parts), F.lit(")")))


def render_records(spark: SparkSession, data_dir: str, rule_set: str = "sales") -> DataFrame:
    """Records above the threshold rendered as printed lines, before and after the rules."""
    rs = load_rule_set(tables.catalog(spark, data_dir), rule_set)
    ba = before_after(above_threshold(typed(spark, data_dir)), rs.rules)
    return render(ba).select("msg_id", "stage", "line")


# ---------------------------------------------------------------- rule analytics

def rule_firing_trace(spark: SparkSession, data_dir: str, rule_set: str = "region_tax",
                      version: int | None = None) -> DataFrame:
    """Which rules of a set fired on each record, in order, and what each one changed.

    The rules run once per record and note their own effect, so one narrow pass over the feed
    explains every total. Records on which no rule fires give no row."""
    rs = load_rule_set(tables.catalog(spark, data_dir), rule_set, version)
    traced = trace_rules(delivered(spark, data_dir), rs.rules).select("msg_id", "trace").where(F.size("trace") > 0)
    return parse.distinct_messages(traced).select("msg_id", F.inline("trace"))


def overlaps(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of rules that hold on the same records and assign the same column.

    `rules` has one row per rule and target: rule_set, version, position, name, condition, target.
    Records are reduced to the rules that hold on them. Equal lists are counted together before
    any pair is formed, so the pairs cost as much as there are different lists, not records."""
    rows = rules.select("rule_set", "version", "position", "name", "condition").distinct().orderBy(
        "rule_set", "version", "position", "name").collect()
    bad = bad_expressions(rules.sparkSession, {r["condition"] for r in rows}, True)
    # rules with the same condition hold together, so each condition is evaluated once
    conditions = sorted({r["condition"] for r in rows} - bad)
    holds = F.array_compact(F.array(*[F.when(F.expr(c).cast("boolean"), i) for i, c in enumerate(conditions)])).cast("array<int>")
    counted = (parse.distinct_messages(records.select("msg_id", holds.alias("holding")))
               .groupBy("holding").agg(F.count(F.lit(1)).alias("records")))
    number = records.sparkSession.createDataFrame(list(enumerate(conditions)), "held int, condition string")
    held = counted.select("holding", "records", F.explode("holding").alias("held")).join(number, "held").join(rules, "condition")
    together = (held.groupBy("holding", "records", "rule_set", "version", "target")
                .agg(F.array_sort(F.collect_set(F.struct("position", "name"))).alias("r")))
    pairs = F.flatten(F.transform("r", lambda first, i: F.transform(
        F.slice("r", i + 2, F.size("r")), lambda second: F.struct(
            first["position"].alias("first_position"), second["position"].alias("second_position"),
            first["name"].alias("first_name"), second["name"].alias("second_name")))))
    found = together.select("records", "rule_set", "version", "target", F.inline(pairs))
    key = ["rule_set", "version", "target", "first_position", "second_position", "first_name", "second_name"]
    return found.groupBy(*key).agg(F.sum("records").alias("records"))


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of one set version that hold on the same records and assign the same column, so
    that the later one may overwrite the earlier, with the number of such records."""
    enabled = tables.catalog(spark, data_dir).where("enabled")
    per_target = enabled.select("rule_set", "version", "position", "name", "condition",
                                F.explode(F.array_distinct("assignments.target")).alias("target")).distinct()
    return overlaps(delivered(spark, data_dir), per_target)


def text_rule_totals(lines: DataFrame, catalog: DataFrame, rule_set: str = "sales",
                     threshold: int = ORDER_ID_THRESHOLD) -> DataFrame:
    """A rule set on text lines of sales records, accounting for every line that can't be loaded.

    `lines` has one column, `line`. Each line that loads and whose order id is above the threshold
    after the rules gives its typed record; each one that doesn't load gives its `reason` and NULL
    fields. Equal lines are separate records. One narrow pass, no shuffle."""
    rs = load_rule_set(catalog, rule_set)
    ruled = apply_rules(parse.classified_records(lines.select("line")), rs.rules)
    loaded = F.col("reason").isNull()
    return (ruled.where(~loaded | (F.col("orderID") > threshold))
            .select("line", "reason", *[F.when(loaded, F.col(c)).alias(c) for c in TYPED_FIELDS]))


def rules_by_order_date(spark: SparkSession, data_dir: str, rule_set: str = "channel_discount",
                        since: dict[int, dt.date] | None = None) -> DataFrame:
    """Every record's total under the rule version in force on its order date.

    `since` gives each version in use the first order date it holds for. A record ordered before all
    of them, or without a valid date, has no version and keeps a total of 0.0."""
    since = since or DEFAULT_SINCE
    if len(set(since.values())) < len(since):
        raise RuleCatalogError(f"two versions of rule set {rule_set!r} hold from the same date")
    cat = tables.catalog(spark, data_dir)
    versions = sorted(since, key=since.get, reverse=True)
    variants = evaluate_variants(delivered(spark, data_dir), [load_rule_set(cat, rule_set, v).rules for v in versions])
    dated = variants.withColumn("order_date", tx.parse_any_date("orderDate"))
    version, total = F.lit(None).cast("int"), F.lit(0.0)
    for i, v in reversed(list(enumerate(versions))):
        in_force = F.col("order_date") >= F.lit(since[v])
        version, total = F.when(in_force, v).otherwise(version), F.when(in_force, F.col(f"_total_{i}")).otherwise(total)
    return parse.distinct_messages(dated.select("msg_id", "order_date", version.alias("rule_version"), total.alias("total")))


def decide(records: DataFrame, table: DataFrame) -> DataFrame:
    """Adds `position` of the decision-table row that fits a record first, and sets `total` by its percentage.

    `table` has position, country, itemType, units_from and percent; NULL fits anything. Its rows are
    grouped by the names they ask for, and each record looks at four groups: both names, either, none.
    So the work follows the rows that can fit, not the whole table. A position that occurs twice is an error."""
    twice = table.groupBy("position").count().where("count > 1").select("position").take(1)
    if twice:
        raise RuleCatalogError(f"position {twice[0][0]} occurs twice in the decision table")
    row = F.struct("position", "units_from", "percent")
    names, found, parts = ["country", "itemType"], records.withColumn("_units", tx.lenient_long("unitsSold")), []
    for asked in (names, names[:1], names[1:]):
        wild = [F.col(n).isNull() for n in names if n not in asked]
        rows = reduce(and_, [F.col(n).isNotNull() for n in asked] + wild)
        parts.append("_" + "_".join(asked))
        found = found.join(table.where(rows).groupBy(*asked).agg(F.collect_list(row).alias(parts[-1])), asked, "left")
    general = table.where(F.col("country").isNull() & F.col("itemType").isNull()).agg(F.collect_list(row)).scalar()

    def fitting(rows: Column) -> Column:
        fits = F.filter(rows, lambda r: r["units_from"].isNull() | F.coalesce(F.col("_units") >= r["units_from"], F.lit(False)))
        return F.array_min(fits)

    found = found.withColumn("_any", general)
    first = F.array_min(F.array(*[fitting(F.col(p)) for p in [*parts, "_any"]]))
    revenue = F.col("totalRevenue")
    total = F.when(F.col("_first").isNotNull(), revenue - revenue * F.col("_first.percent") / 100).otherwise(F.col("total"))
    return (found.withColumn("_first", first).withColumns({"position": F.col("_first.position"), "total": total})
            .select(*records.columns, "position"))


def decision_totals(spark: SparkSession, data_dir: str, table: DataFrame) -> DataFrame:
    """Every record's total under a decision table, which is read at each run."""
    return parse.distinct_messages(decide(delivered(spark, data_dir), table).select("msg_id", "position", "total"))


def apply_over_groups(records: DataFrame, keys: list[str], rules: list[Rule]) -> DataFrame:
    """Apply rules that may also read `group_records` and `group_revenue`, the number and summed
    revenue of the records equal to this one in all `keys` (two NULLs are equal).

    The groups are aggregated and joined back, so that a group of any size is spread over tasks."""
    totals = records.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("group_records"), F.sum("totalRevenue").alias("group_revenue"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return apply_rules(records.join(totals, same).drop(*[f"_of_{k}" for k in keys]), rules)


def rules_over_groups(spark: SparkSession, data_dir: str, keys: list[str] | None = None,
                      rules: list[Rule] | None = None) -> DataFrame:
    """Rules that judge a sale together with its group, by default a discount on every sale of a
    group with enough of them, over current order states."""
    state = order_current_state(spark, data_dir).withColumns({"year": tx.year_token("orderDate"), "total": F.lit(0.0)})
    ruled = apply_over_groups(state, keys or ["region", "country", "itemType", "year"], rules or GROUP_RULES)
    return ruled.select("orderID", "group_records", "group_revenue", "total")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled catalog rule (every set and version), records whose condition holds.

    All conditions are evaluated in one scan as flags and counted in one
    aggregate; the per-rule rows are then unpacked from that single row.
    """
    cat = tables.catalog(spark, data_dir)
    enabled = (cat.where(F.col("enabled")).select("rule_set", "version", "position", "name", "condition")
               .orderBy("rule_set", "version", "position").collect())
    recs = typed(spark, data_dir)
    bad = bad_expressions(spark, {r["condition"] for r in enabled}, True)
    valid = [r["condition"] not in bad for r in enabled]
    counts = [F.count(F.lit(1)).alias("_records")]
    for i, (r, ok) in enumerate(zip(enabled, valid)):
        cond = F.expr(r["condition"]).cast("boolean") if ok else F.lit(None).cast("boolean")
        counts.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_f{i}") if ok
                      else F.lit(None).cast("bigint").alias(f"_f{i}"))
    agg = recs.agg(*counts)
    entries = [F.struct(F.lit(r["rule_set"]).alias("rule_set"), F.lit(r["version"]).alias("version"),
                        F.lit(r["position"]).alias("position"), F.lit(r["name"]).alias("name"),
                        F.col(f"_f{i}").alias("fired")) for i, r in enumerate(enabled)]
    if not entries:
        return spark.createDataFrame([], "rule_set string, version int, position int, name string, "
                                         "fired bigint, share double")
    out = agg.select("_records", F.inline(F.array(*entries)))
    share = F.when(F.col("_records") > 0, F.col("fired") / F.col("_records"))
    return out.select("rule_set", "version", "position", "name", "fired", share.alias("share"))


def evaluate_variants(records: DataFrame, variants: list[list]) -> DataFrame:
    """Apply several rule lists to the same input records in one projection chain.

    Adds `_total_i` and `_fired_i` (any rule of list i fired) per list; every
    list reads the original record, not another list's output.
    """
    cols = records.columns
    x = records.withColumn("_in", F.struct(*[F.col(c) for c in cols]))
    for i, rules in enumerate(variants):
        if i > 0:
            # restore the input and record the previous list's result in one step
            x = x.withColumns({f"_total_{i - 1}": F.col("total"),
                               f"_fired_{i - 1}": any_fired(variants[i - 1], f"v{i - 1}_"),
                               **{c: F.col(f"_in.{c}") for c in cols}})
        x = apply_rules(x, rules, keep_flags=True, prefix=f"v{i}_")
    last = len(variants) - 1
    x = x.withColumns({f"_total_{last}": F.col("total"), f"_fired_{last}": any_fired(variants[last], f"v{last}_")})
    results = [f"_{kind}_{i}" for i in range(len(variants)) for kind in ("total", "fired")]
    return x.select(*[F.col(f"_in.{c}").alias(c) for c in cols], *results)


def rule_set_version_diff(spark: SparkSession, data_dir: str, rule_set: str = "channel_discount",
                          version_a: int = 1, version_b: int = 2) -> DataFrame:
    """Records whose total differs between two versions of one rule set (NULL-safe)."""
    cat = tables.catalog(spark, data_dir)
    a = load_rule_set(cat, rule_set, version_a)
    b = load_rule_set(cat, rule_set, version_b)
    both = evaluate_variants(delivered(spark, data_dir), [a.rules, b.rules])
    return parse.distinct_messages(
        both.where(~F.col("_total_0").eqNullSafe(F.col("_total_1")))
        .select("msg_id", "orderID", F.col("_total_0").alias("total_a"), F.col("_total_1").alias("total_b")))


def rule_what_if_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule set (highest version) and region: records, records where a rule
    fired and the summed total. All sets run over one scan and one aggregate."""
    sets = load_latest_rule_sets(tables.catalog(spark, data_dir))
    if not sets:
        return spark.createDataFrame([], "rule_set string, region string, records bigint, "
                                         "fired_records bigint, total_sum double")
    results = [f"_{kind}_{i}" for i in range(len(sets)) for kind in ("total", "fired")]
    v = parse.distinct_messages(evaluate_variants(delivered(spark, data_dir), [rs.rules for rs in sets])
                                .select("msg_id", "region", *results))
    aggs = [F.count(F.lit(1)).alias("records")]
    for i in range(len(sets)):
        aggs += [F.count_if(f"_fired_{i}").alias(f"_n{i}"), F.sum(f"_total_{i}").alias(f"_s{i}")]
    g = v.groupBy("region").agg(*aggs)
    entries = [F.struct(F.lit(rs.name).alias("rule_set"), F.col(f"_n{i}").alias("fired_records"),
                        F.col(f"_s{i}").alias("total_sum")) for i, rs in enumerate(sets)]
    return g.select("region", "records", F.inline(F.array(*entries))).select(
        "rule_set", "region", "records", "fired_records", "total_sum")


def rule_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the rule catalog, one row per catalog row and problem."""
    return catalog_problems(spark, tables.catalog(spark, data_dir))


def fixpoint(records: DataFrame, rules, max_passes: int = 10) -> DataFrame:
    """Apply `rules` pass after pass; each pass reads the previous pass's record.

    A pass that leaves a record unchanged would leave it unchanged forever (the
    pass is a function of the record), so running all passes and counting the
    ones that changed something equals stopping at the first quiet pass.
    Only columns some rule assigns can change, so only those are compared.
    Each pass is a few projections; the whole loop is one narrow stage.
    """
    targets = sorted({t for r in rules for t, _ in r.assignments})
    x = records.withColumn("passes", F.lit(0))
    if not targets:
        return x

    def changed() -> Column:
        same = F.lit(True)
        for c in targets:
            same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
        return F.when(same, 0).otherwise(1)

    snapshot = F.struct(*[F.col(c) for c in targets])
    for k in range(max_passes):
        # one projection counts the previous pass, snapshots this pass's input
        # and evaluates its conditions; then one step per rule
        extra = {"_prev": snapshot}
        if k > 0:
            extra["passes"] = F.col("passes") + changed()
        x = apply_rules(x, rules, keep_flags=True, extra=extra)
    return x.select(*[c for c in x.columns if c not in ("_prev", "passes") and not c.startswith("__fire_")],
                    (F.col("passes") + changed()).alias("passes"))


def rules_to_fixpoint(spark: SparkSession, data_dir: str, rule_set: str = "ordering",
                      max_passes: int = 10) -> DataFrame:
    """A rule set applied repeatedly until no record changes or the pass limit is hit."""
    rs = load_rule_set(tables.catalog(spark, data_dir), rule_set)
    out = fixpoint(typed(spark, data_dir), rs.rules, max_passes)
    return out.select("msg_id", "total", F.col("passes").cast("int").alias("passes"))


# ---------------------------------------------------------------- DuckDB restatements
# These restate the catalog's 'sales' set as given: orders above the threshold
# get total = unitCost + totalRevenue + totalCost + totalProfit.

SALES_RULE_TOTALS_SQL = RECORDS_SQL + """
SELECT msg_id, region, country, itemType, salesChannel, orderPriority, orderDate, orderID, shipDate,
       unitsSold, unitPrice, unitCost, totalRevenue, totalCost, totalProfit,
       unitCost + totalRevenue + totalCost + totalProfit AS total
FROM typed WHERE orderID > 897751939
"""

RULES_BY_ORDER_DATE_SQL = RECORDS_SQL + f"""
SELECT msg_id, order_date, rule_version,
       CASE WHEN rule_version = 1 THEN CASE WHEN salesChannel = 'Online' THEN totalRevenue - totalRevenue * 2 / 100 ELSE totalRevenue END
            WHEN totalRevenue < 10 AND rule_version = 2 THEN 0.0
            WHEN rule_version = 2 THEN CASE WHEN salesChannel = 'Online' THEN totalRevenue - totalRevenue * 3 / 100 ELSE totalRevenue END
            ELSE 0.0 END AS total
FROM (SELECT *, CAST(CASE WHEN order_date >= DATE '2016-01-01' THEN 2 WHEN order_date >= DATE '2012-01-01' THEN 1 END AS INTEGER) AS rule_version
      FROM (SELECT *, {ANY_DATE_SQL.format(c='orderDate')} AS order_date FROM typed) d) v
"""

RULES_OVER_GROUPS_SQL = RECORDS_SQL + """
SELECT orderID, n AS group_records, r AS group_revenue,
       CASE WHEN n >= 5 THEN totalRevenue - totalRevenue * 2 / 100 ELSE totalRevenue END AS total
FROM (SELECT orderID, totalRevenue, count(*) OVER g AS n, sum(totalRevenue) OVER g AS r FROM (
        SELECT *, string_split(regexp_replace(orderDate, '/+$', ''), '/')[3] AS year FROM current_state) s
      WINDOW g AS (PARTITION BY region, country, itemType, year)) x
"""

RULES_APPLY_ALL_SQL = RECORDS_SQL + """
SELECT msg_id, orderID, orderID > 897751939 AS fired,
       CASE WHEN orderID > 897751939 THEN unitCost + totalRevenue + totalCost + totalProfit ELSE 0.0 END AS total
FROM typed
"""

RULES_BEFORE_AFTER_SQL = RECORDS_SQL + """
SELECT msg_id, 'before' AS stage, orderID, salesChannel, unitCost, totalRevenue, totalCost, totalProfit,
       CAST(0.0 AS DOUBLE) AS total
FROM typed WHERE orderID > 897751939
UNION ALL
SELECT msg_id, 'after' AS stage, orderID, salesChannel, unitCost, totalRevenue, totalCost, totalProfit,
       unitCost + totalRevenue + totalCost + totalProfit AS total
FROM typed WHERE orderID > 897751939
"""

RULES_FROM_CATALOG_SQL = RECORDS_SQL + """
SELECT msg_id, region, country, itemType, salesChannel, orderPriority, orderDate, orderID, shipDate,
       unitsSold, unitPrice, unitCost, totalRevenue, totalCost, totalProfit,
       CASE WHEN orderID > 897751939 THEN unitCost + totalRevenue + totalCost + totalProfit ELSE 0.0 END AS total
FROM typed
"""

# The 'channel_discount' set as given: version 1 takes 2% off Online revenue,
# version 2 takes 3% and zeroes orders under 10 in revenue.
RULE_SET_VERSION_DIFF_SQL = RECORDS_SQL + """
SELECT msg_id, orderID, total_a, total_b FROM (
  SELECT msg_id, orderID,
         CASE WHEN salesChannel = 'Online' THEN totalRevenue - totalRevenue * 2 / 100 ELSE totalRevenue END AS total_a,
         CASE WHEN totalRevenue < 10 THEN 0.0
              WHEN salesChannel = 'Online' THEN totalRevenue - totalRevenue * 3 / 100
              ELSE totalRevenue END AS total_b
  FROM typed) t
WHERE total_a IS DISTINCT FROM total_b
"""

# The catalog's enabled rules as given, each condition restated; share is the
# fraction of typed records on which it holds (NULL counts as not holding).
RULE_HIT_COUNTS_SQL = RECORDS_SQL + """
, hits AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE orderID > 897751939) AS high_id,
         count(*) FILTER (WHERE salesChannel = 'Offline') AS offline,
         count(*) FILTER (WHERE total > 0) AS positive_total,
         count(*) AS all_rows,
         count(*) FILTER (WHERE salesChannel = 'Online') AS online,
         count(*) FILTER (WHERE salesChannel <> 'Online') AS not_online,
         count(*) FILTER (WHERE totalRevenue < 10) AS tiny,
         count(*) FILTER (WHERE orderPriority = 'C') AS prio_c,
         count(*) FILTER (WHERE orderPriority = 'H') AS prio_h,
         count(*) FILTER (WHERE orderPriority = '') AS prio_blank,
         count(*) FILTER (WHERE totalProfit < 0) AS loss,
         count(*) FILTER (WHERE totalRevenue > 0 AND totalProfit / totalRevenue < 0.4) AS thin,
         count(*) FILTER (WHERE unitCost > unitPrice) AS cost_above_price,
         count(*) FILTER (WHERE region = 'Eastern Reach') AS eastern,
         count(*) FILTER (WHERE region = 'Coral Coast') AS coral,
         count(*) FILTER (WHERE region = 'Northern Isles') AS isles,
         count(*) FILTER (WHERE country = 'India') AS india,
         count(*) FILTER (WHERE unitsSold IS NULL OR unitsSold = '') AS no_units
  FROM typed)
SELECT rule_set, CAST(version AS INTEGER) AS version, CAST(position AS INTEGER) AS position, name, fired,
       CASE WHEN n > 0 THEN fired / n END AS share
FROM (
  SELECT 'sales' AS rule_set, 1 AS version, 1 AS position, 'high_id_total' AS name, high_id AS fired, n FROM hits
  UNION ALL SELECT 'sales', 2, 1, 'high_id_total', high_id, n FROM hits
  UNION ALL SELECT 'ordering', 1, 1, 'base', high_id, n FROM hits
  UNION ALL SELECT 'ordering', 1, 2, 'offline_fee', offline, n FROM hits
  UNION ALL SELECT 'ordering', 1, 3, 'never_fires', positive_total, n FROM hits
  UNION ALL SELECT 'Ordering', 1, 1, 'base_upper', all_rows, n FROM hits
  UNION ALL SELECT 'channel_discount', 1, 1, 'online_two_pct', online, n FROM hits
  UNION ALL SELECT 'channel_discount', 1, 2, 'offline_list', not_online, n FROM hits
  UNION ALL SELECT 'channel_discount', 2, 1, 'online_three_pct', online, n FROM hits
  UNION ALL SELECT 'channel_discount', 2, 2, 'offline_list', not_online, n FROM hits
  UNION ALL SELECT 'channel_discount', 2, 3, 'tiny_orders', tiny, n FROM hits
  UNION ALL SELECT 'priority_fees', 1, 1, 'critical_fee', prio_c, n FROM hits
  UNION ALL SELECT 'priority_fees', 1, 2, 'high_fee', prio_h, n FROM hits
  UNION ALL SELECT 'priority_fees', 1, 3, 'relabel_blank', prio_blank, n FROM hits
  UNION ALL SELECT 'margin_flags', 1, 1, 'loss_maker', loss, n FROM hits
  UNION ALL SELECT 'margin_flags', 1, 2, 'thin_margin', thin, n FROM hits
  UNION ALL SELECT 'margin_flags', 1, 3, 'swap', cost_above_price, n FROM hits
  UNION ALL SELECT 'region_tax', 1, 1, 'eastern', eastern, n FROM hits
  UNION ALL SELECT 'region_tax', 1, 2, 'coral', coral, n FROM hits
  UNION ALL SELECT 'region_tax', 1, 3, 'isles_exempt', isles, n FROM hits
  UNION ALL SELECT 'region_tax', 1, 4, 'india_surcharge', india, n FROM hits
  UNION ALL SELECT 'region_tax', 1, 5, 'unknown_units', no_units, n FROM hits
) r
"""

