"""Validation of a rule catalog before any rule job uses it.

Problems, one row per catalog row and problem:
- duplicate_position: another row has the same rule_set, version and position;
- bad_condition: the condition is not a boolean SQL expression over the typed record;
- unknown_target: an assignment targets a column the typed record does not have;
- bad_expression: an assignment expression does not resolve over the typed record;
- case_clash: another rule_set name equals this one ignoring case only.

Set-level checks are DataFrame windows. Expression checks need Spark's parser and
analyzer, which run on the driver, so only the distinct expression texts are
brought there (the catalog is code, not data) and the verdicts are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.rules import bad_expressions
from ledgerline.schema import TYPED_FIELDS

KEY = ["rule_set", "version", "position", "name"]


def _bad_texts(spark: SparkSession, texts: DataFrame, want_boolean: bool) -> DataFrame:
    distinct = [r[0] for r in texts.distinct().collect()]
    bad = [(t,) for t in bad_expressions(spark, set(distinct), want_boolean)]
    return spark.createDataFrame(bad, "text string")


def catalog_problems(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """All problems of the catalog: rule_set, version, position, name, problem."""
    cat = catalog.select(*KEY, "condition", "assignments")

    dup_w = Window.partitionBy("rule_set", "version", "position")
    dups = (cat.withColumn("_n", F.count(F.lit(1)).over(dup_w))
            .where(F.col("_n") > 1)
            .select(*KEY, F.lit("duplicate_position").alias("problem")))

    names = catalog.select("rule_set").distinct()
    clash_w = Window.partitionBy(F.lower("rule_set"))
    clashing = (names.withColumn("_n", F.count(F.lit(1)).over(clash_w))
                .where(F.col("_n") > 1).select("rule_set"))
    clashes = cat.join(clashing, "rule_set", "left_semi").select(*KEY, F.lit("case_clash").alias("problem"))

    bad_cond = _bad_texts(spark, cat.select("condition"), True)
    conds = (cat.join(F.broadcast(bad_cond), cat["condition"].eqNullSafe(bad_cond["text"]), "left_semi")
             .select(*KEY, F.lit("bad_condition").alias("problem")))

    assigns = cat.select(*KEY, F.explode_outer("assignments").alias("a"))
    targets = (assigns.where(F.col("a").isNotNull()
                             & ~F.col("a.target").isin(*TYPED_FIELDS))
               .select(*KEY, F.lit("unknown_target").alias("problem")))
    bad_expr = _bad_texts(spark, assigns.where(F.col("a").isNotNull()).select(F.col("a.expression")), False)
    exprs = (assigns.where(F.col("a").isNotNull())
             .join(F.broadcast(bad_expr), F.col("a.expression").eqNullSafe(bad_expr["text"]), "left_semi")
             .select(*KEY, F.lit("bad_expression").alias("problem")))

    return dups.unionByName(clashes).unionByName(conds).unionByName(targets).unionByName(exprs).distinct()
