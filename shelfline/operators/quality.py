"""Data-quality rules evaluated as Spark aggregations.

A rule suite is a small table of rule definitions (``rule_suites``): each row names a suite,
a rule number, a kind (``not_null`` or ``between``), a column and, for ``between``, optional
bounds and whether each bound itself fails. The definitions are configuration, read once on
the driver to build column predicates; the table they check is scanned once for all rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    suite_name: str
    rule_no: int
    rule_kind: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool | None = None
    strict_max: bool | None = None


# The rule suite of the catalog checkpoint: descriptions present, 500 < price <= 10000.
CATALOG_WARNING = (
    Rule("catalog_warning", 1, "not_null", "description"),
    Rule("catalog_warning", 2, "between", "price", 500.0, 10000.0, True, False),
)


def load_rules(rule_suites: DataFrame) -> list[Rule]:
    """Rule definitions from a rule table, one per (suite_name, rule_no)."""
    rows = rule_suites.dropDuplicates(["suite_name", "rule_no"]).orderBy("suite_name", "rule_no").collect()
    return [
        Rule(r.suite_name, int(r.rule_no), r.rule_kind, r.column_name, r.min_value, r.max_value, r.strict_min, r.strict_max)
        for r in rows
    ]


def fails(rule: Rule) -> Column:
    """True for a row that breaks the rule. A null breaks ``not_null`` and never ``between``."""
    c = F.col(rule.column_name)
    if rule.rule_kind == "not_null":
        return c.isNull()
    if rule.rule_kind != "between":
        raise ValueError(f"unknown rule kind {rule.rule_kind!r}")
    x = c.cast("double")
    bad = F.isnan(x)
    if rule.min_value is not None:
        lo = F.lit(float(rule.min_value))
        bad = bad | ((x <= lo) if rule.strict_min else (x < lo))
    if rule.max_value is not None:
        hi = F.lit(float(rule.max_value))
        bad = bad | ((x >= hi) if rule.strict_max else (x > hi))
    return c.isNotNull() & bad


def _rule_metrics(rule: Rule, i: int) -> list[Column]:
    c = F.col(rule.column_name)
    missing = F.count_if(c.isNull()) if rule.rule_kind == "between" else F.lit(0).cast("bigint")
    return [missing.alias(f"m{i}"), F.count_if(fails(rule)).alias(f"u{i}")]


def run_rules(table: DataFrame, rules: list[Rule]) -> DataFrame:
    """One result row per rule from one aggregation over ``table``."""
    if not rules:
        raise ValueError("no rules to run")
    metrics = [F.count(F.lit(1)).alias("n")]
    for i, rule in enumerate(rules):
        metrics.extend(_rule_metrics(rule, i))
    agg = table.agg(*metrics)
    entries = [
        F.struct(
            F.lit(r.suite_name).alias("suite_name"),
            F.lit(r.rule_no).cast("int").alias("rule_no"),
            F.lit(r.rule_kind).alias("rule_kind"),
            F.lit(r.column_name).alias("column_name"),
            F.col("n").cast("bigint").alias("element_count"),
            F.col(f"m{i}").cast("bigint").alias("missing_count"),
            F.col(f"u{i}").cast("bigint").alias("unexpected_count"),
        )
        for i, r in enumerate(rules)
    ]
    rows = agg.select(F.inline(F.array(*entries)))
    denominator = F.when(F.col("rule_kind") == "between", F.col("element_count") - F.col("missing_count")).otherwise(
        F.col("element_count")
    )
    rows = rows.withColumn(
        "unexpected_percent", F.when(denominator > 0, F.lit(100.0) * F.col("unexpected_count") / denominator)
    ).withColumn("success", F.col("unexpected_count") == 0)
    suite = Window.partitionBy("suite_name")
    return rows.withColumn("suite_success", F.min(F.col("success").cast("int")).over(suite) == 1)


def run_suite(table: DataFrame, rule_suites: DataFrame) -> DataFrame:
    """Every rule of every suite on ``table`` in one pass, one result row per rule."""
    return run_rules(table, load_rules(rule_suites)).select(
        "suite_name",
        "rule_no",
        "rule_kind",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
        "suite_success",
    )


def check_not_null(table: DataFrame, column: str = "description") -> DataFrame:
    """Rule: no value of ``column`` may be null; the failing share is over all rows."""
    res = run_rules(table, [Rule("adhoc", 1, "not_null", column)])
    return res.select("element_count", "unexpected_count", "unexpected_percent", "success")


def check_between(
    table: DataFrame,
    column: str = "price",
    min_value: float | None = 500.0,
    max_value: float | None = 10000.0,
    strict_min: bool = True,
    strict_max: bool = False,
) -> DataFrame:
    """Rule: ``column`` within bounds; nulls are missing, not failing; share over non-null rows."""
    res = run_rules(table, [Rule("adhoc", 1, "between", column, min_value, max_value, strict_min, strict_max)])
    return res.select("element_count", "missing_count", "unexpected_count", "unexpected_percent", "success")


def failing_rows(table: DataFrame, rule_suites: DataFrame, key: str = "item_id") -> DataFrame:
    """One row per rule and failing row of ``table``, with the failing value as text.

    Each row of ``table`` is read once: the rules it breaks are collected in an array and
    exploded, instead of one scan per rule."""
    rules = load_rules(rule_suites)
    hits = [
        F.when(
            fails(r),
            F.struct(
                F.lit(r.suite_name).alias("suite_name"),
                F.lit(r.rule_no).cast("int").alias("rule_no"),
                (F.lit(None).cast("string") if r.rule_kind == "not_null" else F.col(r.column_name).cast("string")).alias(
                    "value"
                ),
            ),
        )
        for r in rules
    ]
    exploded = table.select(key, F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("_f"))
    return exploded.select("_f.suite_name", "_f.rule_no", key, "_f.value")


def run_name(run_time: datetime, suite_name: Column) -> Column:
    """Run name: the run time as yyyyMMdd-HHmmss, a dash and the suite name."""
    return F.concat(F.date_format(F.lit(run_time).cast("timestamp"), "yyyyMMdd-HHmmss"), F.lit("-"), suite_name)


def quality_run(table: DataFrame, rule_suites: DataFrame, run_time: datetime) -> DataFrame:
    """Suite results stamped with a run name and time, one row per suite and rule."""
    res = run_suite(table, rule_suites)
    return res.select(
        run_name(run_time, F.col("suite_name")).alias("run_name"),
        F.lit(run_time).cast("timestamp").alias("run_time"),
        "suite_name",
        "rule_no",
        "rule_kind",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "success",
        "suite_success",
    )


def validation_report(history: DataFrame, rule_suites: DataFrame) -> DataFrame:
    """Stored runs with their status: failed, incomplete (a rule result is missing) or passed."""
    stored = history.dropDuplicates(["run_name", "rule_no"])
    per_suite = rule_suites.dropDuplicates(["suite_name", "rule_no"]).groupBy("suite_name").agg(
        F.count(F.lit(1)).alias("_rules")
    )
    runs = stored.groupBy("run_name").agg(
        F.first("suite_name").alias("suite_name"),
        F.min("run_time").alias("run_time"),
        F.count(F.lit(1)).alias("rules_stored"),
        F.count_if(~F.col("success")).alias("rules_failed"),
    )
    runs = runs.join(per_suite, "suite_name", "left")
    complete = F.coalesce(F.col("rules_stored") == F.col("_rules"), F.lit(False))
    status = F.when(F.col("rules_failed") > 0, F.lit("failed")).when(~complete, F.lit("incomplete")).otherwise(F.lit("passed"))
    return runs.select(
        "run_name",
        "suite_name",
        "run_time",
        F.col("rules_stored").cast("bigint"),
        F.col("rules_failed").cast("bigint"),
        complete.alias("complete"),
        status.alias("status"),
    )


def validation_daily_summary(history: DataFrame, rule_suites: DataFrame) -> DataFrame:
    """Per suite and UTC day: runs, passed, failed, incomplete and the worst unexpected count."""
    report = validation_report(history, rule_suites)
    stored = history.dropDuplicates(["run_name", "rule_no"])
    worst = stored.groupBy("run_name").agg(F.max("unexpected_count").alias("_worst"))
    runs = report.join(worst, "run_name", "left").withColumn("day", F.to_date("run_time"))
    return runs.groupBy("suite_name", "day").agg(
        F.count_distinct("run_name").alias("runs"),
        F.count_if(F.col("status") == "passed").alias("passed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "incomplete").alias("incomplete"),
        F.max("_worst").alias("worst_unexpected"),
    ).select("suite_name", "day", F.col("runs").cast("bigint"), "passed", "failed", "incomplete", "worst_unexpected")


# Reference SQL (DuckDB dialect over tables registered under their names), used by the tests.

CHECK_NOT_NULL_SQL = """
SELECT COUNT(*) AS element_count, COUNT(*) FILTER (WHERE description IS NULL) AS unexpected_count,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE description IS NULL) / COUNT(*) END AS unexpected_percent,
       COUNT(*) FILTER (WHERE description IS NULL) = 0 AS success
FROM item_catalog
"""

CHECK_BETWEEN_SQL = """
SELECT n AS element_count, m AS missing_count, u AS unexpected_count,
       CASE WHEN n - m > 0 THEN 100.0 * u / (n - m) END AS unexpected_percent, u = 0 AS success
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE price IS NULL) AS m,
             COUNT(*) FILTER (WHERE price IS NOT NULL AND (isnan(price) OR price <= 500 OR price > 10000)) AS u
      FROM item_catalog) s
"""

VALIDATION_REPORT_SQL = """
WITH h AS (SELECT * FROM validation_history QUALIFY ROW_NUMBER() OVER (PARTITION BY run_name, rule_no ORDER BY run_time) = 1),
     s AS (SELECT suite_name, COUNT(DISTINCT rule_no) AS rules FROM rule_suites GROUP BY suite_name),
     r AS (SELECT run_name, MIN(suite_name) AS suite_name, MIN(run_time) AS run_time, COUNT(*) AS rules_stored,
                  COUNT(*) FILTER (WHERE NOT success) AS rules_failed FROM h GROUP BY run_name)
SELECT r.run_name, r.suite_name, r.run_time, r.rules_stored, r.rules_failed,
       COALESCE(r.rules_stored = s.rules, false) AS complete,
       CASE WHEN r.rules_failed > 0 THEN 'failed' WHEN NOT COALESCE(r.rules_stored = s.rules, false) THEN 'incomplete'
            ELSE 'passed' END AS status
FROM r LEFT JOIN s ON s.suite_name = r.suite_name
"""
