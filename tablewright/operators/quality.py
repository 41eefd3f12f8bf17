"""Data tests and table comparison.

A data test is a query whose rows are failures. :func:`data_test_verdict`
reduces them to one row: ``failures`` (the ``fail_calc`` over the failing rows,
after an optional ``limit``) and two flags comparing it with thresholds. Only
that one row ever reaches Spark's driver.

:func:`rows_missing` and :func:`diff_summary` compare two tables on a column
list. With plain equality a row containing NULL matches nothing, not even its
own copy; ``null_safe=True`` makes NULL equal to NULL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# A threshold is a comparison operator followed by a number, e.g. "!= 0" or "> 100".
_THRESHOLD = re.compile(r"^\s*(==|=|!=|<>|>=|<=|>|<)\s*(-?\d+(?:\.\d+)?)\s*$")


def _threshold(failures: Column, condition: str) -> Column:
    m = _THRESHOLD.match(condition)
    if not m:
        raise ValueError(f"threshold must be an operator and a number, not {condition!r}")
    op, text = m.group(1), m.group(2)
    number = F.lit(float(text) if "." in text else int(text))
    result = {
        "=": failures == number, "==": failures == number, "!=": failures != number,
        "<>": failures != number, ">": failures > number, ">=": failures >= number,
        "<": failures < number, "<=": failures <= number,
    }[op]
    return F.coalesce(result, F.lit(False))


def data_test_verdict(failing: DataFrame, fail_calc: str | Column = "count(*)", warn_if: str = "!= 0",
                      error_if: str = "!= 0", limit: int | None = None) -> DataFrame:
    """One row ``failures, should_warn, should_error``.

    ``limit`` applies before ``fail_calc``, so it caps a count. A NULL result
    gives false for both flags; the flags are independent.
    """
    rows = failing.limit(limit) if limit is not None else failing
    calc = F.expr(fail_calc) if isinstance(fail_calc, str) else fail_calc
    agg = rows.agg(calc.alias("failures"))
    return agg.select("failures",
                      _threshold(F.col("failures"), warn_if).alias("should_warn"),
                      _threshold(F.col("failures"), error_if).alias("should_error"))


def data_test_singular(spark: SparkSession, sql: str, fail_calc="count(*)", warn_if="!= 0",
                       error_if="!= 0", limit=None, **inputs: DataFrame) -> DataFrame:
    """Run a query whose rows are failures, over named (possibly ephemeral) inputs."""
    return data_test_verdict(spark.sql(sql, **inputs), fail_calc, warn_if, error_if, limit)


def failing_rows(df: DataFrame, kind: str, column: str, values: list[str] | None = None,
                 parent: DataFrame | None = None, parent_column: str | None = None) -> DataFrame:
    """Failing rows of a generic column test.

    * ``not_null``        -- each row where the column is NULL;
    * ``unique``          -- one row per non-NULL value held by several rows;
    * ``accepted_values`` -- each row whose non-NULL value is not listed;
    * ``relationships``   -- each row whose non-NULL value has no parent value.
    """
    c = F.col(column)
    if kind == "not_null":
        return df.filter(c.isNull())
    if kind == "unique":
        return (df.select(c.alias(column)).filter(c.isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")).filter("n_records > 1"))
    if kind == "accepted_values":
        if not values:
            raise ValueError("accepted_values needs a list of values")
        return df.filter(c.isNotNull() & ~c.isin(*values))
    if kind == "relationships":
        if parent is None or parent_column is None:
            raise ValueError("relationships needs a parent table and column")
        parents = parent.select(F.col(parent_column).alias("__parent")).dropna().dropDuplicates()
        return df.filter(c.isNotNull()).join(parents, c == F.col("__parent"), "left_anti")
    raise ValueError(f"unknown test kind {kind!r}")


def data_test_generic(df: DataFrame, kind: str, column: str, values=None, parent=None, parent_column=None,
                      warn_if="!= 0", error_if="!= 0", limit=None) -> DataFrame:
    """A generic column test reduced to its verdict."""
    return data_test_verdict(failing_rows(df, kind, column, values, parent, parent_column),
                             "count(*)", warn_if, error_if, limit)


@dataclass
class Rule:
    """One generic column test of a suite; ``parent`` is the table and column that relationships point to."""

    rule_id: int
    table: str
    column: str
    kind: str
    values: list[str] | None = None
    parent: tuple[str, str] | None = None
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    limit: int | None = None


def _verdicts(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """One verdict per rule from a single row with a count per rule."""
    rows = []
    for r in rules:
        failures = F.coalesce(F.col(f"r{r.rule_id}"), F.lit(0)).cast("bigint")
        if r.limit is not None:
            failures = F.least(failures, F.lit(r.limit))
        rows.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), failures.alias("failures"),
                             _threshold(failures, r.warn_if).alias("should_warn"), _threshold(failures, r.error_if).alias("should_error")))
    return counts.select(F.explode(F.array(*rows)).alias("verdict")).select("verdict.*")


def exact_text(column: str, data_type: DataType) -> Column:
    """A value's text in ``data_type``; equal values have equal text."""
    value = F.col(column).cast(data_type)
    return (value + 0.0 if isinstance(data_type, (FloatType, DoubleType)) else value).cast("string")


def rule_suite(rules: list[Rule], table: Callable[[str], DataFrame]) -> DataFrame:
    """``rule_id, failures, should_warn, should_error`` for every rule.

    Rules that judge rows alone (not_null, accepted_values) become one aggregate per table: one
    scan answers them all. Rules that compare rows (unique, relationships) take a further scan of
    their tables, in which each row gives one value per rule; all values of all rules and their
    parents meet in one shuffle, by rule and value, after copies were counted before it.
    """
    if bad := {r.kind for r in rules} - {"not_null", "accepted_values", "unique", "relationships"}:
        raise ValueError(f"unknown test kinds {sorted(bad)}")
    found, values = [], []
    for name in dict.fromkeys(r.table for r in rules):
        alone = [r for r in rules if r.table == name and r.kind in ("not_null", "accepted_values")]
        if alone:
            fails = [F.col(r.column).isNull() if r.kind == "not_null" else ~F.col(r.column).isin(*r.values) for r in alone]
            found.append(_verdicts(table(name).agg(*[F.count_if(f).alias(f"r{r.rule_id}") for f, r in zip(fails, alone)]), alone))
    compared = [r for r in rules if r.kind in ("unique", "relationships")]
    wanted = {}  # per table: the values it gives, as rule, text and whether it is the parent's side
    for r in compared:
        kind = table(r.table).schema[r.column].dataType
        if r.kind == "relationships":
            parent = table(r.parent[0])
            both = [F.lit(None).cast(t) for t in (kind, parent.schema[r.parent[1]].dataType)]
            kind = parent.select(F.coalesce(*both)).schema[0].dataType
            wanted.setdefault(r.parent[0], []).append((r.rule_id, exact_text(r.parent[1], kind), True))
        wanted.setdefault(r.table, []).append((r.rule_id, exact_text(r.column, kind), False))
    for name, sides in wanted.items():
        given = F.array(*[F.struct(F.lit(i).alias("rule_id"), text.alias("text"), F.lit(p).alias("is_parent")) for i, text, p in sides])
        values.append(table(name).select(F.explode(given).alias("value")).select("value.*").filter("text IS NOT NULL"))
    if compared:
        by_value = reduce(DataFrame.unionByName, values).groupBy("rule_id", "text").agg(
            F.count_if(~F.col("is_parent")).alias("rows"), F.max("is_parent").alias("known"))
        fails = {"unique": F.when(F.col("rows") > 1, 1), "relationships": F.when(~F.col("known"), F.col("rows"))}
        found.append(_verdicts(by_value.agg(*[F.sum(F.when(F.col("rule_id") == r.rule_id, fails[r.kind])).alias(f"r{r.rule_id}") for r in compared]), compared))
    if not found:
        raise ValueError("no rules")
    return reduce(DataFrame.unionByName, found)


def _eq(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else a == b


def rows_missing(a: DataFrame, b: DataFrame, columns: list[str] | None = None,
                 null_safe: bool = False) -> DataFrame:
    """Rows of ``a`` (on ``columns``) equal to no row of ``b``; copies in ``a`` each appear.

    ``b`` is reduced to distinct rows first, which bounds the build side and
    removes its skew.
    """
    cols = columns or a.columns
    left = a.select(*cols)
    right = b.select(*[F.col(c).alias(f"__b_{c}") for c in cols]).dropDuplicates()
    cond = reduce(lambda x, y: x & y, [_eq(F.col(c), F.col(f"__b_{c}"), null_safe) for c in cols])
    return left.join(right, cond, "left_anti")


def diff_counts(a: DataFrame, b: DataFrame, columns: list[str] | None = None, null_safe: bool = False,
                by: list[str] | None = None) -> DataFrame:
    """``row_count_difference`` and ``num_mismatched`` per ``by`` group, in one shuffle.

    Both sides are tagged and grouped by ``by`` plus the compared columns, with a
    count per side. A group with rows on both sides is matched (its extra copies
    do not count); any other group, or under plain equality a group holding a
    NULL, contributes all of its rows as mismatches.
    """
    by = by or []
    cols = columns or [c for c in a.columns if c not in by]
    tagged = (a.select(*by, *cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
              .unionByName(b.select(*by, *cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    groups = tagged.groupBy(*by, *cols).agg(F.sum("__a").alias("__na"), F.sum("__b").alias("__nb"))
    matched = (F.col("__na") > 0) & (F.col("__nb") > 0)
    if not null_safe:
        matched = matched & ~reduce(lambda x, y: x | y, [F.col(c).isNull() for c in cols])
    per_group = groups.select(*by, (F.col("__na") - F.col("__nb")).alias("__d"),
                              F.when(matched, F.lit(0)).otherwise(F.col("__na") + F.col("__nb")).alias("__m"))
    agg = per_group.groupBy(*by) if by else per_group
    return agg.agg(F.coalesce(F.sum("__d"), F.lit(0)).cast("bigint").alias("row_count_difference"),
                   F.coalesce(F.sum("__m"), F.lit(0)).cast("bigint").alias("num_mismatched"))


def diff_summary(a: DataFrame, b: DataFrame, columns: list[str] | None = None,
                 null_safe: bool = False) -> DataFrame:
    """One row: ``row_count_difference`` (rows of ``a`` minus rows of ``b``) and
    ``num_mismatched`` (unmatched rows of both sides)."""
    return diff_counts(a, b, columns, null_safe)
