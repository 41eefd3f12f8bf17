"""Column contracts and table constraints, enforced as Spark jobs.

Spark accepts ``NOT NULL`` without enforcing it on file tables and rejects
``CHECK`` and ``PRIMARY KEY``, so every constraint here is a query returning the
rows that break it:

* :class:`NotNull`     -- a NULL in the column;
* :class:`Unique`      -- a non-NULL key held by several rows (optionally on
  string prefixes); keys with a NULL part never violate;
* :class:`PrimaryKey`  -- unique and not NULL;
* :class:`Check`       -- the predicate is false (NULL passes, as in SQL);
* :class:`ForeignKey`  -- a non-NULL key with no parent row.

Duplicate detection is a ``groupBy().count()``, a partial aggregate, so one hot
key is counted map-side rather than in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)
from pyspark.sql.types import _parse_datatype_string

# Integer widths share one family: a contract column of any width accepts any other.
_INTEGER_FAMILY = (ByteType, ShortType, IntegerType, LongType)


class ContractError(ValueError):
    """A frame's columns do not match the declared contract."""


class ConstraintViolation(RuntimeError):
    """A write was refused; ``violations`` holds the offending rows."""

    def __init__(self, table: str, violations: DataFrame):
        super().__init__(f"constraints violated; {table} was left unchanged")
        self.table = table
        self.violations = violations


def _parse_type(t) -> DataType:
    if isinstance(t, DataType):
        return t
    return _parse_datatype_string(t)


def contract_schema(contract) -> StructType:
    """A contract as a schema: a ``StructType`` or ``[(name, type), ...]``."""
    if isinstance(contract, StructType):
        return contract
    fields = []
    for name, t in contract:
        if t is None or (isinstance(t, str) and not t.strip()):
            raise ContractError(f"contract column {name} has no type")
        fields.append(StructField(name, _parse_type(t), True))
    return StructType(fields)


def _same_family(declared: DataType, actual: DataType) -> bool:
    if declared == actual:
        return True
    return isinstance(declared, _INTEGER_FAMILY) and isinstance(actual, _INTEGER_FAMILY)


def contract_mismatches(df: DataFrame, contract) -> list[str]:
    """Human-readable differences between a frame and a contract."""
    schema = contract_schema(contract)
    actual = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, t in declared.items():
        if name not in actual:
            problems.append(f"missing column {name} {t.simpleString()}")
        elif not _same_family(t, actual[name]):
            problems.append(f"column {name} is {actual[name].simpleString()}, declared {t.simpleString()}")
    for name in actual:
        if name not in declared:
            problems.append(f"extra column {name}")
    return problems


def apply_contract(df: DataFrame, contract) -> DataFrame:
    """Check names and types against a contract, then order columns as declared.

    Names match exactly (reserved words are fine: columns are quoted); integer
    widths form one family and are cast to the declared width.
    """
    problems = contract_mismatches(df, contract)
    if problems:
        raise ContractError("contract not met: " + "; ".join(problems))
    schema = contract_schema(contract)
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _cols(columns) -> list[str]:
    if isinstance(columns, str):
        return [c.strip() for c in columns.split(",") if c.strip()]
    return list(columns)


def _any_null(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


class Constraint:
    """Base class: ``violations(df)`` returns the rows of ``df`` that break it."""

    name: str

    def violations(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class NotNull(Constraint):
    column: str
    name: str = ""

    def __post_init__(self):
        self.name = self.name or f"not_null_{self.column}"

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.column).isNull())


@dataclass
class Unique(Constraint):
    """No two rows share a non-NULL key; ``prefix_lengths`` constrains the first
    N characters of string columns (``None`` entries use the whole value)."""

    columns: list[str] | str
    prefix_lengths: list[int | None] | None = None
    name: str = ""

    def __post_init__(self):
        self.columns = _cols(self.columns)
        self.name = self.name or "unique_" + "_".join(self.columns)

    def key_exprs(self) -> list[Column]:
        lengths = self.prefix_lengths or [None] * len(self.columns)
        return [F.col(c) if n is None else F.substring(F.col(c), 1, n)
                for c, n in zip(self.columns, lengths)]

    def key_names(self) -> list[str]:
        lengths = self.prefix_lengths or [None] * len(self.columns)
        return [c if n is None else f"{c}_prefix" for c, n in zip(self.columns, lengths)]

    def groups(self, df: DataFrame) -> DataFrame:
        """One row per repeated key with its row count as ``rows``."""
        keys = [e.alias(n) for e, n in zip(self.key_exprs(), self.key_names())]
        keyed = df.select(*keys)
        return (keyed.filter(~_any_null([F.col(n) for n in self.key_names()]))
                .groupBy(*self.key_names()).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1))

    def violations(self, df: DataFrame) -> DataFrame:
        names = self.key_names()
        keyed = df.withColumns(dict(zip([f"__u{i}" for i in range(len(names))], self.key_exprs())))
        dup = self.groups(df).select(*[F.col(n).alias(f"__u{i}") for i, n in enumerate(names)])
        return keyed.join(dup, [f"__u{i}" for i in range(len(names))], "left_semi").drop(
            *[f"__u{i}" for i in range(len(names))])


@dataclass
class PrimaryKey(Constraint):
    columns: list[str] | str
    name: str = ""

    def __post_init__(self):
        self.columns = _cols(self.columns)
        self.name = self.name or "pk_" + "_".join(self.columns)

    def groups(self, df: DataFrame) -> DataFrame:
        """One row per key group with a NULL part or several rows (NULLs group
        together), with ``rows`` and ``reason`` (``null_key`` or ``duplicate_key``)."""
        cols = [F.col(c) for c in self.columns]
        counted = df.groupBy(*self.columns).agg(F.count(F.lit(1)).alias("rows"))
        return (counted.withColumn("reason", F.when(_any_null(cols), F.lit("null_key"))
                                   .when(F.col("rows") > 1, F.lit("duplicate_key")))
                .filter(F.col("reason").isNotNull()))

    def violations(self, df: DataFrame) -> DataFrame:
        nulls = df.filter(_any_null([F.col(c) for c in self.columns]))
        return nulls.unionByName(Unique(self.columns).violations(df))


@dataclass
class Check(Constraint):
    expression: str | Column
    name: str = ""

    def __post_init__(self):
        self.name = self.name or "check"

    def violations(self, df: DataFrame) -> DataFrame:
        cond = F.expr(self.expression) if isinstance(self.expression, str) else self.expression
        # "= false" drops NULL (a check passes on NULL) and simplifies to a
        # negated comparison that reaches the Parquet scan as a pushed filter.
        return df.filter(cond == F.lit(False))


@dataclass
class ForeignKey(Constraint):
    """Each non-NULL key has a parent row; the parent keys are made distinct first."""

    columns: list[str] | str
    parent: DataFrame = field(repr=False, default=None)
    parent_columns: list[str] | str | None = None
    name: str = ""

    def __post_init__(self):
        self.columns = _cols(self.columns)
        self.parent_columns = _cols(self.parent_columns or self.columns)
        self.name = self.name or "fk_" + "_".join(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        names = [f"__f{i}" for i in range(len(self.columns))]
        parents = (self.parent.select(*[F.col(p).alias(n) for p, n in zip(self.parent_columns, names)])
                   .dropna().dropDuplicates())
        keyed = df.withColumns({n: F.col(c) for n, c in zip(names, self.columns)})
        return (keyed.filter(~_any_null([F.col(n) for n in names]))
                .join(parents, names, "left_anti").drop(*names))


def constraint_not_null(df: DataFrame, column: str) -> DataFrame:
    return NotNull(column).violations(df)


def constraint_unique(df: DataFrame, columns, prefix_lengths=None) -> DataFrame:
    return Unique(columns, prefix_lengths).groups(df)


def constraint_primary_key(df: DataFrame, columns) -> DataFrame:
    return PrimaryKey(columns).groups(df)


def constraint_check(df: DataFrame, expression) -> DataFrame:
    return Check(expression).violations(df)


def constraint_foreign_key(df: DataFrame, columns, parent: DataFrame, parent_columns=None) -> DataFrame:
    return ForeignKey(columns, parent, parent_columns).violations(df)


def with_broken_rules(rows: DataFrame, rules: list[Constraint], within: str | None = None) -> DataFrame:
    """``rows`` with ``broken_rules``: the names of all constraints that a row breaks, in their
    order, joined by a comma; NULL if it keeps them all. Keys must be unique among the rows with
    the same value of ``within``, a column without NULLs, or among all."""
    found, broken = rows, []
    for i, rule in enumerate(rules):
        mark = F.col(f"__mark{i}")
        if isinstance(rule, NotNull):
            fails = F.col(rule.column).isNull()
        elif isinstance(rule, Check):
            fails = (F.expr(rule.expression) if isinstance(rule.expression, str) else rule.expression) == F.lit(False)
        elif isinstance(rule, (Unique, PrimaryKey)):
            unique = rule if isinstance(rule, Unique) else Unique(rule.columns)
            if within:
                lengths = unique.prefix_lengths or [None] * len(unique.columns)
                unique = Unique([within, *unique.columns], [None, *lengths])
            found = _marked(found, unique.key_exprs(), unique.groups(rows).select(*unique.key_names()), i)
            fails = mark.isNotNull()
            if isinstance(rule, PrimaryKey):
                fails = fails | _any_null(unique.key_exprs())
        elif isinstance(rule, ForeignKey):
            key = [F.col(c) for c in rule.columns]
            found = _marked(found, key, rule.parent.select(*rule.parent_columns).dropna().dropDuplicates(), i)
            fails = mark.isNull() & ~_any_null(key)
        else:
            raise ValueError(f"{rule.name} cannot be judged row by row")
        broken.append(F.when(fails, F.lit(rule.name)))
    return found.select(*rows.columns, F.nullif(F.concat_ws(",", *broken), F.lit("")).alias("broken_rules"))


def _marked(rows: DataFrame, key: list[Column], keys: DataFrame, i: int) -> DataFrame:
    """``rows`` with a column ``__mark<i>`` that is true where ``keys``, a distinct list, hold the key and NULL elsewhere."""
    names = [f"__key{i}_{j}" for j in range(len(key))]
    same = reduce(lambda a, b: a & b, [k == F.col(n) for k, n in zip(key, names)])
    return rows.join(keys.toDF(*names).withColumn(f"__mark{i}", F.lit(True)), same, "left").drop(*names)


def all_violations(df: DataFrame, constraints: list[Constraint], columns: list[str] | None = None) -> DataFrame:
    """Every violating row of every constraint, tagged with ``constraint_name``.

    One union, so all checks run as one job over the same input.
    """
    keep = columns or df.columns
    parts = [c.violations(df).select(F.lit(c.name).alias("constraint_name"), *keep) for c in constraints]
    return reduce(DataFrame.unionByName, parts)
