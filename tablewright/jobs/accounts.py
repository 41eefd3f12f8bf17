"""Account master checks: contract, constraints, guarded publish and data tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.scalars import collated_key, run_date, run_time, typed_null
from tablewright.jobs.common import accounts, shipments
from tablewright.operators.contracts import (
    Check,
    ConstraintViolation,
    ForeignKey,
    PrimaryKey,
    Unique,
    apply_contract,
    constraint_check,
    constraint_foreign_key,
)
from tablewright.operators.quality import data_test_generic, data_test_verdict
from tablewright.plans.runs import guarded_replace
from tablewright.plans.warehouse import Warehouse

# The declared column contract of the published accounts table, in order.
ACCOUNTS_CONTRACT = [
    ("account_id", "bigint"), ("account_code", "string"), ("status", "string"),
    ("credit_limit", "decimal(12,2)"), ("country", "string"), ("parent_account_id", "bigint"),
    ("created_at", "timestamp_ntz"), ("name", "string"), ("email", "string"),
]
# The run time fixed for run_time_columns.
RUN_AT = _dt.datetime(2024, 4, 1, 6, 0, 0)
# Placeholder columns and their declared types.
PLACEHOLDERS = [("closed_at", "timestamp_ntz"), ("risk_score", "double"), ("segment", "string")]
NAME_PREFIX_LENGTH = 10


def account_constraints(parent: DataFrame) -> list:
    """The constraints accounts must pass before publication."""
    return [
        PrimaryKey(["account_id"], name="pk_account_id"),
        Unique(["account_code"], name="unique_account_code"),
        Check("credit_limit >= 0", name="check_credit_limit"),
        ForeignKey(["parent_account_id"], parent, ["account_id"], name="fk_parent_account"),
    ]


def run_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account stamped with the run's time and date."""
    return accounts(spark, data_dir).select("account_id", run_time(RUN_AT).alias("run_at"),
                                            run_date(RUN_AT).alias("run_date"))


def typed_null_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with typed NULL placeholder columns."""
    return accounts(spark, data_dir).select("account_id", *[typed_null(t).alias(n) for n, t in PLACEHOLDERS])


def apply_contract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts checked against their contract and put in declared order."""
    return apply_contract(accounts(spark, data_dir), ACCOUNTS_CONTRACT)


def guarded_publish_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``accounts_clean`` only if every constraint holds.

    Returns one row per violating row and constraint; an empty result means
    the table was published. On a violation the previous table is kept.
    """
    wh = Warehouse.for_run(spark, "accounts")
    src = accounts(spark, data_dir)
    try:
        guarded_replace(wh, "accounts_clean", apply_contract(src, ACCOUNTS_CONTRACT), account_constraints(src))
    except ConstraintViolation as err:
        return err.violations.select("constraint_name", "account_id")
    return spark.createDataFrame([], "constraint_name string, account_id bigint")


def constraint_unique_account_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return Unique(["account_code"]).groups(accounts(spark, data_dir)).select("account_code", "rows")


def constraint_unique_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name prefixes (first 10 characters) shared by several accounts."""
    groups = Unique(["name"], [NAME_PREFIX_LENGTH]).groups(accounts(spark, data_dir))
    return groups.select(F.col("name_prefix"), "rows")


def constraint_check_credit_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_check(accounts(spark, data_dir), "credit_limit >= 0").select("account_id", "credit_limit")


def constraint_foreign_key_parent_account(spark: SparkSession, data_dir: str) -> DataFrame:
    src = accounts(spark, data_dir)
    return constraint_foreign_key(src, ["parent_account_id"], src, ["account_id"]).select(
        "account_id", "parent_account_id")


def constraint_foreign_key_shipment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment account codes with no account, with their row counts."""
    orphans = constraint_foreign_key(shipments(spark, data_dir).select("account_code"), ["account_code"],
                                     accounts(spark, data_dir), ["account_code"])
    return orphans.groupBy("account_code").agg(F.count(F.lit(1)).alias("rows"))


def collated_account_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipment account code: accounts matching exactly, and matching when
    case and accents are ignored.

    Shipment codes are made distinct and accounts are counted per code before
    the join, so the join sees each code once on either side however hot it is.
    """
    codes = shipments(spark, data_dir).select("account_code").dropna().distinct()
    acct = accounts(spark, data_dir).groupBy(F.col("account_code").alias("acct_code")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = codes.join(acct, collated_key("account_code") == collated_key("acct_code"), "left")
    return joined.groupBy("account_code").agg(
        F.coalesce(F.sum(F.when(F.col("acct_code") == F.col("account_code"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("exact_matches"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("collated_matches"))


def _negative_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts(spark, data_dir).filter(F.col("credit_limit") < 0)


def data_test_verdict_credit_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_test_verdict(_negative_credit(spark, data_dir), "count(*)", "!= 0", "> 3")


def data_test_verdict_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same verdict with at most two failing rows counted."""
    return data_test_verdict(_negative_credit(spark, data_dir), "count(*)", "!= 0", "> 3", limit=2)


def data_test_verdict_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict measured as the total negative credit of closed accounts."""
    failing = _negative_credit(spark, data_dir).filter(F.col("status") == "closed")
    verdict = data_test_verdict(failing, "sum(-credit_limit)", "> 0", "> 100000")
    return verdict.select(F.col("failures").cast("decimal(22,2)").alias("failures"), "should_warn", "should_error")


def test_unique_account_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_test_generic(accounts(spark, data_dir), "unique", "account_code")
