"""The carrier jobs compared with their reference SQL on the smallest tables."""

import pytest

from tablewright.jobs import accounts, catalog_jobs, events, members, project, rate_cards, shipments
from tablewright.jobs import reference_sql as sql
from tablewright.streaming import jobs as streaming

from .helpers import duck, spark_bag, sql_bag

CASES = [
    (members.hash_key_member_versions, sql.MEMBER_VERSION_HASH_SQL),
    (members.string_as_time_signup, sql.SIGNUP_TIME_SQL),
    (shipments.timestamp_add_month, sql.REVIEW_TIME_SQL),
    (shipments.string_add_depot_code, sql.DEPOT_CODE_TEXT_SQL),
    (accounts.run_time_columns, sql.RUN_TIME_COLUMNS_SQL),
    (accounts.typed_null_placeholder, sql.TYPED_NULL_PLACEHOLDER_SQL),
    (members.constraint_not_null_member_id, sql.NULL_MEMBER_ID_SQL),
    (accounts.constraint_unique_account_code, sql.DUPLICATE_ACCOUNT_CODES_SQL),
    (accounts.constraint_unique_name_prefix, sql.DUPLICATE_NAME_PREFIXES_SQL),
    (shipments.constraint_primary_key_batch_lines, sql.BATCH_LINE_KEY_VIOLATIONS_SQL),
    (accounts.constraint_check_credit_limit, sql.NEGATIVE_CREDIT_SQL),
    (accounts.constraint_foreign_key_shipment_accounts, sql.SHIPMENT_ACCOUNT_ORPHANS_SQL),
    (accounts.constraint_foreign_key_parent_account, sql.ORPHAN_PARENT_SQL),
    (accounts.collated_account_match, sql.COLLATED_ACCOUNT_MATCH_SQL),
    (accounts.data_test_verdict_credit_limit, sql.NEGATIVE_CREDIT_VERDICT_SQL),
    (accounts.data_test_verdict_limited, sql.NEGATIVE_CREDIT_LIMITED_VERDICT_SQL),
    (accounts.data_test_verdict_sum, sql.CLOSED_NEGATIVE_CREDIT_VERDICT_SQL),
    (accounts.test_unique_account_code, sql.UNIQUE_ACCOUNT_CODE_VERDICT_SQL),
    (accounts.apply_contract_accounts, sql.ACCOUNTS_CONTRACT_SQL),
    (accounts.guarded_publish_accounts, sql.ACCOUNT_VIOLATIONS_SQL),
    (shipments.snapshot_shipment_lines, sql.SHIPMENT_LINE_HISTORY_SQL),
    (shipments.singular_test_fee_missing, sql.FEE_MISSING_VERDICT_SQL),
    (shipments.ephemeral_current_lines_test, sql.NON_POSITIVE_WEIGHT_VERDICT_SQL),
    (shipments.test_not_null_shipment_id, sql.NULL_SHIPMENT_ID_VERDICT_SQL),
    (shipments.test_accepted_values_status, sql.STATUS_VALUES_VERDICT_SQL),
    (shipments.read_source_shipments, sql.SHIPMENTS_RAW_SQL),
    (shipments.incremental_append_shipments, sql.SHIPMENTS_LOG_SQL),
    (shipments.incremental_upsert_shipments, sql.SHIPMENTS_CURRENT_SQL),
    (shipments.incremental_restart_after_stop, sql.SHIPMENTS_CURRENT_SQL),
    (shipments.incremental_new_rows_by_watermark, sql.SHIPMENTS_FEED_SQL),
    (shipments.full_refresh_shipments_current, sql.SHIPMENTS_CURRENT_SQL),
    (shipments.partitioned_upsert_shipments, sql.SHIPMENTS_CURRENT_PARTITIONED_SQL),
    (shipments.materialize_account_daily_fees, sql.ACCOUNT_DAILY_FEES_SQL),
    (shipments.incremental_account_daily_fees, sql.ACCOUNT_DAILY_FEES_SQL),
    (shipments.materialize_view_open_shipments, sql.OPEN_SHIPMENTS_SQL),
    (shipments.delete_by_keys_shipments, sql.DELETE_BY_KEYS_SQL),
    (shipments.upsert_one_batch_shipments, sql.UPSERT_ONE_BATCH_SQL),
    (shipments.align_batch_to_target, sql.ALIGN_TO_TARGET_SQL),
    (shipments.update_where_stale_in_transit, sql.STALE_IN_TRANSIT_SQL),
    (shipments.upsert_then_validate_shipments, sql.MERGED_LINE_KEY_VIOLATIONS_SQL),
    (shipments.audit_incremental_vs_full_refresh, sql.INCREMENTAL_VS_FULL_REFRESH_SQL),
    (members.incremental_upsert_members, sql.MEMBERS_LATEST_SQL),
    (members.upsert_members_by_email_expression, sql.UPSERT_BY_EMAIL_SQL),
    (members.snapshot_members_timestamp, sql.MEMBER_HISTORY_TIMESTAMP_SQL),
    (members.snapshot_members_check_cols, sql.MEMBER_HISTORY_CHECK_COLS_SQL),
    (members.snapshot_members_check_all, sql.MEMBER_HISTORY_CHECK_ALL_SQL),
    (members.snapshot_restart_after_stop, sql.MEMBER_HISTORY_TIMESTAMP_SQL),
    (members.snapshot_init_members, sql.MEMBER_HISTORY_INIT_SQL),
    (members.snapshot_changes_members, sql.MEMBER_CHANGES_SQL),
    (members.snapshot_close_members, sql.MEMBER_HISTORY_CLOSED_SQL),
    (members.snapshot_insert_members, sql.MEMBER_HISTORY_TWO_RUNS_SQL),
    (members.members_as_of, sql.MEMBERS_AS_OF_SQL),
    (members.current_members_per_account, sql.CURRENT_MEMBERS_PER_ACCOUNT_SQL),
    (members.snapshot_history_audit, sql.HISTORY_AUDIT_SQL),
    (members.test_relationships_member_accounts, sql.MEMBER_ACCOUNT_VERDICT_SQL),
    (members.rows_missing_between_extracts, sql.ROWS_MISSING_SQL),
    (members.diff_member_extracts, sql.EXTRACT_DIFF_SQL),
    (members.diff_member_extracts_null_safe, sql.EXTRACT_DIFF_NULL_SAFE_SQL),
    (events.event_state_history, sql.EVENT_STATE_HISTORY_SQL),
    (streaming.stream_append_shipments, sql.SHIPMENTS_LOG_SQL),
    (streaming.stream_upsert_shipments, sql.SHIPMENTS_CURRENT_SQL),
    (streaming.stream_snapshot_members, sql.MEMBER_HISTORY_TIMESTAMP_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("job, reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, con, job, reference):
    df = job(spark, small_dir)
    assert spark_bag(df) == sql_bag(con, reference, df.columns)


def test_seed_load_matches_python_csv(spark, small_dir):
    import csv
    import io
    files = spark.read.parquet(f"{small_dir}/rate_card_files.parquet").collect()
    out = rate_cards.seed_load_rate_cards(spark, small_dir)
    expected = 0
    for f in files:
        text = f.content[1:] if f.content.startswith("﻿") else f.content
        expected += len(list(csv.reader(io.StringIO(text, newline="")))) - 1
    assert out.count() == expected
    streamed = streaming.stream_load_rate_card_files(spark, small_dir)
    assert spark_bag(streamed) == spark_bag(out)


def test_data_test_suite_against_brute_force(spark, small_dir):
    import pandas as pd
    tables = {t: pd.read_parquet(f"{small_dir}/{t}.parquet") for t in
              ["accounts", "shipment_batches", "member_extracts", "rate_card_files"]}
    rules = pd.read_parquet(f"{small_dir}/column_rules.parquet")
    got = {r.rule_id: (r.failures, r.should_warn, r.should_error)
           for r in project.data_test_suite(spark, small_dir).collect()}

    def compare(n, cond):
        op, num = cond.split()
        num = int(num)
        return {"!=": n != num, ">": n > num, "=": n == num, ">=": n >= num, "<": n < num, "<=": n <= num}[op]

    for r in rules.itertuples():
        col = tables[r.table_name][r.column_name]
        if r.test_kind == "not_null":
            n = int(col.isna().sum())
        elif r.test_kind == "unique":
            counts = col.dropna().value_counts()
            n = int((counts > 1).sum())
        elif r.test_kind == "accepted_values":
            n = int((col.notna() & ~col.isin(r.argument.split(","))).sum())
        else:
            pt, pc = r.argument.split(".")
            n = int((col.notna() & ~col.isin(set(tables[pt][pc].dropna()))).sum())
        if pd.notna(r.fail_limit):
            n = min(n, int(r.fail_limit))
        assert got[r.rule_id] == (n, compare(n, r.warn_if), compare(n, r.error_if)), r.rule_id


def test_catalog_profile_counts(spark, small_dir):
    import duckdb
    prof = {(r.table_name, r.column_name): r for r in catalog_jobs.catalog_profile_approx(spark, small_dir).collect()}
    listing = catalog_jobs.catalog_listing(spark, small_dir).collect()
    assert len(listing) == len(prof) == 45
    for (table, column), r in prof.items():
        path = f"{small_dir}/{table}.parquet"
        n, nulls, distinct = duckdb.sql(
            f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM \'{path}\'').fetchall()[0]
        assert (r.row_count, r.null_count) == (n, nulls)
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct


def test_build_entry_point_runs_every_node(spark, small_dir):
    kinds = [r.kind for r in project.build_entry_point(spark, small_dir).collect()]
    assert kinds[:5] == ["seed", "incremental", "table", "view", "snapshot"] and kinds.count("test") == 18


def test_a_repeated_suite_run_replaces_its_own_verdicts(spark, wh):
    rules = spark.createDataFrame([(1, "t", "k", "not_null", None, "!= 0", "> 5", None)],
                                  "rule_id long, table_name string, column_name string, test_kind string, argument string, warn_if string, error_if string, fail_limit int")
    first, second = project.SUITE_RUNS[:2]
    for run_at, nulls in ((first, 1), (second, 2), (first, 7)):
        found = project.run_suite_at(wh, run_at, rules, lambda _: spark.createDataFrame([(None,)] * nulls, "k int"))
    assert sorted((r.run_at, r.failures, r.should_error) for r in found.collect()) == [(first, 7, True), (second, 2, False)]
