"""Jobs on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from tablewright.jobs import accounts, members, shipments
from tablewright.jobs import reference_sql as sql

from .helpers import duck, plain_history, spark_bag, sql_bag

CASES = [
    (shipments.incremental_upsert_shipments, sql.SHIPMENTS_CURRENT_SQL),
    (shipments.full_refresh_shipments_current, sql.SHIPMENTS_CURRENT_SQL),
    (shipments.materialize_account_daily_fees, sql.ACCOUNT_DAILY_FEES_SQL),
    (shipments.upsert_one_batch_shipments, sql.UPSERT_ONE_BATCH_SQL),
    (shipments.constraint_primary_key_batch_lines, sql.BATCH_LINE_KEY_VIOLATIONS_SQL),
    (shipments.upsert_then_validate_shipments, sql.MERGED_LINE_KEY_VIOLATIONS_SQL),
    (accounts.guarded_publish_accounts, sql.ACCOUNT_VIOLATIONS_SQL),
    (accounts.constraint_unique_account_code, sql.DUPLICATE_ACCOUNT_CODES_SQL),
    (accounts.collated_account_match, sql.COLLATED_ACCOUNT_MATCH_SQL),
    (members.incremental_upsert_members, sql.MEMBERS_LATEST_SQL),
    (members.snapshot_changes_members, sql.MEMBER_CHANGES_SQL),
    (members.snapshot_insert_members, sql.MEMBER_HISTORY_TWO_RUNS_SQL),
    (members.diff_member_extracts, sql.EXTRACT_DIFF_SQL),
    (members.diff_member_extracts_null_safe, sql.EXTRACT_DIFF_NULL_SAFE_SQL),
    (members.rows_missing_between_extracts, sql.ROWS_MISSING_SQL),
]


@pytest.mark.parametrize("job, reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, job, reference):
    df = job(spark, odd_dir)
    assert spark_bag(df) == sql_bag(duck(odd_dir), reference, df.columns)


def test_member_history_with_different_rows_for_one_key(spark, odd_dir):
    extracts = spark.read.parquet(f"{odd_dir}/member_extracts.parquet").collect()
    versions = plain_history(extracts, lambda r: r.member_id, lambda r: r.updated_at)
    found = members.snapshot_members_timestamp(spark, odd_dir).collect()
    assert sorted(((*v[1], v[2], v[3]) for v in versions), key=repr) == sorted(((*r[:9], r.scd_valid_from, r.scd_valid_to) for r in found), key=repr)


def test_runs_without_an_order_refuse_different_rows_for_one_key(spark, odd_dir):
    for job in (members.snapshot_members_check_cols, shipments.snapshot_shipment_lines):
        with pytest.raises(Exception, match="different rows for one key"):
            job(spark, odd_dir).collect()
