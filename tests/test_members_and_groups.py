"""Groups of accounts, members over time, erased and rebuilt histories, missed changes, fresh sources."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tablewright.jobs import freshness, groups, member_changes, members
from tablewright.jobs import reference_sql as sql
from tablewright.operators.hierarchy import with_top
from tablewright.plans.history import HistoryTable

from .helpers import bag, duck, spark_bag, sql_bag


def plain_top(parents, node):
    seen = []
    while node not in seen:
        seen.append(node)
        if parents.get(node) not in parents:
            return node
        node = parents[node]
    return min(seen[seen.index(node):])


@pytest.mark.parametrize("seed", range(4))
def test_tops_of_chains_trees_and_loops(spark, seed):
    rng = random.Random(seed)
    parents = {i: rng.choice([None, rng.randrange(70), i - 1]) if seed else i - 1 for i in range(60)}
    if seed == 3:
        parents = {i: (i * 7 + 3) % 60 for i in range(60)}  # loops only
    nodes = spark.createDataFrame(list(parents.items()) + [(None, 3)], "id long, up long")
    assert {tuple(r) for r in with_top(nodes, "id", "up").collect()} == {(i, plain_top(parents, i)) for i in parents}
    assert with_top(nodes.limit(0), "id", "up").count() == 0


def test_group_fees_lose_nothing(spark, small_dir):
    from tablewright.jobs.shipments import materialize_account_daily_fees
    fees, found = materialize_account_daily_fees(spark, small_dir).collect(), groups.account_group_fees(spark, small_dir)
    known = duck(small_dir).execute("SELECT account_code, min(account_id) FROM accounts GROUP BY 1").fetchall()
    parents = dict(duck(small_dir).execute("SELECT account_id, parent_account_id FROM accounts").fetchall())
    owner, wanted = dict(known), {}
    for r in fees:
        top = plain_top(parents, owner[r.account_code]) if r.account_code in owner else None
        codes, lines, fee = wanted.get((top, r.currency), (set(), 0, None))
        wanted[top, r.currency] = codes | {r.account_code}, lines + r.lines, fee if r.total_fee is None else (fee or 0) + r.total_fee
    assert {(r.top_account_id, r.currency): tuple(r)[2:] for r in found.collect()} == {k: (len(c), n, f) for k, (c, n, f) in wanted.items()}


def test_members_at_a_time_equal_a_plain_count(spark, tmp_path):
    rng = random.Random(4)
    time = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * rng.randrange(24))
    history = [(rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None]), rng.choice(["pro", "free"]), time(), rng.choice([None, time(), time()])) for _ in range(80)]
    lines = [(i // 2, 1, rng.choice(["a", "b", "c", None]), time()) for i in range(80)]
    history = spark.createDataFrame(history, "member_id long, account_code string, tier string, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz")
    lines = spark.createDataFrame(lines, "shipment_id long, line_no int, account_code string, updated_at timestamp_ntz")
    con = duckdb.connect()
    for name, rows in (("history", history), ("lines", lines)):
        rows.write.parquet(f"{tmp_path}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    found = groups.members_at(lines, history)
    assert spark_bag(found) == sql_bag(con, sql.MEMBERS_AT_SQL, found.columns)
    assert groups.members_at(lines, history.limit(0)).filter("members + pro_members = 0").count() == 80
    assert groups.members_at(lines.limit(0), history).count() == 0


@pytest.mark.parametrize("query, text", [
    (member_changes.rebuild_member_history, sql.REBUILT_HISTORY_SQL), (member_changes.erase_departed_members, sql.ERASED_HISTORY_SQL),
    (freshness.source_freshness, sql.SOURCE_FRESHNESS_SQL)])
def test_queries_equal_their_definition(spark, small_dir, query, text):
    found = query(spark, small_dir)
    assert spark_bag(found) == sql_bag(duck(small_dir), text, found.columns)


def test_a_source_without_rows_is_an_error(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 4, 1, 0, 0, 1, 500000),)], "at timestamp_ntz")
    limits = (freshness.RUN_AT, freshness.WARN_AFTER, freshness.ERROR_AFTER)
    assert tuple(freshness.freshness(rows, "t", "at", *limits).first())[2:] == (-1, "pass")
    assert tuple(freshness.freshness(rows.limit(0), "t", "at", *limits).first()) == ("t", None, None, "error")


def test_erased_values_are_in_no_file(spark, wh, small_dir):
    extracts = spark.read.parquet(f"{small_dir}/member_extracts.parquet")
    members.run_member_history(wh, extracts)
    table, versions = HistoryTable(wh, members.MEMBER_HISTORY), 0
    for _ in range(2):
        member_changes.erase_departed(table, extracts)
        versions, before = table.read().count(), versions
        assert before in (0, versions)
    folder = wh.root.removeprefix("file:")
    files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    last = extracts.agg(F.max("extract_no")).first()[0]
    present = extracts.filter(F.col("extract_no") == last).select("member_id")
    stored = spark.read.parquet(*files).filter("member_id IS NOT NULL").join(present, "member_id", "left_anti")
    assert stored.count() > 0 and stored.filter("coalesce(first_name, last_name, email, ip_address, signup_text) IS NOT NULL").count() == 0


def test_missed_changes_equal_a_plain_count(spark):
    rng = random.Random(8)
    when = lambda: dt.datetime(2024, 1, rng.randrange(1, 5))
    text = lambda: rng.choice(["x", "y", None])
    rows = [(rng.choice([1, 2, 3, 5]), rng.choice([None, 1, 2, 3, 4, 5]), *[text() for _ in member_changes.WATCHED], when()) for _ in range(50)]
    schema = "extract_no int, member_id long, " + ", ".join(f"{c} string" for c in member_changes.WATCHED) + ", updated_at timestamp_ntz"
    wanted = []
    for k in (2, 3):
        for i, column in enumerate(member_changes.WATCHED):
            changed = missed = 0
            for m in range(1, 6):
                new, old = ([r for r in rows if r[:2] == (e, m)] for e in (k, k - 1))
                if new and old and {r[2 + i] for r in new} != {r[2 + i] for r in old}:
                    changed += 1
                    missed += max(r[-1] for r in new) <= max(r[-1] for r in rows if r[1] == m and r[0] < k)
            wanted.append({"extract_no": k, "column_name": column, "changed": changed, "missed": missed})
    assert spark_bag(member_changes.missed_changes(spark.createDataFrame(rows, schema))) == bag(wanted)
