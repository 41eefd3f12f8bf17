"""Fee audit and member reports against plain lookups."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tablewright.jobs import fees, member_reports, members
from tablewright.jobs import reference_sql as sql
from tablewright.plans.history import HistoryTable

from .helpers import bag, duck, plain_history, spark_bag, sql_bag

RATES = ("depot_code string, carrier string, service_level string, currency string, weight_from_kg double, weight_to_kg double, "
         "price decimal(12,2), valid_from date")
LINES = ("shipment_id long, line_no int, depot_code string, carrier string, service_level string, currency string, weight_kg double, "
         "fee decimal(12,2), updated_at timestamp_ntz")


def random_rates_and_lines(rng):
    from decimal import Decimal
    lane = lambda: (rng.choice(["D1", "D2", None]), "C", rng.choice("SX"), "EUR")
    day = lambda: dt.date(2023, 11, 1) + dt.timedelta(rng.randrange(150))
    weight = lambda: rng.choice([-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, 5.5, 7.0, 15.0, 64.0, 2.0**30, None])
    rates = [(*lane(), weight(), weight(), rng.choice([None, Decimal(rng.randrange(900)) / 100]), rng.choice([None, day(), day(), day()])) for _ in range(300)]
    lines = [(rng.randrange(150), 1, *lane(), weight(), rng.choice([None, Decimal("3.10")]), dt.datetime.combine(day(), dt.time(rng.randrange(24)))) for _ in range(300)]
    return rates, lines + lines[:20]


def test_list_prices_equal_a_plain_lookup(spark, tmp_path):
    rates, lines = random_rates_and_lines(random.Random(11))
    rates, lines = spark.createDataFrame(rates, RATES), spark.createDataFrame(lines, LINES)
    found = fees.fee_audit(lines, rates)
    con = duckdb.connect()
    for name, rows in (("rates", rates), ("lines", lines)):
        rows.write.parquet(f"{tmp_path}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    assert spark_bag(found) == sql_bag(con, sql.FEE_AUDIT_SQL, found.columns)
    assert found.filter("list_price IS NOT NULL").count() > 50
    plan = found._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert fees.fee_audit(lines.limit(0), rates).count() == 0
    assert fees.fee_audit(lines, rates.limit(0)).filter("list_price IS NULL").count() == lines.distinct().count()


def test_fee_audit_of_the_project(spark, small_dir, tmp_path):
    from tablewright.jobs.rate_cards import seed_load_rate_cards
    seed_load_rate_cards(spark, small_dir).write.parquet(f"{tmp_path}/rates")
    con = duck(small_dir)
    con.execute(f"CREATE VIEW rates AS SELECT * FROM read_parquet('{tmp_path}/rates/*.parquet')")
    con.execute(f"CREATE VIEW lines AS {sql.CURRENT_LINES_SQL}")
    found = fees.shipment_fee_audit(spark, small_dir)
    assert spark_bag(found) == sql_bag(con, sql.FEE_AUDIT_SQL, found.columns)


def test_fee_audit_leaves_notes_behind_and_keeps_lines_that_differ_in_them(spark):
    schema = ("batch_id long, shipment_id long, line_no int, depot_code string, carrier string, service_level string, currency string, "
              "weight_kg double, fee decimal(12,2), updated_at timestamp_ntz, note string")
    line = (1, 1, 1, "D", "C", None, "EUR", 1.0, None, dt.datetime(2024, 1, 1))
    lines = spark.createDataFrame([(*line, "a"), (*line, "b"), (*line, "b")], schema)
    rates = spark.createDataFrame([], "depot_code string, carrier string, service_level string, currency string, weight_from_kg double, "
                                  "weight_to_kg double, valid_from date, price decimal(12,2)")
    found = fees.fee_audit(lines, rates.union(spark.createDataFrame([("D", "C", "s", "EUR", 0.0, None, line[-1].date(), None)], rates.schema)))
    assert found.count() == 2
    joined = found._jdf.queryExecution().analyzed().toString().split("Join LeftOuter")
    assert len(joined) == 2 and "note" not in joined[0]


@pytest.mark.parametrize("job, reference", [
    (member_reports.members_per_tier_daily, sql.MEMBERS_PER_TIER_DAILY_SQL),
    (member_reports.snapshot_members_late_rows, sql.MEMBER_LATE_ROWS_SQL),
], ids=["daily", "late"])
def test_reports_equal_their_reference(spark, small_dir, job, reference):
    found = job(spark, small_dir)
    assert spark_bag(found) == sql_bag(duck(small_dir), reference, found.columns)


def test_daily_members_count_overlapping_versions_once(spark):
    rng, first = random.Random(12), dt.datetime(2024, 1, 1)
    time = lambda: first + dt.timedelta(hours=rng.randrange(-60, 400))
    spans = [(rng.randrange(12) or None, rng.choice("ab"), *sorted((time(), time()))) for _ in range(90)]
    spans = [(m, t, a, b if rng.random() < 0.7 else None) for m, t, a, b in spans]
    history = spark.createDataFrame(spans, "member_id int, tier string, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz")
    found = member_reports.daily_members(history, "tier", first.date(), dt.date(2024, 1, 12)).collect()
    wanted = {}
    for d in range(12):
        at = first + dt.timedelta(d)
        for m, tier, a, b in spans:
            if m and a <= at and (b is None or b > at):
                wanted.setdefault((at.date(), tier), set()).add(m)
    assert {(r.day, r.tier): r.members for r in found} == {k: len(v) for k, v in wanted.items()} and len(found) == len(wanted)


def test_a_late_row_that_changes_the_history_fails_the_run(spark, wh, small_dir, monkeypatch):
    extracts = spark.read.parquet(f"{small_dir}/member_extracts.parquet")
    late = spark.read.parquet(wh.stage("late", member_reports.late_rows(extracts)))
    assert not late.isEmpty()
    run = HistoryTable.apply_run
    # A history that takes every changed row, however old.
    monkeypatch.setattr(HistoryTable, "apply_run", lambda self, rows, strategy, k: run(self, rows, members.member_strategy("check_all", dt.datetime(2020, 1, k)), k))
    with pytest.raises(member_reports.LateRowError):
        member_reports.keep_checked_history(wh, extracts, late)


def test_history_by_expressions(spark, odd_dir):
    extracts = spark.read.parquet(f"{odd_dir}/member_extracts.parquet")
    extracts = extracts.collect()
    versions = plain_history(extracts, lambda r: None if r.email is None else r.email.strip(" ").lower(),
                             lambda r: r.updated_at.replace(hour=0, minute=0, second=0, microsecond=0))
    found = member_reports.snapshot_members_by_email(spark, odd_dir)
    assert bag([dict(zip("rab", (repr(v[1]), v[2], v[3]))) for v in versions]) == bag(
        [dict(zip("rab", (repr(tuple(r)[:9]), r.scd_valid_from, r.scd_valid_to))) for r in found.collect()])
    assert found.filter(F.col("scd_id") == F.md5(F.concat(F.lower(F.trim("email")), F.lit("|"), F.col("scd_valid_from").cast("string"), F.lit(".000000")))).count() == \
        found.filter("email IS NOT NULL").count()
