import pytest

from tablewright.operators.quality import (
    Rule,
    data_test_generic,
    data_test_singular,
    data_test_verdict,
    diff_summary,
    rows_missing,
    rule_suite,
)


@pytest.mark.parametrize("n, calc, limit, expected", [
    (5, "count(*)", None, (5, True, True)),
    (5, "count(*)", 2, (2, True, False)),
    (0, "count(*)", None, (0, False, False)),
    (0, "sum(id)", None, (None, False, False)),
])
def test_verdict_thresholds_and_limit(spark, n, calc, limit, expected):
    failing = spark.range(n).withColumnRenamed("id", "id")
    row = data_test_verdict(failing, calc, "!= 0", "> 3", limit).first()
    assert (row.failures, row.should_warn, row.should_error) == expected


def test_threshold_must_be_operator_and_number(spark):
    with pytest.raises(ValueError):
        data_test_verdict(spark.range(1), warn_if="!= 0; drop table x")


def test_diff_counts_unmatched_copies(spark):
    a = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    b = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "k int, v string")
    plain = diff_summary(a, b).first()
    safe = diff_summary(a, b, null_safe=True).first()
    assert (plain.row_count_difference, plain.num_mismatched) == (1, 4)
    assert (safe.row_count_difference, safe.num_mismatched) == (1, 2)


def test_rows_missing_keeps_copies_and_null_rows(spark):
    a = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    b = spark.createDataFrame([(3, "c"), (2, None)], "k int, v string")
    assert sorted(map(tuple, rows_missing(a, b).collect()), key=repr) == sorted(
        [(1, "a"), (1, "a"), (2, None)], key=repr)
    assert rows_missing(a, b, null_safe=True).count() == 2


def test_generic_tests(spark):
    df = spark.createDataFrame([(1, "x"), (1, "Y"), (None, "x"), (2, None)], "id int, s string")
    parent = spark.createDataFrame([(1,)], "id int")
    assert data_test_generic(df, "not_null", "id").first().failures == 1
    assert data_test_generic(df, "unique", "id").first().failures == 1
    assert data_test_generic(df, "accepted_values", "s", values=["x", "y"]).first().failures == 1
    assert data_test_generic(df, "relationships", "id", parent=parent, parent_column="id").first().failures == 1


def test_singular_test_over_an_inline_model(spark):
    model = spark.createDataFrame([(1, 0.0), (2, -1.0), (3, None), (4, 2.0)], "id int, w double")
    row = data_test_singular(spark, "SELECT * FROM {m} WHERE w <= 0", m=model).first()
    assert (row.failures, row.should_warn, row.should_error) == (2, True, True)


def test_a_suite_equals_its_rules_one_by_one_and_scans_a_table_once(spark):
    a = spark.createDataFrame([(1, "x", 0.0), (1, "y", -0.0), (None, None, 2.5), (3, "z", 7.0), (4, "z", None)], "k int, v string, d double")
    b = spark.createDataFrame([(1, 7), (3, None), (3, 8)], "k long, d long")
    tables = {"a": a, "b": b}
    rules = [Rule(1, "a", "k", "not_null"), Rule(2, "a", "v", "accepted_values", ["x", "y"], warn_if="> 2"), Rule(3, "a", "v", "not_null", limit=0),
             Rule(4, "a", "k", "unique"), Rule(5, "a", "d", "unique"), Rule(6, "a", "k", "relationships", parent=("b", "k")),
             Rule(7, "a", "d", "relationships", parent=("b", "d")), Rule(8, "b", "k", "relationships", parent=("a", "k")), Rule(9, "b", "k", "unique", limit=5)]
    found = {r.rule_id: tuple(r)[1:] for r in rule_suite(rules, tables.get).collect()}
    for r in rules:
        parent = (tables[r.parent[0]], r.parent[1]) if r.parent else (None, None)
        assert found[r.rule_id] == tuple(data_test_generic(tables[r.table], r.kind, r.column, r.values, *parent, r.warn_if, r.error_if, r.limit).first()), r
    plan = rule_suite(rules[:3], tables.get)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") == 1
