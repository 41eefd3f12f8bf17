import pytest

from tablewright.operators.contracts import (
    Check,
    ContractError,
    NotNull,
    PrimaryKey,
    Unique,
    all_violations,
    apply_contract,
    constraint_check,
    constraint_foreign_key,
    constraint_unique,
)


def test_unique_ignores_null_keys_but_primary_key_does_not(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "id int")
    assert constraint_unique(df, "id").count() == 0
    reasons = {r.reason for r in PrimaryKey("id").groups(df).collect()}
    assert reasons == {"null_key"}


def test_check_passes_on_null(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "id int")
    assert [r.id for r in constraint_check(df, "id > 0").collect()] == [-1]


def test_unique_on_prefix(spark):
    df = spark.createDataFrame([("abcd",), ("abce",), ("x",)], "c string")
    got = Unique(["c"], [3]).groups(df).collect()
    assert [(r.c_prefix, r.rows) for r in got] == [("abc", 2)]


def test_foreign_key_ignores_null(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "p int")
    parent = spark.createDataFrame([(1,)], "id int")
    assert [r.p for r in constraint_foreign_key(child, "p", parent, "id").collect()] == [2]


def test_contract_orders_columns_and_accepts_reserved_words(spark):
    df = spark.createDataFrame([("blue", 1, "2019-01-01")], "`from` string, id int, date_day string")
    out = apply_contract(df, [("id", "bigint"), ("from", "string"), ("date_day", "string")])
    assert out.columns == ["id", "from", "date_day"] and out.schema["id"].dataType.simpleString() == "bigint"


@pytest.mark.parametrize("contract, word", [
    ([("id", "int"), ("color", "string")], "extra column date_day"),
    ([("id", "int"), ("color", "string"), ("date_day", "string"), ("x", "int")], "missing column x"),
    ([("id", "string"), ("color", "string"), ("date_day", "string")], "column id is int"),
    ([("id", "int"), ("color", None), ("date_day", "string")], "has no type"),
])
def test_contract_errors_name_the_column(spark, contract, word):
    df = spark.createDataFrame([(1, "blue", "2019-01-01")], "id int, color string, date_day string")
    with pytest.raises(ContractError, match=word):
        apply_contract(df, contract)


def test_all_violations_tags_each_constraint(spark):
    df = spark.createDataFrame([(None, "red"), (1, "blue"), (1, "green"), (2, None)], "id int, color string")
    found = all_violations(df, [NotNull("color", "nn_color"), PrimaryKey("id", "pk"), Check("id > 1", "chk")])
    got = sorted(((r.constraint_name, r.id) for r in found.collect()), key=repr)
    assert got == sorted([("nn_color", 2), ("pk", None), ("pk", 1), ("pk", 1), ("chk", 1), ("chk", 1)],
                         key=repr)
