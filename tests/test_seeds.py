import csv
import io

import pytest

from tablewright.sources.seeds import csv_records, parse_csv_files, parse_csv_inferred

COLUMNS = [("id", "bigint"), ("name", "string"), ("price", "decimal(12,2)"), ("day", "date"), ("w", "double")]

# Made-up CSV files for the test: a byte-order mark, CR LF endings, quoted
# separators, doubled quotes, line breaks and blanks inside quotes, empty fields.
ODD_FILES = [
    ("a.csv", "﻿id,name,price,day,w\r\n1,plain,1.50,2024-01-02,0.5\r\n"
              "2,\"has, comma\",2.00,2024-01-03,\r\n3,\"say \"\"hi\"\"\",,2024-01-04,1\r\n"),
    ("b.csv", "name,id,price,day,w\n\"two\nlines\",4,3.10,2024-02-01,2.5\n\"  padded  \",5,\"\",2024-02-02,3\n"
              "\"\",6,0.01,2024-02-03,4"),
    ("empty.csv", "id,name,price,day,w\n"),
]


def python_records(files):
    out = {}
    for name, text in files:
        if text.startswith("﻿"):
            text = text[1:]
        rd = list(csv.reader(io.StringIO(text, newline="")))
        header = rd[0]
        for i, rec in enumerate(rd[1:], start=1):
            out[(name, i)] = {h: (v if v != "" else None) for h, v in zip(header, rec)}
    return out


def test_parser_matches_python_csv_on_odd_files(spark):
    files = spark.createDataFrame(ODD_FILES, "file_name string, content string")
    got = {(r.source_file, r.record_no): dict(zip(r.header, r.fields)) for r in csv_records(files).collect()}
    assert got == python_records(ODD_FILES)


def test_typed_parse(spark):
    files = spark.createDataFrame(ODD_FILES, "file_name string, content string")
    rows = {(r.source_file, r.record_no): r for r in parse_csv_files(files, COLUMNS).collect()}
    assert len(rows) == 6
    assert rows[("b.csv", 1)].name == "two\nlines" and rows[("b.csv", 2)].name == "  padded  "
    assert rows[("a.csv", 3)].name == 'say "hi"' and rows[("a.csv", 3)].price is None
    assert str(rows[("a.csv", 1)].price) == "1.50" and rows[("b.csv", 3)].name is None
    assert str(rows[("a.csv", 1)].day) == "2024-01-02"


def test_parser_matches_python_csv_on_rate_cards(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/rate_card_files.parquet")
    raw = [(r.file_name, r.content) for r in files.collect()]
    got = {(r.source_file, r.record_no): dict(zip(r.header, r.fields)) for r in csv_records(files).collect()}
    assert got == python_records(raw)


def test_bad_value_fails_the_load_and_keeps_the_old_table(spark, wh):
    good = spark.createDataFrame(ODD_FILES[:1], "file_name string, content string")
    wh.replace("seed", parse_csv_files(good, COLUMNS))
    bad = spark.createDataFrame([("c.csv", "id,name,price,day,w\nx,oops,1,2024-01-01,1\n")],
                                "file_name string, content string")
    with pytest.raises(Exception, match="cannot read id as bigint"):
        wh.replace("seed", parse_csv_files(bad, COLUMNS))
    assert wh.read("seed").count() == 3


def test_inferred_types(spark):
    files = spark.createDataFrame([("t.csv", "code,n,x,d,s\n00123,1,1.5,2024-01-01,a\n7,2,2,2024-01-02,\n")],
                                  "file_name string, content string")
    out = parse_csv_inferred(files)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["code"] == "string" and types["n"] == "bigint" and types["x"] == "double"
    assert types["d"] == "date" and types["s"] == "string"


def test_load_seed_from_a_folder_of_csv_files(spark, wh, tmp_path):
    from tablewright.sources.seeds import load_seed
    for name, text in ODD_FILES:
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    typed = load_seed(wh, "seed_typed", str(tmp_path), COLUMNS)
    assert typed.count() == 6 and typed.schema["price"].dataType.simpleString() == "decimal(12,2)"
    names = {r.name for r in typed.collect()}
    assert "two\nlines" in names and 'say "hi"' in names
    guessed = load_seed(wh, "seed_guessed", str(tmp_path))
    assert guessed.schema["id"].dataType.simpleString() == "bigint"


def test_no_digit_and_no_column_is_lost(spark):
    files = spark.createDataFrame([("a.csv", "id,n,x\n1,0.12345678901234567891,0.5\n"), ("b.csv", "id,more,n,x\n2,m,1,2e3\n")], "file_name string, content string")
    rows = parse_csv_inferred(files).orderBy("source_file")
    assert dict(rows.dtypes) == {"id": "bigint", "n": "string", "x": "double", "more": "string", "source_file": "string", "record_no": "int"}
    assert [tuple(r)[:4] for r in rows.collect()] == [(1, "0.12345678901234567891", 0.5, None), (2, "1", 2000.0, "m")]


@pytest.mark.parametrize("text, price", [("1.5e-3", None), ("1.5e1", "15.00"), ("1.005", None), ("2.50", "2.50")])
def test_decimals_are_exact_or_refused(spark, text, price):
    rows = parse_csv_files(spark.createDataFrame([("a.csv", f"price\n{text}\n")], "file_name string, content string"), [("price", "decimal(12,2)")])
    if price is None:
        with pytest.raises(Exception, match="cannot read price"):
            rows.collect()
    else:
        assert str(rows.first().price) == price
