"""CSV seeds: parse whole-file CSV text into typed rows, inside Spark.

Seed files arrive as rows of ``(file name, file text)``, for example from
``spark.read.option("wholetext", True).text(folder)`` or from a table of
uploaded files. Parsing is a narrow transformation with JVM regular
expressions: each file's records are split out and exploded in place, so files
are parsed in parallel with no shuffle and no Python.

Dialect: comma separator; double-quote quoting with ``""`` for a quote inside;
quoted fields may hold commas and line breaks; lines end in LF or CR LF; a
leading byte-order mark is dropped; the first record is the header; a final
line break adds no record. An empty field, quoted or not, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, LongType, StringType
from pyspark.sql.types import _parse_datatype_string

# One record: quoted chunks (which may hold separators and line breaks) or runs
# of plain characters, up to an unquoted line break. Possessive quantifiers keep
# the JVM regex engine from backtracking or recursing on long fields.
RECORD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^"\r\n]++)++'
# One field, preceded by its separator (the parser prefixes each record with one).
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
BYTE_ORDER_MARK = "\ufeff"
DATE_FORMAT = "yyyy-MM-dd"


def _unquote(v: Column) -> Column:
    """Strip the quotes of a quoted field and undo doubled quotes inside it."""
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    body = F.substr(v, F.lit(2), F.length(v) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(v)


def _field_values(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    read = F.aggregate(raw, F.lit(0), lambda n, v: n + F.length(v) + 1)
    message = F.concat(F.lit("text beside a quoted field in record: "), record)
    return F.when(read != F.length(record) + 1, F.raise_error(message)).otherwise(
        F.transform(raw, lambda v: F.nullif(_unquote(v), F.lit(""))))


def csv_records(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """One row per data record: ``source_file``, ``record_no`` (from 1),
    ``header`` (field names) and ``fields`` (values, NULL for empty)."""
    text = F.regexp_replace(F.col(content_col), "^" + BYTE_ORDER_MARK, "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    per_file = files.select(F.col(name_col).alias("source_file"), records.alias("__recs"))
    with_header = per_file.select(
        "source_file",
        _field_values(F.col("__recs")[0]).alias("header"),
        F.slice(F.col("__recs"), 2, F.greatest(F.size("__recs") - 1, F.lit(0))).alias("__data"))
    exploded = with_header.select("source_file", "header", F.posexplode("__data").alias("__pos", "__rec"))
    return exploded.select("source_file", (F.col("__pos") + 1).cast("int").alias("record_no"),
                           "header", _field_values(F.col("__rec")).alias("fields"))


def _parse(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return F.try_to_date(text, DATE_FORMAT)
    if isinstance(data_type, DecimalType):  # a value with more decimals than the type keeps does not parse
        value = text.try_cast(data_type)
        whole = data_type.precision - data_type.scale
        same = value == text.try_cast(DecimalType(38, 38 - whole))  # digits written with an exponent count too
        return F.when(same & ~text.rlike(rf"\.\d{{{data_type.scale}}}\d*[1-9]"), value)
    return text.try_cast(data_type)


def field_text(name: str, required: bool = True) -> Column:
    """The text of column ``name`` of a record, found by its header position; a file without a
    column that is not ``required`` has NULL there."""
    pos = F.array_position(F.col("header"), F.lit(name))
    found = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
    return found if not required else found.otherwise(
        F.raise_error(F.concat(F.lit("header of "), F.col("source_file"), F.lit(f" lacks column {name}"))))


def typed_column(name: str, data_type: DataType, required: bool = True) -> Column:
    """A record's value as ``data_type``; text that does not parse fails the job."""
    text = field_text(name, required)
    parsed = _parse(text, data_type)
    message = F.concat(F.lit(f"cannot read {name} as {data_type.simpleString()}: '"), text,
                       F.lit("' in "), F.col("source_file"), F.lit(" record "), F.col("record_no").cast("string"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed).cast(data_type)


def parse_csv_files(files: DataFrame, columns: list[tuple[str, str | DataType]],
                    name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Typed rows of every file, plus ``source_file`` and ``record_no``."""
    recs = csv_records(files, name_col, content_col)
    typed = []
    for name, t in columns:
        dt = _parse_datatype_string(t) if isinstance(t, str) else t
        typed.append(typed_column(name, dt).alias(name))
    return recs.select(*typed, "source_file", "record_no")


def infer_column_types(records: DataFrame, names: list[str]) -> dict[str, DataType]:
    """Guess a type per column from its values, in one aggregate.

    A column is ``bigint`` when every non-NULL value is a plain integer without
    leading zeros (codes like ``00123`` stay text), ``double`` when every value
    is a decimal number without leading zeros and none has more than the 15 digits
    that it keeps for certain, ``date`` when every value is ``yyyy-MM-dd``, else ``string``.
    An all-NULL column is ``string``.
    """
    aggs = []
    for i, name in enumerate(names):
        t = field_text(name, required=False)
        digits = F.regexp_replace(F.regexp_replace(t, r"[eE].*|[.-]", ""), "^0+", "")
        aggs += [
            F.count(t).alias(f"n{i}"),
            F.count_if(t.rlike(r"^-?(0|[1-9][0-9]*)$") & t.try_cast("bigint").isNotNull()).alias(f"i{i}"),
            F.count_if(t.try_cast("double").isNotNull() & (F.length(digits) <= 15)
                       & t.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$")).alias(f"d{i}"),
            F.count_if(F.try_to_date(t, DATE_FORMAT).isNotNull()).alias(f"t{i}"),
        ]
    if not aggs:
        return {}
    row = records.agg(*aggs).first()
    out = {}
    for i, name in enumerate(names):
        n = row[f"n{i}"]
        if n and row[f"i{i}"] == n:
            out[name] = LongType()
        elif n and row[f"d{i}"] == n:
            out[name] = DoubleType()
        elif n and row[f"t{i}"] == n:
            out[name] = DateType()
        else:
            out[name] = StringType()
    return out


def parse_csv_inferred(files: DataFrame, name_col: str = "file_name", content_col: str = "content",
                       declared: dict[str, DataType] | None = None) -> DataFrame:
    """Parse files, guessing the types of columns that are not ``declared`` from the values.

    Columns are those of all files together, in the order of the files' names; a file may lack
    columns that are not declared.
    """
    recs = csv_records(files, name_col, content_col)
    # One row per different header, of which there are few.
    headers = [r["header"] for r in recs.groupBy("header").agg(F.min("source_file").alias("first")).orderBy("first").collect()]
    if not headers and not declared:
        raise ValueError("no records to infer types from")
    types = dict(declared or {})
    names = list(dict.fromkeys(n for header in headers for n in header)) or list(types)
    if unknown := set(types) - set(names):
        raise ValueError(f"the files lack the columns {sorted(unknown)}")
    types |= infer_column_types(recs, [n for n in names if n not in types])
    return recs.select(*[typed_column(n, types[n], n in (declared or {})).alias(n) for n in names], "source_file", "record_no")


def read_csv_files(spark, path: str, file_glob: str = "*.csv") -> DataFrame:
    """CSV files of a folder as ``(file_name, content)`` rows, one per file.

    Each file is read whole (a file is one split), so quoted line breaks never
    straddle tasks; files are read in parallel.
    """
    files = (spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
             .text(path, wholetext=True))
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))


def load_seed(wh, name: str, files, column_types: list[tuple[str, str | DataType]] | None = None) -> DataFrame:
    """Load CSV seed files into table ``name``, replacing its earlier rows.

    ``files`` is a folder of CSV files or a frame of ``(file_name, content)``.
    Columns in ``column_types`` are typed as declared; the types of all others are
    guessed from the values. A value that does not parse fails the load and the
    previous table stays.
    """
    if isinstance(files, str):
        files = read_csv_files(wh.spark, files)
    declared = {name: _parse_datatype_string(t) if isinstance(t, str) else t for name, t in column_types or []}
    rows = parse_csv_inferred(files, declared=declared)
    wh.replace(name, rows)
    return wh.read(name)


__all__ = ["parse_csv_files", "parse_csv_inferred", "csv_records", "infer_column_types", "typed_column",
           "read_csv_files", "load_seed", "RECORD_PATTERN", "FIELD_PATTERN"]
