"""Stored tables with staged builds and atomic swaps.

Parquet files cannot be changed in place, so every replacement writes a new
*version* folder and then repoints the catalog entry at it with one metadata
statement. Readers see either the old or the new version, never a mix, and a
build that fails leaves the catalog untouched. Nothing is renamed or copied,
which keeps swaps cheap on object stores.

A version folder is named ``v<seq>-<tag>``. The tag records what the version
contains (for example the last applied batch), so the tag and the data commit
together: a restarted job reads the tag of the current version and resumes
after it.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.session import state_root

_VERSION = re.compile(r"^v(\d+)-(.*)$")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Warehouse:
    """A database of stored tables and views rooted in a shared folder."""

    spark: SparkSession
    root: str
    database: str
    _made: set = field(default_factory=set, repr=False)
    _schemas: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} "
            f"LOCATION '{self.root}/{self.database}.db'")

    @classmethod
    def for_run(cls, spark: SparkSession, prefix: str = "run") -> "Warehouse":
        """A fresh database under the session's state folder, for one job run."""
        run = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{state_root(spark)}/tablewright/{run}", run)

    # ------------------------------------------------------------------ names
    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def kind(self, name: str) -> str | None:
        """``'table'``, ``'view'`` or ``None`` when the name is free."""
        q = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(q):
            return None
        table_type = self.spark.catalog.getTable(q).tableType
        return "view" if table_type == "VIEW" else "table"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        raise ValueError(f"{name} has no location")

    def tag(self, name: str) -> str | None:
        """The tag of the current version, or ``None`` for a new name."""
        if self.kind(name) != "table":
            return None
        base = self.location(name).rstrip("/").rsplit("/", 1)[-1]
        m = _VERSION.match(base)
        return m.group(2) if m else None

    # ----------------------------------------------------------------- writes
    def _new_version_path(self, name: str, tag: str) -> str:
        seq = time.time_ns()
        return f"{self.root}/tables/{name}/v{seq:020d}-{tag}"

    def stage(self, name: str, df: DataFrame, tag: str = "",
              partition_by: list[str] | None = None, rows_per_file: int = 0) -> str:
        """Write ``df`` to a new version folder without publishing it; 0 rows a file set no bound."""
        path = self._new_version_path(name, tag)
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._made.add(path)
        writer.parquet(path)
        self._schemas[path] = df.schema
        return path

    def discard(self, path: str) -> None:
        """Remove a version that this object wrote and no table uses, on any file system."""
        if path in self._made:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._made.discard(path)

    def discard_superseded(self, name: str) -> None:
        """Remove the versions of ``name`` that this object wrote, but for the current one and the one
        before it, which readers may still use."""
        current = self.location(name).rstrip("/").rsplit("/", 1)[-1]
        folder = f"{self.root}/tables/{name}/"
        versions = sorted(p for p in self._made if p.startswith(folder) and p.rsplit("/", 1)[-1] < current)
        for path in versions[:-1]:
            self.discard(path)

    def publish(self, name: str, path: str, partition_by: list[str] | None = None) -> None:
        """Point ``name`` at a staged version: one catalog statement for a table
        whose schema is unchanged; otherwise the old entry is dropped by its kind
        and recreated."""
        q = self.qualified(name)
        kind = self.kind(name)
        new_schema = self._schemas.get(path) or self.spark.read.parquet(path).schema
        if kind == "table" and not partition_by:
            columns = self.spark.catalog.listColumns(f"{self.database}.{name}")
            same = [(c.name, c.dataType) for c in columns] == [
                (f.name, f.dataType.simpleString()) for f in new_schema.fields]
            if same and not any(c.isPartition for c in columns):
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"{self.database}.{name}")
                return
        if kind == "view":
            self.spark.sql(f"DROP VIEW {q}")
        elif kind == "table":
            self.spark.sql(f"DROP TABLE {q}")
        parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {q} USING parquet{parts} LOCATION '{path}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")

    def replace(self, name: str, df: DataFrame, tag: str = "",
                partition_by: list[str] | None = None) -> str:
        """Build ``df`` into a new version, then swap it in.

        The old object (table or view) stays readable until the build is
        complete; a failed build leaves it exactly as it was.
        """
        path = self.stage(name, df, tag, partition_by)
        self.publish(name, path, partition_by)
        return path

    def register_external(self, name: str, path: str) -> None:
        """Name existing Parquet data as a table; only the catalog changes."""
        self.drop(name)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{path}'")

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current version, matching the table's columns by name."""
        cols = self.read(name).columns
        df.select(*cols).write.mode("append").parquet(self.location(name))
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def add_columns(self, name: str, schema: StructType) -> None:
        """Add columns to a stored table; existing rows read NULL in them."""
        if not schema.fields:
            return
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({cols})")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def create_view(self, name: str, sql: str) -> None:
        """Store a query as a view; a table of that name is dropped once the query is known to be valid."""
        self.spark.sql(sql).schema
        if self.kind(name) == "table":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {sql}")

    def drop(self, name: str) -> None:
        kind = self.kind(name)
        if kind == "view":
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
        elif kind == "table":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
