"""Reading raw tables and publishing results.

Raw tables are Parquet files named ``<name>.parquet`` under a source folder.
Published tables lie under a warehouse folder, one sub-folder per namespace.
Each write goes to a folder of its own and is never changed afterwards.  Which
folder a table's name stands for is said by the namespace's latest manifest, a
small file that names all of its tables.  So several tables switch to new
contents together, a failed write changes nothing, and a result stays readable
after the table has been written again.  Tables are also readable by SQL as
``namespace.table``.

Replaced folders stay until someone removes them; do so once no reader can still
use them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.schemas import RAW_SCHEMAS
from ledgerflow.sources.storage import Storage


def read_raw(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan the raw table ``name`` in ``source_dir`` with its declared schema."""
    schema = schema or RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# How text is kept whole in CSV files: quotes are doubled, and line breaks may stand between quotes.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headed CSV files with declared types; an empty field is NULL, quoted or not.

    All other text arrives unchanged, line breaks and backslashes included.
    ``FAILFAST`` rejects rows that do not fit the schema, and the header is
    checked against the schema's column names.  As a quoted field may hold line
    breaks, one file is read by one task: large tables should come as many files.
    """
    rows = (spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False, maxCharsPerColumn=-1)
            .csv(path))
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schema])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable by SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one run, each read lazily with its declared schema."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def fraud_flags(self) -> DataFrame:
        return self.table("fraud_flags")

    @property
    def customer_snapshots(self) -> DataFrame:
        return self.table("customer_snapshots")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")


def source_key(source_dir: str) -> str:
    """Short name of a source folder, for tables that are kept up to date from it."""
    return hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]


def schema_namespace(custom: str | None, default: str = "main") -> str:
    """Namespace of a written table: the trimmed custom name, else the default."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


@dataclass(frozen=True)
class StoredTable:
    """A table written to a folder of its own, with the schema it was written with."""

    path: str
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*[f"`{c}`" for c in self.schema.fieldNames()])


@dataclass(frozen=True)
class Warehouse:
    """A folder of published tables, grouped into namespaces."""

    spark: SparkSession
    location: str

    def path(self, name: str, namespace: str = "marts") -> str:
        return f"{self.location.rstrip('/')}/{namespace}/{name}"

    def exists(self, name: str, namespace: str = "marts") -> bool:
        """Whether the table has been published."""
        return name in self.published(namespace)

    def write(self, df: DataFrame, name: str, namespace: str = "marts",
              partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table ``name`` with ``df`` and return a scan of it."""
        stored = self.store(df, name, namespace, partition_by)
        self.publish({name: stored}, namespace)
        return stored.read(self.spark)

    def read(self, name: str, namespace: str = "marts") -> DataFrame:
        """Scan a published table; the scan keeps to what is published now."""
        return self.published(namespace)[name].read(self.spark)

    def store(self, df: DataFrame, name: str, namespace: str = "marts",
              partition_by: list[str] | None = None) -> StoredTable:
        """Write ``df`` to a new folder without publishing it."""
        stored = StoredTable(f"{self.path(name, namespace)}/{uuid.uuid4().hex}", df.schema)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(stored.path)
        return stored

    def published(self, namespace: str = "marts") -> dict[str, StoredTable]:
        """All tables of the namespace as the latest whole manifest names them."""
        return self._latest(namespace)[1]

    def publish(self, tables: Mapping[str, StoredTable], namespace: str = "marts") -> None:
        """Let the names stand for these tables from now on, all at once; other names stay.

        Manifests are numbered, and a number can be taken only once, so two
        publications at the same time do not undo each other.
        """
        while True:
            number, known = self._latest(namespace)
            content = {name: {"path": t.path, "schema": t.schema.jsonValue()} for name, t in {**known, **tables}.items()}
            if Storage(self.spark).create_text(f"{self.path('_manifests', namespace)}/{number + 1:012d}.json", json.dumps(content)):
                break
        self.name_in_sql(namespace, tables)

    def name_in_sql(self, namespace: str = "marts", tables: Mapping[str, StoredTable] | None = None) -> None:
        """Make published tables readable as ``namespace.table`` in this session's catalog.

        ``publish`` does this for its own session.  Others call it to move on to
        the latest release; until then their names stand for the one before.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        storage = Storage(self.spark)
        for name, table in (self.published(namespace) if tables is None else tables).items():
            has_files = any(not n.startswith(("_", ".")) for n in storage.list_names(table.path))
            columns = ", ".join(f"CAST({f'`{f.name}`' if has_files else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                                for f in table.schema)
            source = f"FROM parquet.`{table.path}`" if has_files else "WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {columns} {source}")

    def _latest(self, namespace: str) -> tuple[int, dict[str, StoredTable]]:
        """Number of the last manifest, and the tables of the last whole one (a crash may have cut one short)."""
        storage, folder = Storage(self.spark), self.path("_manifests", namespace)
        names = [n for n in storage.list_names(folder) if n.endswith(".json")]
        for name in reversed(names):
            try:
                content = json.loads(storage.read_text(f"{folder}/{name}"))
            except json.JSONDecodeError:
                continue
            return int(names[-1][:-5]), {t: StoredTable(v["path"], T.StructType.fromJson(v["schema"])) for t, v in content.items()}
        return (int(names[-1][:-5]) if names else 0), {}
