"""A directory of Parquet tables with atomic multi-table commits.

A job writes its output to new directories with the standard Spark writer and then commits a
numbered manifest that lists the data directories of every table::

    <root>/manifests/000000000007.json
    <root>/golden/<unique name>/part-*.parquet
    <root>/match_labels.parquet

A table not listed in the manifest is read from `<table>.parquet`, so a plain directory of such
files is also a valid warehouse. Readers use the latest manifest, so output from a failed job is
never visible and needs no cleanup. Data is never overwritten or deleted. A single writer is
assumed; a concurrent writer fails because its manifest version already exists. Paths under the
root are stored as relative paths, so a warehouse can be copied or moved.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rosterfold.operators.joins import upsert_rows
from rosterfold.operators.members import mark_processed
from rosterfold.operators.windows import first_per_key
from rosterfold.runtime import files
from rosterfold.runtime.scratch import COMPRESSION
from rosterfold.schemas import CONSUMED_MEMBERS, MEMBERS, Table

_UPDATE_NO = StructField("_update_no", IntegerType())


def read_parquet(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read `paths` with the table's schema, or return an empty DataFrame if there are none."""
    if not paths:
        return spark.range(0).select().limit(0).to(table.schema)
    return spark.read.schema(table.schema).parquet(*paths)


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read a table from an existing warehouse or data directory."""
    return Warehouse.open(spark, root).read(table)


def _schema_with_extra_columns(
    table: Table, df: DataFrame, extra_cols: Sequence[str]
) -> StructType:
    return StructType([*table.schema, *(df.schema[name] for name in extra_cols)])


def _rebase_folders(
    table_paths: Mapping[str, list[str]], old_root: str, new_root: str
) -> dict[str, list[str]]:
    """Replace the `old_root` prefix with `new_root` in each table's paths, where present."""

    def rebase(path: str) -> str:
        return (
            new_root + path.removeprefix(old_root)
            if path.startswith(f"{old_root}/")
            else path
        )

    return {table: list(map(rebase, paths)) for table, paths in table_paths.items()}


class Snapshot:
    """A point-in-time view of all tables."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._version = 0
        # Paths by table name: base rows, and updates that supersede them by primary key.
        self._rows: dict[str, list[str]] = {}
        self._updates: dict[str, list[str]] = {}
        if manifest_name := files.find_max_file_name(
            spark, f"{root}/manifests/[0-9]*.json"
        ):
            self._version = int(manifest_name.removesuffix(".json"))
            manifest = json.loads(
                files.read_text(spark, f"{root}/manifests/{manifest_name}")
            )
            self._rows = _rebase_folders(manifest["rows"], ".", root)
            self._updates = _rebase_folders(manifest["updates"], ".", root)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data paths, or an empty list if it has never been written."""
        return self._row_folders(table) + self._update_folders(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. It is empty if it has never been written."""
        df = read_parquet(self._spark, table, self._row_folders(table))
        if paths := self._update_folders(table):
            schema = StructType([*table.schema, _UPDATE_NO])
            updates = self._spark.read.schema(schema).parquet(*paths)
            if len(paths) > 1:
                updates = first_per_key(
                    updates, [table.primary_key], [F.desc(_UPDATE_NO.name)]
                )
            df = upsert_rows(df, updates, table.primary_key)
        # `members` is the largest table, so a merge records processed ids instead of rewriting it.
        if table is MEMBERS and self.folders(CONSUMED_MEMBERS):
            df = mark_processed(df, self.read(CONSUMED_MEMBERS).distinct())
            df = df.withMetadata("processed", MEMBERS.schema["processed"].metadata)
        return df

    def written_since(self, baseline: Snapshot, table: Table) -> DataFrame:
        """Return the rows written to the table since the `baseline` snapshot."""
        paths = sorted(set(self.folders(table)) - set(baseline.folders(table)))
        return read_parquet(self._spark, table, paths)

    def _row_folders(self, table: Table) -> list[str]:
        if table.name in self._rows:
            return self._rows[table.name]
        fallback_path = f"{self._root}/{table.name}.parquet"
        return [fallback_path] if files.exists(self._spark, fallback_path) else []

    def _update_folders(self, table: Table) -> list[str]:
        return self._updates.get(table.name, [])


class Transaction(Snapshot):
    """Writes staged on top of a snapshot, visible only to this transaction until it commits."""

    def append(self, table: Table, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Append rows with new keys, and return them read back from storage.

        `extra_cols` are also written and returned, but are not part of the table schema.
        """
        schema = _schema_with_extra_columns(table, df, extra_cols)
        path = self._write(table, df.to(schema))
        self._rows[table.name] = [*self._row_folders(table), path]
        return self._spark.read.schema(schema).parquet(path)

    def upsert(self, table: Table, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Upsert rows by primary key, and return them as `append` does."""
        schema = _schema_with_extra_columns(table, df, extra_cols)
        update_paths = self._update_folders(table)
        path = self._write(
            table, df.to(schema).withColumn(_UPDATE_NO.name, F.lit(len(update_paths)))
        )
        self._updates[table.name] = [*update_paths, path]
        return self._spark.read.schema(schema).parquet(path)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, and return the rows read back from storage."""
        self.attach(table, self._write(table, df.to(table.schema)))
        return self.read(table)

    def attach(self, table: Table, path: str) -> None:
        """Replace the table's contents with existing Parquet data, without copying it."""
        self._rows[table.name] = [files.qualify_path(self._spark, path)]
        self._updates.pop(table.name, None)
        if table is MEMBERS:
            self._rows.pop(CONSUMED_MEMBERS.name, None)

    def adopt(self, table: Table, source: Snapshot) -> None:
        """Shallow-clone the table from another snapshot, without copying its data."""
        for cloned_table in (table, CONSUMED_MEMBERS) if table is MEMBERS else (table,):
            self._rows[cloned_table.name] = source._row_folders(cloned_table)
            self._updates[cloned_table.name] = source._update_folders(cloned_table)

    def publish(self) -> None:
        """Commit all staged writes atomically by creating the next manifest."""
        rows, updates = (
            _rebase_folders(paths, self._root, ".")
            for paths in (self._rows, self._updates)
        )
        manifest = json.dumps({"rows": rows, "updates": updates}, indent=1)
        path = f"{self._root}/manifests/{self._version + 1:012d}.json"
        files.create_atomically(self._spark, path, manifest)

    def _write(self, table: Table, df: DataFrame) -> str:
        path = f"{self._root}/{table.name}/{uuid.uuid4().hex}"
        df.write.options(**COMPRESSION).parquet(path)
        return path


class Warehouse:
    """The tables under one root directory, which is created by the first transaction."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse. A missing path raises rather than reading as empty tables."""
        warehouse = cls(spark, root)
        if not files.exists(spark, warehouse.root):
            raise FileNotFoundError(warehouse.root)
        return warehouse

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an error."""
        txn = Transaction(self.spark, self.root)
        yield txn
        txn.publish()

    def attach(self, locations: Mapping[Table, str]) -> None:
        """Initialize tables from external Parquet data, which is never modified."""
        with self.change() as txn:
            for table, path in locations.items():
                txn.attach(table, path)

    def branch(self, root: str, tables: Iterable[Table]) -> Warehouse:
        """Shallow-clone `tables` into a warehouse at `root` whose writes do not affect this one."""
        source = self.snapshot()
        branch = Warehouse(self.spark, root)
        with branch.change() as txn:
            for table in tables:
                txn.adopt(table, source)
        return branch
