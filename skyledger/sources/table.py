"""Two Parquet table formats with atomic writes, so readers never see partial results. Both assume a single writer.

Overwriting a directory deletes it first, so a failed job would lose the table. A ``Table`` is therefore written to a
new directory and then committed with a small manifest file. An ``AppendOnlyLog`` only ever adds directories::

    <table>/data/<id>/part=20263/*.parquet      <log>/entry=<key>/*.parquet
    <table>/pointer/0000000007.json

Manifests are versioned because few file systems can replace a file atomically. Only the latest version is read.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.descriptions import TableDescription
from skyledger.functions.dates import part_of
from skyledger.operators.sizing import bounded_tasks
from skyledger.sources.files import HadoopDirectory


@dataclass(frozen=True)
class DataFiles:
    """An immutable set of a table's data files, staged or published, with one directory per partition."""

    table: "Table"
    folders: dict[int, str]

    @property
    def parts(self) -> set[int]:
        return set(self.folders)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        table = self.table
        partition_ids = self.parts if parts is None else self.parts.intersection(parts)
        return _read_parquet(
            table.spark,
            [f"{table.path}/{self.folders[part]}" for part in sorted(partition_ids)],
            table.schema,
        )


@dataclass(frozen=True)
class Manifest(DataFiles):
    """A published table version: its data directories, its schema with descriptions, and commit metadata."""

    number: int
    schema: StructType
    notes: dict


class Table:
    """A table with a DDL schema, optionally partitioned on the date column ``dated_by``.

    Writes fail on nulls in ``required`` columns, a constraint that Parquet itself would not enforce.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str | None = None,
        required: Iterable[str] = (),
        about: TableDescription | None = None,
    ):
        self.spark = spark
        self.path = path
        self.dated_by = dated_by
        self._ddl = schema
        self._required = required
        self._about = about
        self._number = 0

    @cached_property
    def schema(self) -> StructType:
        base_schema = StructType.fromDDL(self._ddl)
        return self._about.attached_to(base_schema) if self._about else base_schema

    @cached_property
    def _pointers(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/pointer")

    def current(self) -> Manifest:
        """Return the latest manifest, or an empty one with version 0 if the table has never been written."""
        # Streaming jobs call this repeatedly, so list the directory only if the last seen manifest is missing.
        if not self._pointers.holds(_manifest_filename(version := self._number)):
            version = max(
                (int(name.removesuffix(".json")) for name in self._pointers.names()),
                default=0,
            )
        while self._pointers.holds(_manifest_filename(version + 1)):
            version += 1
        if not version:
            return Manifest(self, {}, 0, self.schema, {})
        self._number, manifest = version, json.loads(
            self._pointers.read_text(_manifest_filename(version))
        )
        schema = StructType.fromJson(manifest["schema"])
        return Manifest(
            self, dict(manifest["folders"]), version, schema, manifest["notes"]
        )

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        return self.current().read(parts)

    def stage(self, df: DataFrame) -> DataFiles:
        """Cast ``df`` to the table schema by column name and write it without publishing. Does not shuffle."""
        return self._written(
            self._write(
                _cast_to_schema(df, self.schema, self._required).to(self.schema)
            )
        )

    def stage_each(
        self, df: DataFrame, timestamp_col: str
    ) -> dict[datetime, DataFiles]:
        """Stage one batch per value of ``timestamp_col`` in a single pass and return them in chronological order."""
        folder = self._write(
            _cast_to_schema(
                df,
                self.schema,
                self._required,
                f"CAST({timestamp_col} AS STRING) AS batch",
            ),
            "batch",
        )
        batches = {
            datetime.fromisoformat(unquote(name.removeprefix("batch="))): self._written(
                f"{folder}/{name}"
            )
            for name in HadoopDirectory(self.spark, f"{self.path}/{folder}").names()
        }
        return dict(sorted(batches.items()))

    def publish(self, folders: dict[int, str], **notes) -> Manifest:
        """Commit a new manifest that references ``folders``."""
        manifest = {
            "folders": sorted(folders.items()),
            "schema": self.schema.jsonValue(),
            "notes": notes,
        }
        manifest_json = json.dumps(manifest, default=datetime.isoformat)
        self._pointers.create_text(
            _manifest_filename(self.current().number + 1), manifest_json
        )
        return self.current()

    def replace(
        self, df: DataFrame, parts: Iterable[int] | None = None, **notes
    ) -> Manifest:
        """Overwrite the given partitions with ``df``, or the whole table by default."""
        staged, previous = self.stage(df), self.current()
        parts = previous.parts | staged.parts if parts is None else set(parts)
        if unexpected_partitions := staged.parts - parts:
            raise ValueError(
                f"Rows fall outside the parts being replaced: {sorted(unexpected_partitions)}"
            )
        return self.publish(
            {part: previous.folders[part] for part in previous.parts - parts}
            | staged.folders,
            **notes,
        )

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        if self.dated_by:
            df = df.withColumn("part", part_of(self.dated_by))
            partition_cols = (*partition_cols, "part")
        folder = f"data/{uuid4().hex}"
        with bounded_tasks(df.sparkSession):
            df.write.option("compression", "zstd").partitionBy(*partition_cols).parquet(
                f"{self.path}/{folder}"
            )
        return folder

    def _written(self, folder: str) -> DataFiles:
        if not self.dated_by:
            return DataFiles(self, {0: folder})
        names = HadoopDirectory(self.spark, f"{self.path}/{folder}").names()
        return DataFiles(
            self,
            {int(name.removeprefix("part=")): f"{folder}/{name}" for name in names},
        )


class AppendOnlyLog:
    """A plain Parquet table partitioned by ``entry``. Entries are appended one at a time and never rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._ddl = schema

    def keys(self) -> list[str]:
        return [
            name.removeprefix("entry=")
            for name in HadoopDirectory(self.spark, self.path).names()
        ]

    def read(self, keys: Iterable[object] | None = None) -> DataFrame:
        """Read the given entries, or all entries by default."""
        paths = [
            f"{self.path}/entry={key}"
            for key in (self.keys() if keys is None else keys)
        ]
        return _read_parquet(self.spark, paths, StructType.fromDDL(self._ddl))

    def append(self, df: DataFrame, key: object) -> None:
        """Append ``df`` unless an entry with this key already exists, which makes retries idempotent."""
        typed_df = _cast_to_schema(df, StructType.fromDDL(self._ddl))
        HadoopDirectory(self.spark, self.path).create_folder(
            f"entry={key}", typed_df.write.parquet
        )


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, avoiding the Python tasks a plain list would launch."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def get_partition_ids(df: DataFrame, *date_cols: Column | str) -> set[int]:
    """Return the IDs of the date partitions that the values of ``date_cols`` fall into."""
    partitions_df = df.select(explode(array(*map(part_of, date_cols))).alias("part"))
    return set(partitions_df.agg(collect_set("part")).first()[0])


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"


def _read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def _cast_to_schema(
    df: DataFrame, schema: StructType, required: Iterable[str] = (), *extra_exprs: str
) -> DataFrame:
    cast_exprs = []
    for name, field in zip(schema.names, schema):
        value = (
            f"coalesce({name}, raise_error('{name} must not be null'))"
            if name in required
            else name
        )
        cast_exprs.append(f"CAST({value} AS {field.dataType.simpleString()}) AS {name}")
    return df.selectExpr(*cast_exprs, *extra_exprs)
