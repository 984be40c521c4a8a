"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one exists, and a job cannot
overwrite its own input. Every write therefore goes to a new directory, and a small manifest
records which directories make up each table:

    <root>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_manifests/<version>.json

If a job is interrupted at any point, the last committed version stays readable. The store never
deletes data; `unused_folders` lists the directories that a retention job can remove.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnmart.operators.joins import excluding, filter_by_keys
from churnmart.runtime import map_concurrently, new_scratch_path
from churnmart.sources.files import FileSystemClient

# A partition is compacted once appends have fragmented it across this many directories.
MAX_FOLDERS_PER_PARTITION = 64

# If output files would typically hold at least this many rows, rebalancing is not worth a shuffle.
MIN_ROWS_PER_FILE = 20_000

_publish_lock = threading.Lock()


class TableNotFoundError(LookupError):
    """The table has no committed version."""


class WriteConflictError(RuntimeError):
    """A concurrent job modified a table first. Nothing in this transaction was committed."""


def gathered(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows so each partition gets a few well-sized files. Large partitions are split."""
    return rows.hint("rebalance", partition_by) if partition_by else rows


def gathered_if_scattered(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance with `gathered` only if the write would otherwise produce small files.

    The check scans the partition column, so use this only for input that is cheap to read.
    """
    file_row_counts = rows.groupBy(F.spark_partition_id(), partition_by).count()
    row_count = F.col("count").cast("double")
    (weighted_avg_rows,) = file_row_counts.agg(
        F.sum(row_count * row_count) / F.sum(row_count)
    ).first()
    return (
        rows
        if (weighted_avg_rows or 0) >= MIN_ROWS_PER_FILE
        else gathered(rows, partition_by)
    )


def _collect_partition_names(rows: DataFrame, partition_by: str | None) -> set[str]:
    """Collect the distinct partition names of `rows`, one per month or bucket."""
    name = (
        F.concat(F.lit(f"{partition_by}="), partition_by) if partition_by else F.lit("")
    )
    return {partition for (partition,) in rows.select(name).distinct().collect()}


def _parse_partition_name(folder: str) -> str:
    return folder.partition("/")[2]


def _new_write_dir_name() -> str:
    # Use partition-style naming so that one scan can span the directories of many writes.
    return f"write=w{uuid.uuid4().hex}"


class TableStore:
    """Versioned tables under one root directory, on any file system that Spark can write to.

    A partition column must be a non-null integer, such as a month or a bucket.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystemClient(spark, self.root)
        self._latest: tuple[int, dict] | None = None
        self._private: dict | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def snapshot(self) -> TableStore:
        """Return an isolated snapshot: it ignores later commits and its own writes stay private."""
        snapshot = copy(self)
        snapshot._private = dict(self._entries())
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[TableStore]:
        """Yield a snapshot whose writes are committed atomically on exit, unless the block raises.

        A nested call reuses the enclosing transaction.
        """
        if self._private is not None:
            yield self
            return
        txn = self.snapshot()
        base = dict(txn._private)
        yield txn
        changed = {
            name: entry
            for name, entry in txn._private.items()
            if entry != base.get(name)
        }
        with _publish_lock:
            version, latest = self._published()
            if conflicts := [
                name for name in changed if latest.get(name) != base.get(name)
            ]:
                raise WriteConflictError(
                    f"another job changed {', '.join(conflicts)} first"
                )
            if changed:
                self.files.create_text(
                    self._manifest(version + 1), json.dumps(latest | changed)
                )

    def exists(self, table: str) -> bool:
        return table in self._entries()

    def tables(self) -> list[str]:
        return sorted(name for name in self._entries() if not name.startswith("_"))

    def read(self, table: str, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the table's current version. Later writes do not affect the returned DataFrame.

        With `partitions_of`, only the partitions that those rows belong to are listed and read.
        """
        entry = self._entry(table)
        if partitions_of is None:
            return self._scan(table, entry["folders"])
        return self._scan_partitions(
            table, _collect_partition_names(partitions_of, entry["partition_by"])
        )

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables from one snapshot, listing their files concurrently."""
        tables = list(tables)
        return dict(
            zip(tables, map_concurrently(self.spark, self.snapshot().read, tables))
        )

    def read_unshared(self, table: str, other: TableStore) -> DataFrame:
        """Read the table's directories that are absent from `other`, a snapshot of this store."""
        own_dirs, other_dirs = (
            set(store._entry(table)["folders"]) for store in (self, other)
        )
        return self._scan(table, own_dirs - other_dirs)

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with `rows`. Each task writes one file per partition."""
        with self.transaction() as txn:
            txn._write(table, rows, partition_by)

    def replace_all(
        self, tables: Iterable[str], build: Callable[[str], DataFrame]
    ) -> None:
        """Build and overwrite several tables concurrently, and commit them atomically."""
        with self.transaction() as txn:
            map_concurrently(
                self.spark, lambda table: txn.replace(table, build(table)), tables
            )

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows. `partition_by` applies only if this call creates the table."""
        with self.transaction() as txn:
            if not txn.exists(table):
                txn._write(table, gathered(rows, partition_by), partition_by)
            else:
                txn._revise(table, rows, set(), lambda existing_df: existing_df)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        partition_by: str | None = None,
        outdated: DataFrame | None = None,
    ) -> None:
        """Insert `rows`, replacing existing rows with the same key. Key matching is null-safe.

        Only partitions with a matching key are rewritten, so a key must never change partition.
        If the rows to replace are known, pass them as `outdated` to skip the lookup. Both
        DataFrames are evaluated several times: checkpoint them if they are expensive.
        """
        with self.transaction() as txn:
            if not txn.exists(table):
                txn.append(table, rows, partition_by)
                return
            keys = (rows if outdated is None else outdated).select(*key_cols)
            if outdated is None:
                outdated = filter_by_keys(txn.read(table, rows), keys)
            partition_col = txn.partition_column(table)
            filter_existing = partial(
                excluding, keys=keys, regroup=lambda df: gathered(df, partition_col)
            )
            txn._revise(
                table,
                rows,
                _collect_partition_names(outdated, partition_col),
                filter_existing,
            )

    def compact(self, table: str) -> str:
        """Compact the table into one plain Parquet directory if needed, and return its path."""
        with self.transaction() as txn:
            if not txn._entry(table)["whole"]:
                rows, partition_col = txn.read(table), txn.partition_column(table)
                rows = (
                    gathered(rows, partition_col)
                    if partition_col
                    else rows.hint("rebalance")
                )
                txn._write(table, rows, partition_col)
            return self.files.absolute(self.path(table, txn._entry(table)["whole"]))

    def partition_column(self, table: str) -> str | None:
        return self._entry(table)["partition_by"]

    def mark(self, name: str, default: object = None) -> object:
        """Return a metadata value from the manifest, such as a stream's last committed batch ID."""
        return self._entries().get(f"_marks/{name}", default)

    def set_mark(self, name: str, value: int | str) -> None:
        with self.transaction() as txn:
            txn._private[f"_marks/{name}"] = value

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model and commit it atomically, like a table."""
        model_dir = f"_models/{name}/{_new_write_dir_name()}"
        model.write().save(self.path(model_dir))
        self.set_mark(f"model/{name}", model_dir)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest model saved under this name."""
        return PipelineModel.load(self.path(self._entry(f"_marks/model/{name}")))

    def unused_folders(self, table: str) -> list[str]:
        """List directories of old versions and uncommitted writes, including in-progress ones."""
        entry = self._entry(table)
        used = {
            entry["whole"],
            *(folder.partition("/")[0] for folder in entry["folders"]),
        }
        return [
            self.path(table, n)
            for n in self.files.names_in(self.path(table))
            if n not in used
        ]

    def _revise(
        self,
        table: str,
        new_df: DataFrame,
        partitions_to_rewrite: set[str],
        filter_existing: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append `new_df` and rewrite the given partitions, applying `filter_existing` to them."""
        folders = self._entry(table)["folders"]
        partition_col = self.partition_column(table)
        dir_counts = Counter(map(_parse_partition_name, folders))
        partitions_to_rewrite = partitions_to_rewrite | {
            p for p, n in dir_counts.items() if n >= MAX_FOLDERS_PER_PARTITION
        }
        existing_df = self._scan_partitions(table, partitions_to_rewrite)
        if dict(new_df.dtypes) != dict(existing_df.dtypes):
            raise ValueError(
                f"{table} has the columns {existing_df.dtypes}, not {new_df.dtypes}"
            )
        # Retained rows are already clustered by partition, so they need no shuffle.
        rows = filter_existing(existing_df).unionByName(gathered(new_df, partition_col))
        self._write(
            table,
            rows,
            partition_col,
            [
                f
                for f in folders
                if _parse_partition_name(f) not in partitions_to_rewrite
            ],
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        retained_dirs: Sequence[str] = (),
    ) -> None:
        write_dir = _new_write_dir_name()
        rows.write.parquet(
            self.path(table, write_dir), partitionBy=partition_by, compression="zstd"
        )
        new_dirs = [write_dir]
        if partition_by:
            names = self.files.names_in(self.path(table, write_dir))
            new_dirs = [
                f"{write_dir}/{name}"
                for name in names
                if name.startswith(f"{partition_by}=")
            ]
        self._private[table] = {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": [*retained_dirs, *new_dirs],
            "whole": None if retained_dirs else write_dir,
        }

    def _scan_partitions(self, table: str, partitions: Collection[str]) -> DataFrame:
        folders = self._entry(table)["folders"]
        return self._scan(
            table, [f for f in folders if _parse_partition_name(f) in partitions]
        )

    def _scan(self, table: str, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not folders:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        return reader.parquet(*(self.path(table, f) for f in folders)).selectExpr(
            *schema.names
        )

    def _entry(self, table: str) -> dict:
        try:
            return self._entries()[table]
        except KeyError:
            raise TableNotFoundError(f"{self.root} holds no {table}") from None

    def _entries(self) -> dict:
        return self._published()[1] if self._private is None else self._private

    def _manifest(self, version: int) -> str:
        return self.path("_manifests", f"{version:010d}.json")

    def _published(self) -> tuple[int, dict]:
        """Return the latest committed version and its manifest entries.

        A stream creates thousands of manifests, so their directory is listed only once.
        """
        version, entries = cached = self._latest or (0, {})
        if self._latest is None:
            names = self.files.names_in(self.path("_manifests"))
            versions = (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            version = max(versions, default=0)
        while self.files.exists(self._manifest(version + 1)):
            version += 1
        if version != cached[0]:
            entries = json.loads(self.files.read_text(self._manifest(version)))
        self._latest = version, entries
        return version, entries
