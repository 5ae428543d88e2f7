"""A versioned Parquet table store with atomic multi-table commits.

Plain Parquet cannot be updated in place, and multiple directories cannot be swapped atomically. A job therefore
writes only new directories, then commits by adding a small version file that lists every table's directories::

    <root>/tables/<table>/<write id>/[stored_part=<value>/]*.parquet
    <root>/versions/<number>.json

Readers use the latest version file, so writes from an interrupted job are never visible. A store
supports one writer at a time.
"""

import bisect
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tradeloom.errors import ConcurrentCommitError
from tradeloom.sources.files import Folder
from tradeloom.sources.literals import create_literal_df
from tradeloom.sources.schemas import Schema, to_struct_type, require_schema
from tradeloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

JOB_LOG = "job_log"
_JOB_LOG_SCHEMA = "job string, failed_at timestamp, error string, reason string"
UNPARTITIONED = ""
_PARTITION_COLUMN = "stored_part"

# The target partition of a write: a column to partition by, or a static partition value for all rows.
PartitionExpr = Column | str


def get_partition_values(rows: DataFrame, part: Column) -> set[str]:
    """Collect the distinct partition values in ``rows``. Each partition is a directory, so cardinality is low."""
    return {row[0] for row in rows.select(part.cast("string")).distinct().collect()}


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


class Version:
    """A point-in-time snapshot of a store's tables and counters (run IDs, last keys)."""

    def __init__(self, store: "TableStore", number: int):
        manifest = (
            json.loads(store.folder.read_text(_version_file_path(number)))
            if number
            else {}
        )
        self.number = number
        self.counters: dict[str, int] = manifest.get("counters", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._store = store

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise LookupError(
                f"{self._store.folder.location} has no table {table}, only {sorted(self._tables)}"
            )
        return self._tables[table]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def parts(self, table: str) -> list[str]:
        """Return a table's sorted partition values, such as weeks or regions."""
        return sorted(self._tables[table]["parts"]) if table in self else []

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, optionally limited to the given partitions."""
        partition_dirs = self._entry(table)["parts"]
        selected = partition_dirs if partitions is None else partitions
        return [
            self._store.folder / path
            for partition in selected
            for path in partition_dirs.get(partition, [])
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        paths = self.folders(table, partitions)
        if not paths:
            return create_literal_df(self._store.spark, [], self.schema(table))
        return self._store.spark.read.schema(self.schema(table)).parquet(*paths)

    def not_yet_in(
        self, rows: DataFrame, join_keys: list[str], *tables: str
    ) -> DataFrame:
        """Anti-join ``rows`` against each of the tables that exists, making an append idempotent."""
        for table in tables:
            if table in self:
                rows = rows.join(self.read(table), join_keys, "anti")
        return rows

    def to_json(self) -> str:
        return json.dumps(
            {"counters": self.counters, "tables": self._tables}, sort_keys=True
        )


class Transaction(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until commit.

    Different tables may be written from different threads.
    """

    def next_number(self, counter: str) -> int:
        """Increment a counter and return its new value, starting at 1."""
        self.counters[counter] = self.counters.get(counter, 0) + 1
        return self.counters[counter]

    def create_if_missing(self, table: str, schema: Schema) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(
            table,
            {"schema": to_struct_type(schema).toNullable().jsonValue(), "parts": {}},
        )

    def add_column(self, table: str, name: str, kind: DataType) -> None:
        """Add a column if it does not exist. Existing rows read it as null, so no data is rewritten."""
        if name not in self.schema(table).names:
            self._tables[table] = self._tables[table] | {
                "schema": self.schema(table).add(name, kind).jsonValue()
            }

    def replace(
        self, table: str, rows: DataFrame, *, part: PartitionExpr = UNPARTITIONED
    ) -> None:
        """Overwrite the whole table with ``rows``."""
        schema = rows.schema.toNullable().jsonValue()
        self._tables[table] = {
            "schema": schema,
            "parts": self._write(table, rows, part),
        }

    def append(
        self, table: str, rows: DataFrame, *, part: PartitionExpr = UNPARTITIONED
    ) -> None:
        """Append rows that match the table's schema, creating the table if needed."""
        self.replace_parts(table, rows, part=part, replaces=lambda _: False)

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        *,
        part: PartitionExpr,
        replaces: Callable[[str], bool],
    ) -> None:
        """Drop the partitions that match ``replaces``, even those with no new rows, and append ``rows``."""
        self.create_if_missing(table, rows.schema)
        written = self._write(
            table, require_schema(rows, self.schema(table), table), part
        )
        retained = {
            name: paths
            for name, paths in self._tables[table]["parts"].items()
            if not replaces(name)
        }
        partitions = {
            name: retained.get(name, []) + written.get(name, [])
            for name in retained | written
        }
        self._tables[table] = self._tables[table] | {"parts": partitions}

    def keep_copy(
        self, table: str, target_table: str, *, without: Collection[str] = ()
    ) -> None:
        """Shallow-clone a table, excluding the ``without`` columns. Files are immutable, so no data is copied."""
        schema = StructType(
            [field for field in self.schema(table) if field.name not in without]
        )
        self._tables[target_table] = self._entry(table) | {"schema": schema.jsonValue()}

    def drop(self, table: str) -> None:
        """Drop a table if it exists. It remains available in earlier versions."""
        self._tables.pop(table, None)

    def _write(
        self, table: str, rows: DataFrame, part: PartitionExpr
    ) -> dict[str, list[str]]:
        write_dir = f"tables/{table}/{uuid.uuid4().hex}"
        if isinstance(part, str):
            rows.write.parquet(self._store.folder / write_dir)
            return {part: [write_dir]}
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, part.cast("string")).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._store.folder / write_dir
        )
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): [f"{write_dir}/{name}"]
            for name in self._store.folder.subfolders(write_dir)
        }


class TableStore:
    """Versioned tables stored under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "store"))

    def current(self) -> Version:
        """Return the latest version. Read multiple tables from the same version for a consistent snapshot."""
        upper_bound = 1
        while self.folder.holds(_version_file_path(upper_bound)):
            upper_bound *= 2
        # Version numbers are contiguous, so binary search finds the latest without listing the directory.
        latest = bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self.folder.holds(_version_file_path(n)),
        )
        return Version(self, latest)

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.current().read(table, partitions)

    @contextmanager
    def commit(self, job_name: str) -> Iterator[Transaction]:
        """Atomically commit the block's changes. On failure, discard them, append to the job log and re-raise."""
        try:
            with self._draft(job_name) as txn:
                yield txn
        except Exception as error:
            log_entry = (job_name, datetime.now(UTC), type(error).__name__, str(error))
            with self._draft(JOB_LOG) as txn:
                txn.append(
                    JOB_LOG, create_literal_df(self.spark, [log_entry], _JOB_LOG_SCHEMA)
                )
            raise

    @contextmanager
    def _draft(self, job_name: str) -> Iterator[Transaction]:
        txn = Transaction(self, self.current().number)
        initial_manifest = txn.to_json()
        yield txn
        if txn.to_json() == initial_manifest:
            return
        if not self.folder.publish_text(
            _version_file_path(txn.number + 1), txn.to_json()
        ):
            raise ConcurrentCommitError(
                f"{self.folder.location} changed after version {txn.number}; run again"
            )
        log.info(
            "%s published version %d of %s",
            job_name,
            txn.number + 1,
            self.folder.location,
        )
