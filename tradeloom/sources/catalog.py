"""Spark catalog table management. Identifiers are always quoted to prevent SQL injection."""

import logging
import re
import uuid
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradeloom.errors import Refused
from tradeloom.sources.files import Folder
from tradeloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def quote_identifier(*parts: str) -> str:
    """Build a quoted SQL identifier from name parts, such as database and table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


class Database:
    """A catalog database of external Parquet tables, so renaming a table moves no data.

    A missing database is created at ``location``, or in the shared scratch directory by default. If
    ``name`` is omitted, a new database is created with a generated name.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, location: str | None = None
    ):
        self.spark = spark
        self.name = name or f"tradeloom_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION :location",
            {"location": location or new_scratch_path(spark, "database")},
        )
        self.folder = Folder(
            spark, spark.catalog.getDatabase(quote_identifier(self.name)).locationUri
        )

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(table))

    def tables(self) -> list[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._identifier(table))

    def new_location(self, prefix: str) -> str:
        """Create a unique, empty directory under the database location and return its path."""
        return self.folder.make_subfolder(f"{prefix}-{uuid.uuid4().hex}")

    def create_from(self, table: str, df: DataFrame) -> None:
        """Create a table from a DataFrame."""
        df.write.option("path", self.new_location(table)).saveAsTable(
            self._identifier(table), "parquet"
        )

    def declare(
        self, table: str, columns_ddl: str, location: str | None = None
    ) -> None:
        """Create a table, empty or over existing files, from column DDL that may include defaults."""
        self.spark.sql(
            f"CREATE TABLE {self._identifier(table)} ({columns_ddl}) USING parquet LOCATION :location",
            {"location": location or self.new_location(table)},
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows by column name. Columns missing from ``df`` get their default value, or null."""
        self.spark.sql(
            "INSERT INTO IDENTIFIER(:table) BY NAME SELECT * FROM {rows}",
            {"table": self._identifier(table)},
            rows=df,
        )

    def set_aside(self, table: str) -> None:
        """Rename a table, if it exists, to the first unused backup name: ``<table>_old``, ``<table>_old_2``, etc."""
        if table not in self:
            return
        backup_name, suffix = f"{table}_old", 1
        while backup_name in self:
            suffix += 1
            backup_name = f"{table}_old_{suffix}"
        self._rename(table, backup_name)

    def promote(self, final_names: Mapping[str, str]) -> None:
        """Rename staging tables to their final names, backing up the tables they replace.

        The whole mapping is validated before anything is renamed. Progress is inferred from which
        tables exist, so calling this again resumes an interrupted promotion.
        """
        name_counts = Counter(
            name.lower() for name in [*final_names, *final_names.values()]
        )
        name_counts.update(
            f"{final}_old" for final in {name.lower() for name in final_names.values()}
        )
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise Refused(
                f"the promotion needs these names more than once: {', '.join(duplicates)}"
            )
        if invalid := [
            name for name in name_counts if not re.fullmatch(r"\w+", name, re.ASCII)
        ]:
            raise Refused(
                f"the catalog does not allow these names: {', '.join(invalid)}"
            )
        pending = {
            staged: final for staged, final in final_names.items() if staged in self
        }
        if missing := [
            staged
            for staged, final in final_names.items()
            if staged not in pending and final not in self
        ]:
            raise Refused(f"these staged tables do not exist: {', '.join(missing)}")
        for staged, final in pending.items():
            self.set_aside(final)
            self._rename(staged, final)

    def _rename(self, table: str, name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._identifier(table)} RENAME TO {self._identifier(name)}"
        )
        log.info("renamed %s to %s in database %s", table, name, self.name)

    def _identifier(self, table: str) -> str:
        return quote_identifier(self.name, table)
