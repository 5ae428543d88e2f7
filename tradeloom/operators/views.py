"""An updatable join view over two stored tables, supporting reads, updates and deletes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tradeloom.errors import Refused
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.mutations import delete_matched, update_from
from tradeloom.operators.selection import first_per_key
from tradeloom.sources.store import TableStore, Version


@dataclass(frozen=True)
class JoinView:
    """A many-to-one inner join of ``child`` to ``parent``. The child's column takes precedence on a name conflict."""

    store: TableStore
    name: str
    child: str
    child_key: str
    parent: str
    parent_key: str

    def read(self) -> DataFrame:
        """Refresh the temp view from the latest table versions and return it."""
        self._joined(self.store.current()).createOrReplaceTempView(self.name)
        return self.store.spark.table(self.name)

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        """Update the single base table that owns the assigned columns, without rewriting the other.

        A parent update is visible in all of its child rows. If the matched child rows produce conflicting parent
        values, the one with the lowest child key is used.
        """
        with self.store.commit(f"update {self.name}") as txn:
            targets = {
                self.child if name in txn.schema(self.child).names else self.parent
                for name in assignments
            }
            if len(targets) != 1:
                raise Refused(
                    f"an update through {self.name} must change exactly one base table"
                )
            table = targets.pop()
            key = self.child_key if table == self.child else self.parent_key
            new_values = struct(
                *(value.alias(name) for name, value in assignments.items())
            )
            matched_df = (
                self._joined(txn).filter(condition).withColumn("_new", new_values)
            )
            if table == self.parent:
                matched_df = first_per_key(matched_df, [key], [self.child_key])
            updates = {name: col("_new")[name] for name in assignments}
            txn.replace(
                table,
                update_from(
                    txn.read(table), matched_df.select(key, "_new"), [key], updates
                ),
            )

    def delete(self, condition: Column, *, table: str | None = None) -> None:
        """Delete matching rows from the base table ``table``, which must be given, without rewriting the other."""
        keys = {self.child: self.child_key, self.parent: self.parent_key}
        with self.store.commit(f"delete from {self.name}") as txn:
            if table not in keys:
                raise Refused(
                    f"a delete through {self.name} must be directed at {self.child} or {self.parent}"
                )
            matched_keys_df = (
                self.read().filter(condition).select(keys[table]).distinct()
            )
            txn.replace(
                table, delete_matched(txn.read(table), matched_keys_df, [keys[table]])
            )

    def _joined(self, version: Version) -> DataFrame:
        child_df = version.read(self.child)
        parent_df = version.read(self.parent)
        shadowed_cols = [name for name in child_df.columns if name != self.parent_key]
        return lookup_join(
            child_df, parent_df.drop(*shadowed_cols), self.parent_key, "inner"
        )
