"""Auto-incrementing integer keys (identity columns) for stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.errors import Refused
from tradeloom.operators.constraints import require_primary_key
from tradeloom.operators.mutations import align_to_schema
from tradeloom.operators.ordering import OrderedRows
from tradeloom.operators.sequences import NumberSequence
from tradeloom.sources.schemas import Schema
from tradeloom.sources.store import UNPARTITIONED, Transaction, Version


@dataclass(frozen=True)
class IdentityTable:
    """A table with an auto-incrementing ``key``. The store's ``counter`` prevents reuse of deleted rows' keys."""

    table: str
    key: str
    counter: str

    def last_key(self, version: Version) -> int:
        """Return the highest key that is stored or was previously assigned, or 0 if there is none."""
        max_stored_key = version.read(self.table).agg(F.max(self.key)).first()[0] or 0
        return max(max_stored_key, version.counters.get(self.counter, max_stored_key))

    def recreate(self, txn: Transaction, schema: Schema) -> None:
        """Drop the table if it exists and recreate it empty. Keys restart at 1."""
        txn.drop(self.table)
        txn.create_if_missing(self.table, schema)
        txn.counters[self.counter] = 0

    def append(
        self,
        txn: Transaction,
        df: DataFrame,
        order_by: Sequence[str],
        *,
        part: str = UNPARTITIONED,
    ) -> DataFrame:
        """Append rows with consecutive generated keys and return them. Raise if ``df`` already has the key column."""
        if self.key in df.columns:
            raise Refused(
                f"{self.table} gives out {self.key} itself; explicit keys must be asked for"
            )
        ordered = OrderedRows.of(df, order_by)
        key_expr, last_key = NumberSequence().draw(
            ordered.position, ordered.count, after=self.last_key(txn)
        )
        appended = ordered.rows.withColumn(self.key, key_expr).drop(ordered.position)
        if ordered.count:
            txn.append(
                self.table, align_to_schema(appended, txn.read(self.table)), part=part
            )
            txn.counters[self.counter] = last_key
        return appended

    def append_with_keys(
        self, txn: Transaction, df: DataFrame, *, part: str = UNPARTITIONED
    ) -> None:
        """Append rows with explicit keys. Reject the whole batch if any key is null, duplicated or already in use."""
        existing_df = txn.read(self.table)
        require_primary_key(
            existing_df.select(self.key).union(df.select(self.key)),
            [self.key],
            self.table,
        )
        txn.append(self.table, align_to_schema(df, existing_df), part=part)
        txn.counters[self.counter] = self.last_key(txn)
