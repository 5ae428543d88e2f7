"""Migrate and load the retailer credit limit table. Its legacy schema had a string limit and no email column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim
from pyspark.sql.types import StringType

from tradeloom.functions.conversion import try_decimal
from tradeloom.sources.schemas import MONEY
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table

CREDIT_LIMITS = "retailer_credit_limits"
CREDIT_LIMITS_SCHEMA = (
    f"retailer_id bigint, retailer_name string, credit_limit {MONEY}, email string"
)


def _parse_credit_limit() -> Column:
    return try_decimal(trim("credit_limit"), 18, 2)


def migrate_credit_limits(store: TableStore) -> None:
    """Bring the table to its present schema from whatever state it is in. A second call changes nothing."""
    with store.commit("migrate_credit_limits") as txn:
        txn.create_if_missing(CREDIT_LIMITS, CREDIT_LIMITS_SCHEMA)
        txn.add_column(CREDIT_LIMITS, "email", StringType())
        if txn.schema(CREDIT_LIMITS)["credit_limit"].dataType == StringType():
            txn.replace(
                CREDIT_LIMITS,
                txn.read(CREDIT_LIMITS).withColumn(
                    "credit_limit", _parse_credit_limit()
                ),
            )


def load_credit_limits(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Migrate the credit limit table if needed, then append the retailers missing from it."""
    store = TableStore(spark, store_dir)
    migrate_credit_limits(store)
    with store.commit("load_credit_limits") as txn:
        retailers = read_table(spark, data_dir, "retailers", verify=True).withColumn(
            "credit_limit", _parse_credit_limit()
        )
        limits = retailers.select(*txn.schema(CREDIT_LIMITS).names)
        txn.append(
            CREDIT_LIMITS, txn.not_yet_in(limits, ["retailer_id"], CREDIT_LIMITS)
        )
    return store.read(CREDIT_LIMITS)
