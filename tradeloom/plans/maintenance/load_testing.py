"""Synthetic data for load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from tradeloom.errors import ConstraintViolationError
from tradeloom.functions.numbers import random_fraction, random_int
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import OrderedRows
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table

GENERATED_SALES = "generated_sales"


def generate_test_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    row_count: int | None = None,
    seed: int = 0,
    store_dir: str | None = None
) -> DataFrame:
    """Generate and store random sales of existing products with sequential ids, by default one per trade line.

    Every random value is a hash of the seed and the sale id, so the same seed gives the same table in any environment.
    """
    store = TableStore(spark, store_dir)
    with store.commit("generate_test_sales") as txn:
        if row_count is None:
            row_count = read_table(spark, data_dir, "trade_lines").count()
        products = OrderedRows.of(
            read_table(spark, data_dir, "skus").select("sku_id"),
            ["sku_id"],
            position="pick",
        )
        if row_count and not products.count:
            raise ConstraintViolationError("there are no products to draw from")
        random_sales = spark.range(
            1, row_count + 1, numPartitions=get_shuffle_partitions(spark)
        ).select(
            col("id").alias("sale_id"),
            (floor(random_fraction("id", seed, "product") * products.count) + 1).alias(
                "pick"
            ),
            random_int("id", seed, "unit_price", 1, 100).alias("unit_price"),
            random_int("id", seed, "quantity", 1, 10).alias("quantity"),
        )
        sales = lookup_join(random_sales, products.rows, "pick").select(
            "sale_id", "sku_id", "unit_price", "quantity"
        )
        txn.replace(GENERATED_SALES, sales)
    return store.read(GENERATED_SALES)
