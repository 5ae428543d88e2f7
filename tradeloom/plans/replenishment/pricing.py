"""Price and free-goods scheme lookups for order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from tradeloom.operators.mutations import update_where
from tradeloom.operators.selection import first_per_key
from tradeloom.plans.periods import DEFAULT_AS_OF
from tradeloom.plans.products import get_active_schemes, get_price_history
from tradeloom.sources.store import Transaction, TableStore, Version
from tradeloom.sources.tables import read_tables

PRICE_LIST = "price_list"
_PRICE_DATE_COUNTER = f"{PRICE_LIST}.priced_on"
_PRICE_KEY = ["state_code", "sku_id"]


def get_prices_as_of(skus: DataFrame, as_of: date) -> DataFrame:
    """Return the price in effect on ``as_of`` for each state and product."""
    prices_to_date = get_price_history(skus).filter(col("valid_from") <= as_of)
    latest_prices = first_per_key(prices_to_date, _PRICE_KEY, [desc("valid_from")])
    return latest_prices.select(*_PRICE_KEY, "valid_from", "rate", "pack_price")


def refresh_price_list(
    txn: Transaction, skus: DataFrame, distributors: DataFrame, as_of: date
) -> None:
    """Store the prices in effect on ``as_of`` for states with distributors, along with each state's distributor count."""
    distributor_counts = distributors.groupBy("state_code").agg(
        count("*").alias("distributor_count")
    )
    txn.replace(
        PRICE_LIST,
        get_prices_as_of(skus, as_of)
        .join(distributor_counts, "state_code")
        .withColumn("priced_on", lit(as_of)),
    )
    txn.counters[_PRICE_DATE_COUNTER] = as_of.toordinal()


def has_outdated_prices(version: Version, as_of: date) -> bool:
    """Return whether a price list exists but was built for a date other than ``as_of``."""
    return (
        PRICE_LIST in version
        and version.counters.get(_PRICE_DATE_COUNTER) != as_of.toordinal()
    )


def with_price_and_scheme(
    lines: DataFrame, prices: DataFrame, skus: DataFrame, as_of: date
) -> DataFrame:
    """Add the state's price and, for lines with no adjustment rule, the zone's first current scheme. Both default to 0."""
    current_schemes = get_active_schemes(skus).filter(
        lit(as_of).between(col("from_date"), col("to_date"))
    )
    scheme_key = ["sku_id", "zone_code"]
    schemes = first_per_key(current_schemes, scheme_key, ["entry_no"]).select(
        *scheme_key, "base_qty", "free_qty"
    )
    priced_lines = (
        lines.join(schemes, scheme_key, "left")
        .join(prices.select(*_PRICE_KEY, "rate", "pack_price"), _PRICE_KEY, "left")
        .fillna(0, ["base_qty", "free_qty", "rate", "pack_price"])
    )
    return update_where(
        priced_lines,
        col("adjust_rule") != "none",
        {"base_qty": lit(0), "free_qty": lit(0)},
    )


def build_price_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored price list by state and product, for use by order runs on ``as_of``."""
    store = TableStore(spark, store_dir)
    with store.commit("build_price_list") as txn:
        refresh_price_list(
            txn,
            *read_tables(spark, data_dir, "skus", "distributors", verify=True),
            as_of,
        )
    return store.read(PRICE_LIST)
