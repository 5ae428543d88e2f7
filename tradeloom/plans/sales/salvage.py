"""Salvaged stock extract for the regional teams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, inline

from tradeloom.functions.columns import all_flags_set
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.periods import BusinessMonth, month_label, with_calendar
from tradeloom.plans.trade import INVOICE_KEY, filter_by_kind
from tradeloom.session import run_concurrently
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_tables

SALVAGE = "salvage"
SALVAGE_BY_REGION = "salvage_by_region"
CURRENT_MAPPINGS = "current_mappings"
SKU_NAMES = "sku_names"


def get_current_mappings(skus: DataFrame) -> DataFrame:
    """Return each product's most recently modified external code mappings, keeping ties."""
    max_modified_at = array_max("mappings.modified_at")
    return skus.select(
        "sku_id",
        inline(
            F.filter("mappings", lambda entry: entry.modified_at == max_modified_at)
        ),
    )


def salvage_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    month: BusinessMonth | None = None,
    store_dir: str | None = None
) -> DataFrame:
    """Extract salvage lines with their current product codes and, for active distributors, the region.

    Writes the full extract, a copy partitioned by region, and the mappings and product names that were used.
    Passing ``month`` overwrites only that month's lines.
    """
    store = TableStore(spark, store_dir)
    with store.commit("salvage_by_region") as txn:
        trade_lines, skus, distributors, calendar = read_tables(
            spark,
            data_dir,
            "trade_lines",
            "skus",
            "distributors",
            "business_calendar",
            verify=True,
        )
        mappings = get_current_mappings(skus)
        sku_names = skus.select("sku_id", "sku_name")
        regions = distributors.filter(all_flags_set("active")).select(
            "distributor_id", "region_code"
        )
        salvage_lines = filter_by_kind(trade_lines, "salvage")
        lines = with_calendar(salvage_lines, calendar, month=month)
        for lookup_df, join_key in (
            (regions, "distributor_id"),
            (mappings, "sku_id"),
            (sku_names, "sku_id"),
        ):
            lines = lookup_join(lines, lookup_df, join_key, hot_in=salvage_lines)
        extract = lines.select(
            "line_id",
            "mapped_code",
            "biz_year",
            "biz_month",
            "region_code",
            *INVOICE_KEY,
            "sku_id",
            "sku_name",
            "qty",
            "gross",
        )
        txn.replace_parts(
            SALVAGE,
            extract,
            part=month_label(),
            replaces=lambda partition: not month or partition == str(month),
        )
        tables = {CURRENT_MAPPINGS: mappings, SKU_NAMES: sku_names}
        run_concurrently(
            spark, [partial(txn.replace, table, df) for table, df in tables.items()]
        )
        txn.replace(
            SALVAGE_BY_REGION,
            txn.read(SALVAGE).dropna(subset="region_code"),
            part=col("region_code"),
        )
    return store.read(SALVAGE, [str(month)] if month else None)
