"""Invoice-level sales reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tradeloom.functions.columns import any_of, null_to_zero
from tradeloom.functions.numbers import int_div
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordering import GroupAggregate, OffsetValue, OrderedRows
from tradeloom.plans.trade import INVOICE_KEY, aggregate_invoices
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table, read_tables

INVOICE_LISTING = "invoice_listing"
NO_NEIGHBOUR = -1


def invoice_history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with lag, lead, first, last and aggregate gross values, partitioned by distributor."""
    invoices = aggregate_invoices(
        read_table(spark, data_dir, "trade_lines")
    ).withColumn("gross", null_to_zero("gross"))
    partition_cols = ["distributor_id"]
    ordered_gross = struct("row_no", "gross")
    history = OrderedRows.of(
        invoices, ["distributor_id", "invoice_date", "doc_no"]
    ).with_windows(
        groups_lead_order=True,
        previous_gross=OffsetValue("gross", -1, partition_cols),
        second_next_gross=OffsetValue("gross", 2, partition_cols),
        first=GroupAggregate(F.min, ordered_gross, partition_cols),
        last=GroupAggregate(F.max, ordered_gross, partition_cols),
        day_last=GroupAggregate(
            F.max, ordered_gross, [*partition_cols, "invoice_date"]
        ),
        invoice_count=GroupAggregate(F.sum, lit(1), partition_cols),
        total_gross=GroupAggregate(F.sum, "gross", partition_cols),
        min_gross=GroupAggregate(F.min, "gross", partition_cols),
        max_gross=GroupAggregate(F.max, "gross", partition_cols),
    )
    return history.fillna(NO_NEIGHBOUR, ["previous_gross", "second_next_gross"]).select(
        *invoices.columns,
        "previous_gross",
        "second_next_gross",
        *(
            col(f"{name}.gross").alias(f"{name}_gross")
            for name in ("first", "last", "day_last")
        ),
        "invoice_count",
        (col("total_gross").cast("double") / col("invoice_count")).alias("avg_gross"),
        "min_gross",
        "max_gross",
    )


def invoice_listing_page(
    spark: SparkSession,
    data_dir: str,
    *,
    pages: Sequence[int] = (1, 10, 1000),
    page_size: int = 10,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all invoices with row numbers in descending order of gross value, and return the requested pages."""
    store = TableStore(spark, store_dir)
    with store.commit("invoice_listing_page") as txn:
        invoices = aggregate_invoices(
            read_table(spark, data_dir, "trade_lines", verify=True)
        )
        listing = OrderedRows.of(
            invoices, [desc_nulls_last("gross"), desc("invoice_date"), *INVOICE_KEY]
        )
        txn.replace(INVOICE_LISTING, listing.rows)
    return read_listing_pages(store, pages, page_size)


def read_listing_pages(
    store: TableStore, pages: Sequence[int], page_size: int
) -> DataFrame:
    """Read the given 1-based pages of the stored listing. Its files are sorted, so unrelated files are skipped."""
    if page_size < 1 or any(page < 1 for page in pages):
        raise ValueError("page numbers and the page size start at 1")
    in_pages = any_of(
        col("row_no").between((page - 1) * page_size + 1, page * page_size)
        for page in pages
    )
    page_no = (int_div(col("row_no") - 1, page_size) + 1).cast("int").alias("page_no")
    return (
        store.read(INVOICE_LISTING)
        .filter(in_pages)
        .select("row_no", page_no, *INVOICE_KEY, "invoice_date", "gross")
    )


def approx_invoice_bands(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Compute approximate quantiles that split each region's invoices into equal-sized bands by value.

    Each task keeps a quantile sketch per region, which avoids a sort. Each quantile is an actual invoice value
    with a rank error of at most 0.1% of the region's invoice count.
    """
    trade_lines, distributors = read_tables(
        spark, data_dir, "trade_lines", "distributors"
    )
    regions = distributors.select("distributor_id", "region_code")
    quantiles = percentile_approx(
        null_to_zero("gross"), [band / bands for band in range(1, bands)], 1000
    )
    return (
        lookup_join(
            aggregate_invoices(trade_lines),
            regions,
            "distributor_id",
            hot_in=trade_lines,
        )
        .groupBy("region_code")
        .agg(count("*").alias("invoice_count"), quantiles.alias("cuts"))
        .select(
            "region_code",
            "invoice_count",
            posexplode("cuts").alias("index", "upper_value"),
        )
        .select(
            "region_code",
            (col("index") + 1).alias("band"),
            "invoice_count",
            "upper_value",
        )
    )
