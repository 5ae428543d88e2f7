"""The order run: compute priced order lines from target and current stock, and store them with their headers."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, greatest, lit, when

from tradeloom.functions.columns import holds
from tradeloom.functions.dates import between_dates
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.mutations import delete_where, update_where
from tradeloom.plans.periods import DEFAULT_AS_OF, BusinessDay, get_business_day
from tradeloom.plans.replenishment import stock
from tradeloom.plans.replenishment.allocation import (
    Adjustment,
    standard_adjustment,
    with_adjust_rule,
)
from tradeloom.plans.replenishment.forecast import DISTRIBUTOR_DEMAND
from tradeloom.plans.replenishment.headers import (
    StockSource,
    add_headers,
    assign_order_ids,
    filter_with_pending_uploads,
)
from tradeloom.plans.replenishment.pricing import (
    PRICE_LIST,
    has_outdated_prices,
    get_prices_as_of,
    refresh_price_list,
    with_price_and_scheme,
)
from tradeloom.plans.replenishment.scope import OrderRunScope, filter_by_distributors
from tradeloom.plans.replenishment.targets import with_target_stock
from tradeloom.plans.replenishment.units import with_order_unit
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.session import run_concurrently
from tradeloom.sources.store import Transaction, TableStore
from tradeloom.sources.tables import read_table, read_tables

ORDER_LINES = "order_lines"
STOCK_UPLOADS = "stock_uploads"
SETTLED = "settled"

_PACK_PIECES_TYPE = "decimal(38,3)"
_DISTRIBUTOR_COLUMNS = (
    "distributor_id",
    "zone_code",
    "state_code",
    "channel",
    "outstanding",
)
_REQUIREMENT_COLUMNS = (
    *STOCK_KEY,
    "target_qty",
    "on_hand",
    "in_transit",
    "net_qty",
    "unit",
    "ratio",
    "pack_qty",
)
_OFFER_COLUMNS = (
    "adjust_rule",
    "order_qty",
    "base_qty",
    "free_qty",
    "rate",
    "pack_price",
)


def compute_order_quantities(
    lines: DataFrame,
    scope: OrderRunScope,
    business_day: BusinessDay,
    stock_dfs: Sequence[DataFrame],
    adjustment: Adjustment,
) -> DataFrame:
    """Compute ``order_qty`` and its intermediate columns for blank order lines.

    ``stock_dfs`` together provide ``on_hand`` and ``in_transit`` per distributor and planning product. The
    shortfall against target stock is rounded to the nearest whole pack, then adjusted where a rule
    applies. Products activated for any channel other than the distributor's are excluded.
    """
    has_other_channel = exists(
        "channels",
        lambda channel: channel.isNotNull() & ~holds(channel == col("channel")),
    )
    lines = with_order_unit(
        with_target_stock(delete_where(lines, has_other_channel), scope, business_day),
        scope,
    )
    for stock_df in stock_dfs:
        lines = lines.join(
            stock_df.withColumnRenamed("planning_sku_id", "sku_id"), STOCK_KEY, "left"
        )
    ratio = col("ratio")
    shortfall = greatest(col("target_qty") - col("on_hand") - col("in_transit"), lit(0))
    rounded_qty = when(ratio > 0, F.round(col("net_qty") / ratio) * ratio)
    adjusted_qty = when(col("adjust_rule") == "none", col("pack_qty")).otherwise(
        adjustment().cast(_PACK_PIECES_TYPE)
    )
    return (
        with_adjust_rule(lines, scope, business_day.month)
        .fillna(0, ["on_hand", "in_transit"])
        .withColumn("net_qty", shortfall)
        .withColumn("pack_qty", rounded_qty.cast(_PACK_PIECES_TYPE))
        .withColumn("order_qty", adjusted_qty)
    )


def suggested_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    stock_source: StockSource = "snapshot",
    own_forecast: bool = False,
    transit_days: int = stock.DEFAULT_TRANSIT_DAYS,
    distributor_ids: Sequence[int] | None = None,
    refresh_prices: bool = False,
    requested_by: int | None = None,
    adjustment: Adjustment = standard_adjustment,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute and store a priced replenishment order for every due distributor, and return the order lines.

    With the 'upload' source, only distributors with pending stock uploads get an order, and those uploads are
    marked as processed. Headers, lines and upload statuses are committed atomically; failures go to the job log.
    Prices come from the stored price list if there is one, otherwise from the product master. A price list for
    a different date is refreshed first. ``requested_by`` is the staff ID recorded in the headers.
    With ``own_forecast``, demand is read from the stored ``distributor_demand`` table instead of the planning inputs.
    """
    store = TableStore(spark, store_dir)
    read_verified = partial(read_table, spark, data_dir, verify=True)
    with store.commit("suggested_orders") as txn:
        demand = txn.read(DISTRIBUTOR_DEMAND) if own_forecast else None
        scope = OrderRunScope.read(
            spark,
            data_dir,
            as_of,
            distributor_ids=distributor_ids,
            demand=demand,
            verify=True,
        )
        stock_reports = filter_by_distributors(
            read_verified("stock_reports"), distributor_ids
        )
        business_day = get_business_day(read_verified("business_calendar"), as_of)
        due_distributors = scope.due.select(*_DISTRIBUTOR_COLUMNS)

        if stock_source == "snapshot":
            orders = assign_order_ids(txn, due_distributors)
            billing_lines = filter_by_distributors(
                read_verified("billing_lines"), distributor_ids
            )
            stock_dfs = _get_snapshot_stock(
                scope, stock_reports, billing_lines, transit_days
            )
            write_tasks = []
        elif stock_source == "upload":
            uploads = _get_open_uploads(txn, stock_reports)
            pending_uploads = filter_by_distributors(uploads, distributor_ids).filter(
                stock.is_pending_upload()
            )
            orders = assign_order_ids(
                txn, filter_with_pending_uploads(due_distributors, pending_uploads)
            )
            stock_dfs = [stock.get_uploaded_stock(pending_uploads, scope.skus)]
            write_tasks = [
                partial(
                    _write_uploads, txn, _mark_uploads_processed(uploads, orders, as_of)
                )
            ]
        else:
            raise ValueError(f"unknown stock source {stock_source!r}")

        if refresh_prices or has_outdated_prices(txn, as_of):
            refresh_price_list(txn, scope.skus, read_verified("distributors"), as_of)
        prices = (
            txn.read(PRICE_LIST)
            if PRICE_LIST in txn
            else get_prices_as_of(scope.skus, as_of)
        )
        lines = compute_order_quantities(
            scope.blank_lines(orders), scope, business_day, stock_dfs, adjustment
        )
        lines = with_price_and_scheme(lines, prices, scope.skus, as_of).select(
            "order_id",
            *_REQUIREMENT_COLUMNS,
            *_OFFER_COLUMNS,
            "avg_daily_qty",
            "plain_qty",
            "uplift_pct",
            "exception_flag",
        )
        run_id = str(txn.next_number("order_runs"))
        write_tasks.append(partial(txn.append, ORDER_LINES, lines, part=run_id))
        reports_to_date = stock_reports.filter(between_dates("reported_at", last=as_of))
        write_tasks.append(
            partial(
                add_headers,
                txn,
                orders,
                reports_to_date,
                as_of,
                stock_source,
                requested_by,
            )
        )
        run_concurrently(spark, write_tasks)
    return store.read(ORDER_LINES, [run_id]).select(
        *_REQUIREMENT_COLUMNS, *_OFFER_COLUMNS
    )


def suggested_orders_from_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Create orders from pending stock uploads, mark the uploads as processed, and return each line's requirement."""
    orders = suggested_orders(
        spark, data_dir, as_of=as_of, stock_source="upload", store_dir=store_dir
    )
    return orders.select(*_REQUIREMENT_COLUMNS)


def allocation_adjusted_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    transit_days: int = stock.DEFAULT_TRANSIT_DAYS,
    adjustment: Adjustment = standard_adjustment,
) -> DataFrame:
    """Return the lines subject to an order multiple or allocation, with quantities before and after adjustment."""
    scope = OrderRunScope.read(spark, data_dir, as_of)
    calendar, stock_reports, billing_lines = read_tables(
        spark, data_dir, "business_calendar", "stock_reports", "billing_lines"
    )
    stock_dfs = _get_snapshot_stock(scope, stock_reports, billing_lines, transit_days)
    lines = compute_order_quantities(
        scope.blank_lines(),
        scope,
        get_business_day(calendar, as_of),
        stock_dfs,
        adjustment,
    )
    return lines.filter(col("adjust_rule") != "none").select(
        *STOCK_KEY,
        "adjust_rule",
        "multiplier",
        "remaining",
        "net_qty",
        "ratio",
        "pack_qty",
        "order_qty",
    )


def _get_snapshot_stock(
    scope: OrderRunScope,
    stock_reports: DataFrame,
    billing_lines: DataFrame,
    transit_days: int,
) -> list[DataFrame]:
    return [
        stock.compute_on_hand(stock_reports, scope.skus, scope.day),
        stock.compute_in_transit(billing_lines, scope.skus, scope.day, transit_days),
    ]


def _get_open_uploads(draft: Transaction, stock_reports: DataFrame) -> DataFrame:
    """Return the stored uploads that are still pending, plus incoming uploads that have not been stored yet."""
    incoming_uploads = filter_by_kind(stock_reports, "upload").withColumns(
        {"order_id": lit(None).cast("bigint"), "order_date": lit(None).cast("date")}
    )
    if STOCK_UPLOADS not in draft:
        return incoming_uploads
    pending_uploads = draft.read(
        STOCK_UPLOADS,
        (partition for partition in draft.parts(STOCK_UPLOADS) if partition != SETTLED),
    )
    return pending_uploads.unionByName(
        draft.not_yet_in(incoming_uploads, ["report_id"], STOCK_UPLOADS)
    )


def _write_uploads(draft: Transaction, uploads: DataFrame) -> None:
    """Overwrite the pending partition and append to the settled one, since settled uploads are immutable."""
    status = when(stock.is_pending_upload(), "pending").otherwise(SETTLED)
    draft.replace_parts(
        STOCK_UPLOADS,
        uploads,
        part=status,
        replaces=lambda partition: partition != SETTLED,
    )


def _mark_uploads_processed(
    uploads: DataFrame, orders: DataFrame, order_date: date
) -> DataFrame:
    order_ids = orders.select("distributor_id", col("order_id").alias("used_by"))
    return update_where(
        lookup_join(uploads, order_ids, "distributor_id"),
        stock.is_pending_upload() & col("used_by").isNotNull(),
        {
            "processed": lit("Y"),
            "order_id": col("used_by"),
            "order_date": lit(order_date),
        },
    ).drop("used_by")
