"""Weekly demand forecasts per product, trained on sales history.

Network-wide sales peak towards the end of each business month and drift over time, so a separate trend
line is fitted for each business week. Each product is modelled as a share of that total, with recent weeks
weighted more heavily. Fitting takes only a few aggregations, regardless of the number of products.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofweek,
    desc,
    greatest,
    lit,
    ntile,
    try_divide,
    when,
)

from tradeloom.functions.columns import null_to_zero
from tradeloom.functions.dates import between_dates, week_start
from tradeloom.operators.joins import cross_join_dimension, lookup_join
from tradeloom.plans.periods import DEFAULT_AS_OF, WeekRange
from tradeloom.plans.replenishment.scope import with_planning_product
from tradeloom.plans.trade import STOCK_KEY, filter_by_kind
from tradeloom.session import run_concurrently
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_tables

NETWORK_MODEL = "demand_model_network"
PRODUCT_MODEL = "demand_model_products"
FORECASTS = "demand_forecasts"
FORECAST_ERRORS = "demand_forecast_errors"
DISTRIBUTOR_DEMAND = "distributor_demand"

FIRST_TRADING_DAY = date(2018, 9, 30)
HALF_LIFE_WEEKS = 20
BASELINE_WEEKS = 13


def compute_weekly_demand(trade_lines: DataFrame) -> DataFrame:
    """Sum the quantity sold per product and week. Weeks without sales are omitted."""
    sales = filter_by_kind(trade_lines, "sale").filter(col("qty") > 0)
    return sales.groupBy("sku_id", week_start("doc_date").alias("week_start")).agg(
        F.sum("qty").alias("qty")
    )


def get_calendar_weeks(calendar: DataFrame, origin: date) -> DataFrame:
    """Return one row per week with its ``biz_week`` and ``week_index`` (0 for the week starting on ``origin``)."""
    return calendar.filter(dayofweek("cal_date") == 1).select(
        col("cal_date").alias("week_start"),
        "biz_week",
        (datediff("cal_date", lit(origin)) / 7).alias("week_index"),
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals to keep the model reproducible, since floating-point sums depend on row order."""
    return F.sum(value.cast("decimal(28,24)")).cast("double")


def compute_network_totals(demand: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return each week with the ``total`` quantity sold across all products."""
    totals = demand.groupBy("week_start").agg(F.sum("qty").alias("total"))
    return weeks.join(totals, "week_start", "left").fillna(0, "total")


def fit_network_model(totals: DataFrame) -> DataFrame:
    """Fit a trend line per business week through the medians of the earlier and later halves of its history.

    Unlike a least-squares fit, this is robust to outlier weeks.
    """
    is_later_half = (
        ntile(2).over(Window.partitionBy("biz_week").orderBy(desc("week_index"))) == 1
    )

    def median(column: str, *, later_half: bool) -> Column:
        return F.median(when(col("late") == later_half, col(column)))

    rise, run = (
        median(column, later_half=True) - median(column, later_half=False)
        for column in ("total", "week_index")
    )
    slope = null_to_zero(try_divide(rise, run))
    intercept = median("total", later_half=True) - slope * median(
        "week_index", later_half=True
    )
    by_biz_week = totals.withColumn("late", is_later_half).groupBy("biz_week")
    return by_biz_week.agg(slope.alias("slope"), intercept.alias("intercept"))


def fit_product_model(demand: DataFrame, totals: DataFrame) -> DataFrame:
    """Estimate each product's weighted mean ``share`` of network demand and its median-to-mean ratio, ``typical``.

    Lumpy demand is below its mean in most weeks. The ratio is the median of a unit-mean gamma distribution
    with the product's relative variance, using the Wilson-Hilferty approximation.
    """
    weeks_with_sales = totals.filter(col("total") > 0)
    weight = F.pow(2.0, col("week_index") / HALF_LIFE_WEEKS)
    share = col("qty") / col("total")
    total_weight = weeks_with_sales.select(_deterministic_sum(weight)).scalar()
    moments = (
        demand.join(weeks_with_sales, "week_start")
        .groupBy("sku_id")
        .agg(
            _deterministic_sum(weight * share).alias("first"),
            _deterministic_sum(weight * share * share).alias("second"),
        )
    )
    relative_variance = try_divide(col("second") * total_weight, col("first") ** 2) - 1
    median_ratio = greatest(1 - relative_variance / 9, lit(0.0)) ** 3
    return moments.select(
        "sku_id",
        try_divide("first", total_weight).alias("share"),
        median_ratio.alias("typical"),
    )


def fit_model(demand: DataFrame, weeks: DataFrame) -> dict[str, DataFrame]:
    """Fit the network and product models and return them keyed by table name."""
    totals = compute_network_totals(demand, weeks)
    return {
        NETWORK_MODEL: fit_network_model(totals),
        PRODUCT_MODEL: fit_product_model(demand, totals),
    }


def predict(
    product_weeks: DataFrame, network_model: DataFrame, product_model: DataFrame
) -> DataFrame:
    """Add ``forecast_qty`` and ``avg_daily_qty`` to product-week rows. Both are 0 where there is no training data.

    ``forecast_qty`` is the median weekly demand, which minimises absolute error. For slow-moving products
    it is far below the mean, so stock should be planned from ``avg_daily_qty``, the mean daily demand.
    """
    joined = product_weeks.join(network_model, "biz_week", "left").join(
        product_model, "sku_id", "left"
    )
    network_demand = greatest(
        col("intercept") + col("slope") * col("week_index"), lit(0.0)
    )
    weekly_mean = null_to_zero(network_demand * col("share"))
    return joined.select(
        *product_weeks.columns,
        null_to_zero(weekly_mean * col("typical")).alias("forecast_qty"),
        (weekly_mean / 7).alias("avg_daily_qty"),
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    first_day: date = FIRST_TRADING_DAY,
    held_out_weeks: int = 4,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit and store the demand model, and backtest it on the last ``held_out_weeks`` complete weeks.

    Training uses all earlier weeks starting on or after ``first_day``. The baseline is each product's mean over the
    last 13 training weeks. The total absolute errors of the model and the baseline are stored with the forecasts.
    """
    last_day = WeekRange.ended_by(as_of).last_day
    origin = last_day + timedelta(days=1, weeks=-held_out_weeks)
    store = TableStore(spark, store_dir)
    with store.commit("demand_forecast") as txn:
        trade_lines, skus, calendar = read_tables(
            spark, data_dir, "trade_lines", "skus", "business_calendar", verify=True
        )
        demand = checkpoint(
            compute_weekly_demand(
                trade_lines.filter(between_dates("doc_date", first_day, last_day))
            )
        )
        weeks = get_calendar_weeks(
            calendar.filter(between_dates("cal_date", first_day, last_day)), origin
        )
        is_training_week = col("week_start") < origin
        training_demand = demand.filter(is_training_week)
        model = fit_model(training_demand, weeks.filter(is_training_week))
        run_concurrently(
            spark, [partial(txn.replace, table, df) for table, df in model.items()]
        )

        recent_demand = training_demand.filter(
            col("week_start") >= origin - timedelta(weeks=BASELINE_WEEKS)
        )
        baseline = recent_demand.groupBy("sku_id").agg(
            (F.sum("qty") / BASELINE_WEEKS).alias("baseline_qty")
        )
        holdout = cross_join_dimension(
            skus.select("sku_id"), weeks.filter(~is_training_week)
        )
        forecasts = (
            predict(holdout, txn.read(NETWORK_MODEL), txn.read(PRODUCT_MODEL))
            .join(
                demand.withColumnRenamed("qty", "actual_qty"),
                ["sku_id", "week_start"],
                "left",
            )
            .join(baseline, "sku_id", "left")
            .fillna(0, ["actual_qty", "baseline_qty"])
        )
        txn.replace(FORECASTS, forecasts)
        errors = [
            F.sum(F.abs(col(f"{method}_qty") - col("actual_qty"))).alias(
                f"{method}_error"
            )
            for method in ("forecast", "baseline")
        ]
        txn.replace(FORECAST_ERRORS, txn.read(FORECASTS).agg(*errors))
    return store.read(FORECASTS).select(
        "sku_id", "week_start", "actual_qty", "baseline_qty", "forecast_qty"
    )


def distributor_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    first_day: date = FIRST_TRADING_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Store the expected daily demand, in pieces, per distributor and planning product for use in order runs.

    The model is fitted on all complete weeks. Each product's mean demand for the following week is split across
    distributors in proportion to their sales of that product over the last 13 weeks.
    """
    origin = WeekRange.ended_by(as_of).last_day + timedelta(days=1)
    store = TableStore(spark, store_dir)
    with store.commit("distributor_demand") as txn:
        trade_lines, skus, calendar = read_tables(
            spark, data_dir, "trade_lines", "skus", "business_calendar", verify=True
        )
        lines = trade_lines.filter(
            between_dates("doc_date", first_day, origin - timedelta(days=1))
        )
        weeks = get_calendar_weeks(
            calendar.filter(between_dates("cal_date", first_day, origin)), origin
        )
        model = fit_model(
            checkpoint(compute_weekly_demand(lines)),
            weeks.filter(col("week_start") < origin),
        )
        next_week = cross_join_dimension(
            skus.select("sku_id"), weeks.filter(col("week_start") == origin)
        )
        forecasts = predict(next_week, model[NETWORK_MODEL], model[PRODUCT_MODEL])

        recent_sales = filter_by_kind(lines, "sale").filter(
            between_dates("doc_date", origin - timedelta(weeks=BASELINE_WEEKS))
        )
        distributor_sales = checkpoint(
            recent_sales.filter(col("qty") > 0)
            .groupBy(*STOCK_KEY)
            .agg(F.sum("qty").alias("sold"))
        )
        sku_totals = (
            distributor_sales.groupBy("sku_id")
            .agg(F.sum("sold").alias("all_sold"))
            .join(forecasts, "sku_id")
        )
        sales_with_totals = lookup_join(
            distributor_sales,
            sku_totals.select("sku_id", "all_sold", "avg_daily_qty"),
            "sku_id",
            "inner",
        )
        prorated_qty = (col("avg_daily_qty") * col("sold") / col("all_sold")).cast(
            "decimal(24,6)"
        )
        grouped = with_planning_product(
            sales_with_totals, skus, hot_in=distributor_sales
        ).groupBy("distributor_id", "planning_sku_id")
        txn.replace(
            DISTRIBUTOR_DEMAND,
            grouped.agg(F.sum(prorated_qty)).toDF(*STOCK_KEY, "avg_daily_qty"),
        )
    return store.read(DISTRIBUTOR_DEMAND)
