"""Settlement of claims against distributors' outstanding balances. Both tables are updated atomically."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradeloom.errors import ConstraintViolationError
from tradeloom.functions.columns import holds, all_flags_set, null_to_zero
from tradeloom.operators.constraints import require_no_violations
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.mutations import update_from, update_where
from tradeloom.session import run_concurrently
from tradeloom.sources.schemas import MONEY_TOTAL
from tradeloom.sources.store import TableStore, Version
from tradeloom.sources.tables import copy_missing_tables

CLAIM_LINES = "claim_lines"
DISTRIBUTORS = "distributors"


def _is_open() -> Column:
    return ~holds(all_flags_set("journal_generated"))


def _flag_valid_claims(version: Version) -> DataFrame:
    """Return the claim lines with a ``sound`` flag, true if a line has an amount, a batch and a known distributor."""
    distributors_df = version.read(DISTRIBUTORS).select(
        "distributor_id", lit(True).alias("sound")
    )
    is_complete = col("amount").isNotNull() & col("batch_id").isNotNull()
    claims_df = lookup_join(
        version.read(CLAIM_LINES), distributors_df, "distributor_id"
    )
    return claims_df.withColumn("sound", holds(is_complete & col("sound")))


def compute_claim_balances(version: Version) -> DataFrame:
    """Return each distributor's ``outstanding`` balance with the count and total amount of its open claim lines."""
    open_totals_df = (
        version.read(CLAIM_LINES)
        .filter(_is_open())
        .groupBy("distributor_id")
        .agg(count("*").alias("open_lines"), F.sum("amount").alias("open_amount"))
    )
    balances_df = version.read(DISTRIBUTORS).select(
        "distributor_id", col("outstanding").cast(MONEY_TOTAL)
    )
    return balances_df.join(open_totals_df, "distributor_id", "left").fillna(
        {"open_lines": 0}
    )


def _check_only_valid_lines_settled(before: Version, after: Version) -> None:
    invalid_df = _flag_valid_claims(before).filter(_is_open() & ~col("sound"))
    settled_df = after.read(CLAIM_LINES).filter(~_is_open()).select("activity_id")
    require_no_violations(
        settled_df.join(invalid_df, "activity_id", "semi"),
        "settled claim lines lack an amount, a batch or a distributor",
    )


def _check_balances_reconcile(before: Version, after: Version) -> None:
    net = col("outstanding") - null_to_zero("open_amount")
    old_df, new_df = (
        compute_claim_balances(v).select("distributor_id", net.alias("net"))
        for v in (before, after)
    )
    require_no_violations(
        old_df.subtract(new_df), "balances did not fall by the amounts settled"
    )


def settle_claims(store: TableStore, *, skip_unsound: bool) -> None:
    """Mark open claim lines as settled and reduce distributor balances, validating the written tables before commit."""
    with store.commit("settle_claims") as txn:
        before = Version(store, txn.number)
        claims_df = _flag_valid_claims(before)
        eligible = _is_open() & col("sound") if skip_unsound else _is_open()
        credits = (
            claims_df.filter(eligible)
            .groupBy("distributor_id")
            .agg(F.sum(null_to_zero("amount")).alias("credit"))
        )
        balance_update = {"outstanding": col("outstanding") - col("credit")}
        updated_tables = {
            CLAIM_LINES: update_where(
                claims_df, eligible, {"journal_generated": lit("Y")}
            ).drop("sound"),
            DISTRIBUTORS: update_from(
                before.read(DISTRIBUTORS), credits, ["distributor_id"], balance_update
            ),
        }
        run_concurrently(
            store.spark,
            [partial(txn.replace, table, df) for table, df in updated_tables.items()],
        )
        checks = (_check_only_valid_lines_settled, _check_balances_reconcile)
        run_concurrently(store.spark, [partial(check, before, txn) for check in checks])


def publish_together(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Try to settle all open claims, then settle only the valid ones, and return the balances after each attempt.

    If any open line is invalid, the first attempt is rolled back and the reason is recorded in the job log.
    """
    store = TableStore(spark, store_dir)
    copy_missing_tables(store, data_dir, CLAIM_LINES, DISTRIBUTORS)

    def try_settle(attempt: int, *, skip_unsound: bool) -> DataFrame:
        try:
            settle_claims(store, skip_unsound=skip_unsound)
            committed = True
        except ConstraintViolationError:
            committed = False
        return compute_claim_balances(store.current()).select(
            lit(attempt).alias("attempt"),
            "distributor_id",
            lit(committed).alias("committed"),
            "outstanding",
            "open_lines",
        )

    return try_settle(1, skip_unsound=False).unionByName(
        try_settle(2, skip_unsound=True)
    )
