"""Audit reports for claims with missing tax details or mismatched journal entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tradeloom.functions.columns import (
    any_of,
    first_matching_case,
    holds,
    all_flags_set,
)
from tradeloom.functions.text import fold
from tradeloom.operators.joins import lookup_join
from tradeloom.plans.trade import money_total
from tradeloom.sources.delimited import write_delimited
from tradeloom.sources.scratch import checkpoint, new_scratch_path
from tradeloom.sources.tables import read_tables

TAX_RATE_COLUMNS = ("state_tax_rate", "central_tax_rate", "interstate_tax_rate")
JOURNAL_ENTRY = "JE"


def claims_missing_tax(
    spark: SparkSession,
    data_dir: str,
    *,
    since_year: int = 2017,
    since_month: int = 7,
    export_dir: str | None = None
) -> DataFrame:
    """Return claim lines with a missing tax rate or the string 'null' as tax code, with their from and to states.

    The report is also exported as delimited text for spreadsheets to ``export_dir``, which must not already exist.
    """
    claim_lines, distributors = read_tables(
        spark, data_dir, "claim_lines", "distributors"
    )
    year = col("claim_year")
    month = col("claim_month")
    issue_flags = {
        "missing_rate": any_of(col(rate_col).isNull() for rate_col in TAX_RATE_COLUMNS),
        "placeholder_code": holds(fold("tax_code") == "null"),
    }
    flagged_df = (
        claim_lines.filter(
            (year > since_year) | ((year == since_year) & (month >= since_month))
        )
        .filter(any_of(issue_flags.values()))
        .withColumns(issue_flags)
        .select(
            "activity_id",
            "claim_id",
            "distributor_id",
            "amount",
            "tax_code",
            *issue_flags
        )
    )
    states_df = distributors.select(
        "distributor_id",
        col("state_code").alias("from_state"),
        col("plant_state").alias("to_state"),
    )
    report_df = checkpoint(lookup_join(flagged_df, states_df, "distributor_id"))
    write_delimited(
        report_df, export_dir or new_scratch_path(spark, "claims-missing-tax")
    )
    return report_df


def claim_journal_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claims with their journal entries by posting batch, and report the outcome in ``trace_status``."""
    claim_lines, billing_lines = read_tables(
        spark, data_dir, "claim_lines", "billing_lines"
    )
    join_keys = ["claim_id", "batch_id"]
    claims_df = claim_lines.groupBy(*join_keys).agg(
        count("*").alias("activity_count"),
        count_if(all_flags_set("journal_generated")).alias("flagged_count"),
        money_total("amount").alias("claimed"),
    )
    entries_df = (
        billing_lines.filter(col("bill_type") == JOURNAL_ENTRY)
        .select(*join_keys, "doc_no", "line_no", "subtotal")
        .distinct()
        .groupBy(*join_keys)
        .agg(count("*").alias("entry_count"), money_total("subtotal").alias("posted"))
    )
    is_unposted = col("entry_count") == 0
    status = first_matching_case(
        {
            "unbatched": col("batch_id").isNull(),
            "pending": is_unposted & (col("flagged_count") == 0),
            "missing": is_unposted,
            "matched": col("posted") == col("claimed"),
        },
        "differs",
    )
    joined_df = claims_df.join(entries_df, join_keys, "left").fillna(
        0, ["claimed", "entry_count", "posted"]
    )
    return joined_df.withColumn("trace_status", status)
