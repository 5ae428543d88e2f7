"""Validation rules applied to staff rows before they are stored."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode

from tradeloom.functions.dates import completed_years
from tradeloom.functions.text import fold, text_length
from tradeloom.operators.constraints import failed_rules, require_no_violations
from tradeloom.session import run_concurrently
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table

VALID_STAFF = "checked_staff"
QUARANTINED_STAFF = "staff_quarantine"


def build_staff_rules() -> dict[str, Column]:
    return {
        "first_name_not_null": col("first_name").isNotNull(),
        "last_name_length": text_length("last_name") <= 250,
        "salary_positive": col("salary") > 0,
        "age_at_hire": completed_years("born_on", "hired_on").between(19, 39),
        "gender_known": fold("gender").isin("female", "male", "other"),
    }


def check_staff_rules(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store valid staff rows, quarantine invalid ones, and return one row per rule violation.

    Deletes are not allowed, so the entire load is rejected if it would remove an existing staff record.
    """
    store = TableStore(spark, store_dir)
    with store.commit("check_staff_rules") as txn:
        staff = read_table(spark, data_dir, "staff", verify=True)
        checked = staff.withColumn("failed_rules", failed_rules(build_staff_rules()))
        is_valid = array_size("failed_rules") == 0
        outputs = {
            VALID_STAFF: checked.filter(is_valid).drop("failed_rules"),
            QUARANTINED_STAFF: checked.filter(~is_valid),
        }
        if VALID_STAFF in txn:
            deleted_ids = (
                txn.read(VALID_STAFF)
                .select("staff_id")
                .join(outputs[VALID_STAFF], "staff_id", "anti")
            )
            require_no_violations(deleted_ids, "the load would delete stored staff")
        run_concurrently(
            spark, [partial(txn.replace, table, df) for table, df in outputs.items()]
        )
    return store.read(QUARANTINED_STAFF).select(
        "staff_id", explode("failed_rules").alias("rule_name")
    )
