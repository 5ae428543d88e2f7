"""Primary, unique and foreign key constraint checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tradeloom.functions.columns import any_of
from tradeloom.functions.text import fold
from tradeloom.operators.constraints import (
    find_key_violations,
    find_foreign_key_violations,
)
from tradeloom.operators.sets import union_all
from tradeloom.sources.tables import read_table

# Constraint name -> (table, key columns, is primary key).
UNIQUE_KEYS = {
    "pk_billing": ("billing_lines", ["doc_no", "line_no"], True),
    "pk_feed": ("retailer_feed", ["change_id"], True),
    "pk_guid": ("retailers", ["row_guid"], True),
    "uq_email": ("retailers", ["email"], False),
}
CASE_INSENSITIVE_COLUMNS = ("row_guid", "email")

# Child table -> constraint name -> (parent table, {child column: parent column}).
_DISTRIBUTOR_FOREIGN_KEY = ("distributors", {"distributor_id": "distributor_id"})
FOREIGN_KEYS = {
    "trade_lines": {
        "line_distributor": _DISTRIBUTOR_FOREIGN_KEY,
        "line_sku": ("skus", {"sku_id": "sku_id"}),
        "line_retailer": (
            "retailers",
            {"distributor_id": "distributor_id", "retailer_code": "retailer_code"},
        ),
    },
    "retailers": {"retailer_distributor": _DISTRIBUTOR_FOREIGN_KEY},
    "claim_lines": {"claim_distributor": _DISTRIBUTOR_FOREIGN_KEY},
    "staff": {"staff_manager": ("staff", {"manager_id": "staff_id"})},
}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that violate a primary or unique key constraint, as strings, with their row counts."""
    results = []
    for name, (table, key, is_primary) in UNIQUE_KEYS.items():
        key_exprs = [
            fold(column).alias(column) if column in CASE_INSENSITIVE_COLUMNS else column
            for column in key
        ]
        violations = find_key_violations(
            read_table(spark, data_dir, table).select(*key_exprs),
            key,
            primary=is_primary,
        )
        key_string = concat_ws("|", *(col(column).cast("string") for column in key))
        key_value = when(any_of(col(column).isNotNull() for column in key), key_string)
        results.append(
            violations.select(
                lit(name).alias("constraint_name"),
                key_value.alias("key_value"),
                "row_count",
            )
        )
    return union_all(results)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reference a missing parent row, using each child table's first column as ``row_id``."""
    results = []
    for table, constraints in FOREIGN_KEYS.items():
        child_df = read_table(spark, data_dir, table)
        references = {
            name: (read_table(spark, data_dir, parent), key)
            for name, (parent, key) in constraints.items()
        }
        fk_columns = dict.fromkeys(
            column for _, key in constraints.values() for column in key
        )
        violations = find_foreign_key_violations(
            child_df.select(col(child_df.columns[0]).alias("row_id"), *fk_columns),
            references,
        )
        results.append(violations.select("constraint_name", "row_id"))
    return union_all(results)
