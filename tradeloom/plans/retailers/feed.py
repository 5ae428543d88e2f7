"""Retailer CDC feed: inserts, updates and deletes with full row images. Events may be late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tradeloom.operators.selection import first_per_key

INSERT, UPDATE, DELETE = "I", "U", "D"

CHANGE_ORDER = ["created_at", "change_id"]
CONTACT_COLUMNS = ["retailer_name", "email", "mobile"]
AUDITED_COLUMNS = [*CONTACT_COLUMNS, "status"]
IMAGE_COLUMNS = ["distributor_id", "retailer_code", *AUDITED_COLUMNS]


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each retailer by event time, regardless of arrival order."""
    return first_per_key(feed, ["retailer_id"], [desc(name) for name in CHANGE_ORDER])


def get_latest_undeleted_images(feed: DataFrame) -> DataFrame:
    """Return the latest row image for each retailer whose latest change is not a delete."""
    return (
        get_latest_changes(feed)
        .filter(col("op") != DELETE)
        .select("retailer_id", *IMAGE_COLUMNS)
    )


def prepend_master_as_inserts(
    feed: DataFrame, master: DataFrame, columns: list[str]
) -> DataFrame:
    """Union the feed with an insert for each master row. These inserts have null timestamps, so they sort first."""
    master_inserts = master.select("retailer_id", *columns, lit(INSERT).alias("op"))
    return feed.select(*master_inserts.columns, *CHANGE_ORDER).unionByName(
        master_inserts, allowMissingColumns=True
    )
