"""User role assignments and sales area coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tradeloom.functions.columns import all_of, holds
from tradeloom.functions.text import fold
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.tables import read_tables


def _is_not_deleted() -> Column:
    return fold("deleted") != "y"


def users_by_role(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str | None = None,
    territory: str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """List non-deleted users by role and area, flagging ``territory_code`` and ``claims_territory`` mismatches."""
    staff, distributors = read_tables(spark, data_dir, "staff", "distributors")
    role_names = array_distinct(array_compact(transform("roles", fold)))
    user_roles = staff.filter(_is_not_deleted()).select(
        "staff_id",
        explode(role_names).alias("role_name"),
        "territory_code",
        "claims_territory",
    )
    zones = distributors.groupBy("territory_code").agg(
        F.min("zone_code").alias("zone_code")
    )
    filters = {
        "role_name": None if role is None else fold(lit(role)),
        "territory_code": territory,
        "zone_code": zone,
    }
    return (
        lookup_join(user_roles, zones, "territory_code")
        .filter(
            all_of(
                col(name) == value
                for name, value in filters.items()
                if value is not None
            )
        )
        .withColumn(
            "territory_mismatch",
            holds(col("territory_code") != col("claims_territory")),
        )
    )


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's sales hierarchy codes to the area's lowest-ID distributor and that distributor's area codes.

    Above level 0 a code is matched as a zone, then a region, then a territory; otherwise only as a territory.
    """
    staff, distributors = read_tables(spark, data_dir, "staff", "distributors")
    lookup_order = ["zone_code", "region_code", "territory_code"]
    location = struct(
        "distributor_id", "region_code", "zone_code", "territory_code"
    ).alias("place")
    areas = (
        distributors.select(location, *lookup_order)
        .unpivot("place", lookup_order, "meaning", "hier_code")
        .groupBy("hier_code")
        .agg(
            *(
                F.min(when(col("meaning") == level, col("place"))).alias(level)
                for level in lookup_order
            )
        )
    )
    sales_mappings = array_distinct(
        F.filter("geo_mappings", lambda entry: entry.hier_type == 1)
    )
    status = when(_is_not_deleted(), "Active").otherwise("InActive")
    user_codes = staff.select(
        "staff_id", status.alias("user_status"), inline(sales_mappings)
    )
    resolved = when(col("hier_level") > 0, coalesce(*lookup_order)).otherwise(
        col("territory_code")
    )
    return (
        lookup_join(user_codes, areas, "hier_code", "inner")
        .withColumn("place", resolved)
        .filter(col("place").isNotNull())
        .select("staff_id", "hier_level", "hier_code", "user_status", "place.*")
    )
