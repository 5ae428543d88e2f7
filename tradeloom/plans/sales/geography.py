"""Map customers to the geographic hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.joins import lookup_join
from tradeloom.sources.tables import read_tables


def geo_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their zone and region, dropping those with no matching zone. ``nation`` is the zone table."""
    customer, nation, region = read_tables(
        spark, data_dir, "customer", "nation", "region"
    )
    customers = customer.select("c_custkey", "c_name", "c_nationkey").toDF(
        "customer_id", "customer_name", "zone_code"
    )
    with_zone = lookup_join(
        customers,
        nation.toDF("zone_code", "zone_name", "region_code"),
        "zone_code",
        "inner",
    )
    return lookup_join(
        with_zone, region.toDF("region_code", "region_name"), "region_code"
    )
