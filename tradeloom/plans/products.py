"""Lookups built from the product master's nested arrays. Where entries conflict, the first in the array is kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from tradeloom.functions.columns import deduplicate_entries
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.schemas import RATIO

PIECE = "PC"
DOZEN = "DZ"


def filter_known_products(df: DataFrame, skus: DataFrame) -> DataFrame:
    return lookup_join(df, skus.select("sku_id"), "sku_id", "semi")


def piece_ratios() -> Column:
    """Build a product's map from unit to pieces per unit."""
    piece_conversions = deduplicate_entries(
        "unit_ratios", lambda entry: when(entry.to_unit == PIECE, entry.from_unit)
    )
    return map_from_entries(
        transform(piece_conversions, lambda entry: struct(entry.from_unit, entry.ratio))
    )


def pieces_per_unit(unit: Column, ratios: Column) -> Column:
    """Look up the pieces per unit in a :func:`piece_ratios` map: always 1 for a piece, and null for an unknown unit."""
    return when(unit == PIECE, lit(1).cast(RATIO)).otherwise(
        try_element_at(ratios, unit)
    )


def with_piece_ratio(
    df: DataFrame, skus: DataFrame, *, hot_in: DataFrame | None = None
) -> DataFrame:
    """Add ``ratio`` (pieces per ``unit``) and ``known_product`` (true if the product is in ``skus``, otherwise null)."""
    products = skus.select(
        "sku_id", piece_ratios().alias("ratios"), lit(True).alias("known_product")
    )
    ratio = pieces_per_unit(col("unit"), col("ratios"))
    return (
        lookup_join(df, products, "sku_id", hot_in=hot_in)
        .withColumn("ratio", ratio)
        .drop("ratios")
    )


def get_price_history(skus: DataFrame) -> DataFrame:
    """Return one ``rate`` and ``pack_price`` per product, state and ``valid_from``."""
    prices = deduplicate_entries(
        "prices", lambda entry: struct(entry.state_code, entry.valid_from)
    )
    return skus.select("sku_id", inline(prices)).dropna(
        subset=["state_code", "valid_from"]
    )


def get_active_schemes(skus: DataFrame) -> DataFrame:
    """Return the active free-goods schemes with ``entry_no``, their 1-based position in the product's array."""
    exploded_df = skus.select("sku_id", posexplode("schemes").alias("index", "scheme"))
    schemes = exploded_df.select(
        "sku_id", (col("index") + 1).alias("entry_no"), "scheme.*"
    )
    return schemes.filter(col("active") == "Y").drop("active")
