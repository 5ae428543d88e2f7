"""Clean and convert manually entered retailer fields for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    repeat,
    reverse,
    translate,
    trim,
    upper,
)

from tradeloom.functions import conversion, text
from tradeloom.functions.patterns import pattern_index
from tradeloom.sources.tables import read_table


def retailer_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's cleaned, truncated, masked, padded and quoted text fields for export."""
    return read_table(spark, data_dir, "retailers").select(
        "retailer_id",
        upper(trim("retailer_name")).alias("clean_name"),
        text.text_length("retailer_name").alias("name_length"),
        text.utf16_byte_length("retailer_name").alias("name_bytes"),
        text.first_code_point("retailer_name").alias("first_code"),
        pattern_index("mart", "retailer_name").alias("mart_at"),
        text.quote_name("retailer_name").alias("quoted_name"),
        concat_ws("-", "email", "mobile").alias("contact"),
        text.splice("mobile", 4, 4, "****").alias("masked_mobile"),
        text.cut(reverse("mobile"), 1, 3).alias("mobile_tail"),
        translate(text.cut("address", 1, 35), "\n", " ").alias("one_line_address"),
        text.right_align("retailer_id", 20).alias("padded_id"),
    )


def retailer_label_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fields for printed labels and file names from each retailer's name."""
    name = text.blank_to_null(text.unquote_name(trim("retailer_name"), '"'))
    return read_table(spark, data_dir, "retailers").select(
        "retailer_id",
        text.from_code_point(text.first_code_point(upper(name))).alias("initial"),
        pattern_index("[0-9]", name).alias("first_digit_at"),
        translate(lower(name), " /\\", "---").alias("slug"),
        repeat(lit("="), length(name)).alias("underline"),
        text.quote_name(name, '"').alias("quoted_name"),
    )


def convert_typed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse credit limits as integers and opening dates as timestamps, with range checks for narrower date types."""
    opened_on_text = trim("opened_on")
    opened_on = conversion.try_date(opened_on_text, *conversion.DateFormat).cast(
        "timestamp_ntz"
    )
    return (
        read_table(spark, data_dir, "retailers")
        .select(
            "retailer_id",
            conversion.try_int(trim("credit_limit")).alias("credit_int"),
            coalesce(opened_on, conversion.try_timestamp(opened_on_text)).alias(
                "opened_at"
            ),
        )
        .withColumn(
            "is_date", conversion.in_date_range("opened_at", conversion.DATETIME_RANGE)
        )
        .withColumn(
            "fits_small",
            conversion.in_date_range("opened_at", conversion.SMALL_DATETIME_RANGE),
        )
    )
