"""Retailer reports: programme membership, status counts and potential duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    collect_list,
    count,
    inline,
    struct,
)

from tradeloom.errors import ConstraintViolationError
from tradeloom.functions.columns import first_matching_case, holds, null_to_zero
from tradeloom.functions.text import fold, soundex_code, soundex_similarity
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.selection import get_latest_rows, top_n_per_key
from tradeloom.operators.sets import compare_sets
from tradeloom.plans.retailers.feed import CONTACT_COLUMNS
from tradeloom.plans.trade import RETAILER_KEY
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.tables import read_tables


def programme_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retailers whose latest programme attribute value is 'yes', with their distributor's region and zone."""
    feed, distributors = read_tables(spark, data_dir, "retailer_feed", "distributors")
    attributes = feed.select(
        "change_id", *RETAILER_KEY, "created_at", inline("attributes")
    )
    attributes = attributes.withColumn("programme", fold("attr_name"))
    # Select the latest value before filtering on 'yes', so that a later 'no' ends a membership.
    members = (
        get_latest_rows(attributes, [*RETAILER_KEY, "programme"], "created_at")
        .filter(fold("attr_value") == "yes")
        .select("change_id", "programme", *RETAILER_KEY, "created_at")
        .distinct()
    )
    areas = distributors.select("distributor_id", "region_code", "zone_code").dropna()
    return lookup_join(members, areas, "distributor_id", "inner", hot_in=feed)


def retailer_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retailers by status and distributor status (active, inactive or unknown), and reconcile with the total."""
    retailers, distributors = read_tables(spark, data_dir, "retailers", "distributors")
    distributor_status = first_matching_case(
        {"active": col("active") == "Y", "inactive": col("active") == "N"}, "unknown"
    )
    counts = checkpoint(
        retailers.groupBy("distributor_id", "status")
        .count()
        .join(distributors, "distributor_id", "left")
        .groupBy(distributor_status.alias("distributor_status"), "status")
        .agg(
            F.sum("count").alias("retailer_count"),
            count("*").alias("distributor_count"),
        )
    )
    actual_total = counts.agg(null_to_zero(F.sum("retailer_count"))).first()[0]
    expected_total = retailers.count()
    if actual_total != expected_total:
        raise ConstraintViolationError(
            f"the counts add up to {actual_total}, but there are {expected_total} retailers"
        )
    return counts


def contact_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct contacts, ignoring case and trailing spaces, flagged by presence in the master and the feed."""
    normalized_columns = [fold(name).alias(name) for name in CONTACT_COLUMNS]
    master, feed = read_tables(spark, data_dir, "retailers", "retailer_feed")
    return compare_sets(
        in_master=master.select(*normalized_columns),
        in_feed=feed.select(*normalized_columns),
    )


def sound_alike_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming name by Soundex code against the other retailers of the same distributor.

    ``own_score`` is the Soundex similarity, from 0 to 4, between the incoming and stored names of the same retailer.
    No pairwise join is needed: each Soundex group's size and two lowest ids give the match count and first match.
    """
    feed, retailers = read_tables(spark, data_dir, "retailer_feed", "retailers")
    group_keys = ["distributor_id", "sound_code"]
    name_soundex = soundex_code("retailer_name").alias("sound_code")
    stored = retailers.select("retailer_id", "distributor_id", name_soundex)
    incoming = feed.select("change_id", "retailer_id", "distributor_id", name_soundex)
    group_stats = (
        top_n_per_key(stored, group_keys, ["retailer_id"], 2)
        .groupBy(*group_keys)
        .agg(collect_list("retailer_id").alias("lowest_ids"))
        .join(stored.groupBy(*group_keys).count(), group_keys)
    )
    stored_keys = stored.select("retailer_id", struct(*group_keys).alias("own"))

    joined = lookup_join(
        incoming.distinct().dropna(subset="sound_code"),
        stored_keys,
        "retailer_id",
        hot_in=incoming,
    )
    is_self_match = holds(col("own") == struct(*group_keys))
    return lookup_join(joined, group_stats, group_keys, hot_in=incoming).select(
        "change_id",
        "retailer_id",
        "sound_code",
        (null_to_zero("count") - is_self_match.cast("int")).alias("match_count"),
        array_min(array_remove("lowest_ids", col("retailer_id"))).alias(
            "first_match_id"
        ),
        soundex_similarity("sound_code", "own.sound_code").alias("own_score"),
    )
