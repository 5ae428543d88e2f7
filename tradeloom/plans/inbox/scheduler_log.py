"""Ingestion and reporting for the scheduler's job step log."""

from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tradeloom.errors import ConstraintViolationError
from tradeloom.functions.columns import any_of, first_matching_case
from tradeloom.functions.conversion import (
    DateFormat,
    conversion_failed,
    or_fail,
    try_compact_time,
    try_date,
    try_date_from_parts,
    try_int,
    try_time_from_parts,
)
from tradeloom.functions.dates import format_timestamp
from tradeloom.functions.numbers import int_div
from tradeloom.functions.text import blank_to_null, fold
from tradeloom.operators.sets import union_all
from tradeloom.plans.inbox.fields import with_payload_fields
from tradeloom.sources.scratch import checkpoint
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import read_table

JOB_RUNS = "job_runs"
QUARANTINED_RUNS = "job_runs_quarantine"

LOG_FIELDS = ("job_name", "enabled", "step", "run_date", "run_time", "outcome")
_NUMERIC_FIELDS = LOG_FIELDS[1:5]


def get_enabled_runs(df: DataFrame) -> DataFrame:
    """Parse the log records of enabled jobs, dropping those without a valid run timestamp."""
    enabled_df = with_payload_fields(df, LOG_FIELDS).filter(col("enabled") == "1")
    run_at = try_date("run_date", DateFormat.COMPACT).cast(
        "timestamp_ntz"
    ) + try_compact_time("run_time")
    runs_df = enabled_df.select(
        "record_id",
        fold("job_name").alias("job_name"),
        run_at.alias("run_at"),
        "outcome",
    )
    return runs_df.dropna(subset="run_at")


def job_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run and failure counts per enabled job, with the job's latest success as of each day."""
    runs_df = get_enabled_runs(
        read_table(spark, data_dir, "inbox_records").filter(col("feed") == "job")
    )
    daily_df = runs_df.groupBy("job_name", to_date("run_at").alias("run_date")).agg(
        count("*").alias("run_count"),
        count_if(col("outcome") == "failed").alias("failed_count"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        max_by("outcome", struct("run_at", "record_id")).alias("last_outcome"),
        F.max(when(col("outcome") == "ok", col("run_at"))).alias("last_ok_at"),
    )
    # After aggregation each job has one row per day, so frequently run jobs do not skew this window.
    running_window = Window.partitionBy("job_name").orderBy("run_date")
    return daily_df.withColumn("last_ok_at", F.max("last_ok_at").over(running_window))


def _validate_records(df: DataFrame) -> DataFrame:
    """Add the cleaned fields, their typed values, and the first failed check as ``fault`` (null if valid)."""

    def split_parts(name: str) -> list[Column]:
        return [
            part.cast("int")
            for part in (
                int_div(name, 10_000),
                int_div(name, 100) % 100,
                col(name) % 100,
            )
        ]

    error_conditions = {
        "layout": ~col("complete"),
        "number": any_of(
            conversion_failed(f"{name}_number", name) for name in _NUMERIC_FIELDS
        ),
        "date": conversion_failed("day", "run_date"),
        "time": conversion_failed("clock", "run_time"),
    }
    return (
        with_payload_fields(df, LOG_FIELDS)
        .withColumns({name: blank_to_null(name) for name in LOG_FIELDS})
        .withColumns({f"{name}_number": try_int(name) for name in _NUMERIC_FIELDS})
        .withColumn("day", try_date_from_parts(*split_parts("run_date_number")))
        .withColumn("clock", try_time_from_parts(*split_parts("run_time_number")))
        .withColumn("fault", first_matching_case(error_conditions))
    )


def _load_atomically(store: TableStore, validated_df: DataFrame, attempt: int) -> None:
    """Append the typed records in one transaction. The first conversion failure aborts the write and is logged."""
    require_valid = partial(
        or_fail,
        message=format_string("record %d has a faulty %s", "record_id", "fault"),
    )
    typed_df = validated_df.select(
        require_valid(when(col("complete"), col("record_id")), "record_id").alias(
            "record_id"
        ),
        lit(attempt).alias("loaded_in"),
        "job_name",
        *(
            require_valid(f"{name}_number", name).alias(name)
            for name in ("enabled", "step")
        ),
        require_valid("day", "run_date").alias("run_date"),
        require_valid("clock", "run_time").alias("run_time"),
        "outcome",
    )
    with store.commit(f"strict_job_log_load attempt {attempt}") as txn:
        try:
            run_at = col("run_date").cast("timestamp_ntz") + col("run_time")
            txn.append(JOB_RUNS, typed_df.withColumn("run_at", run_at))
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise ConstraintViolationError(
                error.getMessageParameters()["errorMessage"]
            ) from error


def strict_job_log_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Atomically load new log records into a typed table, and return all records to date with their ``fault``, if any.

    An invalid number, date or time fails the first attempt. The invalid records are then quarantined, and a second
    attempt loads the rest. Records already in either table are skipped.
    """
    store = TableStore(spark, store_dir)
    raw_df = read_table(spark, data_dir, "inbox_records", verify=True).filter(
        col("feed") == "job"
    )
    validated_df = checkpoint(
        _validate_records(
            store.current().not_yet_in(
                raw_df, ["record_id"], JOB_RUNS, QUARANTINED_RUNS
            )
        )
    )
    invalid_df = validated_df.dropna(subset="fault").select(
        "record_id", "file_name", "payload", "fault"
    )
    with store.commit("strict_job_log_load") as txn:
        txn.create_if_missing(QUARANTINED_RUNS, invalid_df.schema)
    try:
        _load_atomically(store, validated_df, 1)
    except ConstraintViolationError:
        with store.commit("strict_job_log_load") as txn:
            txn.append(QUARANTINED_RUNS, invalid_df)
        _load_atomically(store, validated_df.filter(col("fault").isNull()), 2)
    results_df = union_all(
        map(store.current().read, (JOB_RUNS, QUARANTINED_RUNS)), fill_missing=True
    )
    run_text = format_timestamp("run_at").alias("run_text")
    return results_df.select(
        "record_id",
        "fault",
        "loaded_in",
        *LOG_FIELDS[:3],
        "run_at",
        run_text,
        "outcome",
    )
