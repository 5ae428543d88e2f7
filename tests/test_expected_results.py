"""Test that jobs match their reference SQL, where one exists, and produce query plans that scale on a cluster."""

import re

import pytest

from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    assert_matches_sql,
    plan_of,
    settings,
    write_tables,
)
from tradeloom.expected import load_expected_sql
from tradeloom.jobs import JOBS

EXPECTED_SQL = load_expected_sql()
JOBS_WITH_SQL = [name for name in JOBS if name in EXPECTED_SQL]
JOBS_WITHOUT_SQL = [
    "approx_invoice_bands",
    "approx_retailer_reach",
    "ddl_audit_log",
    "demand_forecast",
    "distributor_demand",
    "generate_test_sales",
    "localized_document_dates",
]

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort [^\n]*\n[^\n]*Exchange SinglePartition"
)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_with_scalable_plan_on_sample_tables(
    spark, sample_dir, stored_frames, job
):
    result_df = JOBS[job](spark, sample_dir)
    for df in [*stored_frames, result_df]:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(df))
    assert (
        assert_matches_sql(result_df, sample_dir, EXPECTED_SQL[job]) > 0
    ), "two empty results prove nothing"


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_sql_have_scalable_plans(
    spark, awkward_dir, stored_frames, job
):
    result_df = JOBS[job](spark, awkward_dir)
    for df in [*stored_frames, result_df]:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(df))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_non_default_conf(spark, awkward_dir, job):
    with settings(spark, NON_DEFAULT_SESSION_CONF):
        assert_matches_sql(
            JOBS[job](spark, awkward_dir), awkward_dir, EXPECTED_SQL[job]
        )


@pytest.mark.parametrize(
    "job",
    [
        "check_foreign_keys",
        "ledger_direct_billing",
        "nth_highest_salary",
        "user_coverage",
    ],
)
def test_matches_sql_when_dimension_tables_exceed_broadcast_threshold(
    spark, awkward_dir, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert_matches_sql(
            JOBS[job](spark, awkward_dir), awkward_dir, EXPECTED_SQL[job]
        )


@pytest.mark.parametrize(
    "job",
    [
        "append_with_identity",
        "apply_sales_to_stock",
        "archive_sales_by_year",
        "gross_vs_list",
        "invoice_history_windows",
        "lines_above_average",
        "payroll_grouping_sets",
        "profile_tables",
        "reporting_chain",
        "running_sales_total",
        "sales_cube",
        "weekly_ledger",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(JOBS[job](spark, data_dir), data_dir, EXPECTED_SQL[job])


def test_plan_pattern_detects_unscalable_plans(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        plan_of(spark.sql("SELECT sum(id) OVER (ORDER BY id DESC) FROM range(9)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        plan_of(spark.sql("SELECT * FROM range(9) a JOIN range(9) b ON a.id < b.id"))
    )
