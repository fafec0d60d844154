"""Plan checks: filters and projections reach the parquet scan, and query
plans stay in the JVM with no cartesian products or nested-loop joins."""

from __future__ import annotations

import re

import pytest

from ingestry.plans import analysis as AN
from ingestry.plans import employees as E
from ingestry.plans import files as FS
from ingestry.plans import jobs as J
from ingestry.plans import loads as L
from ingestry.plans import periods as PE
from ingestry.plans import reports as RP
from ingestry.plans import timesheets as TS
from ingestry.plans.common import pulls, store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_window_pushes_filters_and_prunes_columns(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    df = J.table_scan_window(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text
    assert "EqualTo(tenant_id,5520871)" in text
    assert "GreaterThanOrEqual(scheduled_date" in text and "LessThan(scheduled_date" in text
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "customer_name" not in schema and "jobs_total" in schema


QUERIES = [
    J.upsert_by_key, J.replace_range_and_keys, J.tenant_scoped_range_replace, J.job_store_quality,
    J.strip_control_chars, J.latest_rows, L.batch_bounds, L.backfill_chunk_plan,
    L.merge_counts, RP.report_payload_cells, RP.report_column_types, RP.timestamp_columns_infer,
    RP.datetime_validate, E.employee_master_core, E.employee_cost_centers, E.employee_status_changes,
    TS.hours_by_cost_center, TS.timesheet_hours_by_period, TS.csv_report_parse,
    FS.file_sync_actions, FS.owner_files, FS.update_on_conflict, PE.technician_period_refresh,
    PE.replace_by_value_sets, AN.rescheduled_jobs, AN.removed_at_source, AN.pull_repeated_keys,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, op


def test_pulled_rows_are_stamped_where_they_are(spark, small_dir):
    """Few specs name all rows: shuffled by spec, most rows would meet in one task."""
    plan = plan_text(J.batch_stamp(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_replay_shuffles_whole_rows_once(spark, small_dir, capsys):
    """However large the tables of merges are; without broadcasts they count as large."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2500")  # the specs are still broadcast
    try:
        L.replay_pulls(store(spark, small_dir), pulls(spark, small_dir), L.spec_table(spark, small_dir)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len([columns for columns in exchanges if "job_status" in columns]) == 1
