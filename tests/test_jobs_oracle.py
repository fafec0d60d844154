"""Job table queries against their DuckDB statements, on the small scale
and on the folder of odd rows (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from ingestry.plans import jobs as J
from ingestry.plans import loads as L
from tests.oracle import assert_same

CASES = [
    (J.upsert_by_key, J.UPSERT_BY_KEY_SQL),
    (J.upsert_by_composite_key, J.UPSERT_BY_COMPOSITE_KEY_SQL),
    (J.replace_date_range, J.REPLACE_DATE_RANGE_SQL),
    (J.tenant_scoped_range_replace, J.TENANT_SCOPED_RANGE_REPLACE_SQL),
    (J.replace_range_and_keys, J.REPLACE_RANGE_AND_KEYS_SQL),
    (J.bootstrap_or_reset, J.BOOTSTRAP_OR_RESET_SQL),
    (J.conform_pulls_to_store, J.CONFORM_PULLS_TO_STORE_SQL),
    (J.batch_stamp, J.BATCH_STAMP_SQL),
    (J.union_by_name, J.UNION_BY_NAME_SQL),
    (J.fill_null_ids, J.FILL_NULL_IDS_SQL),
    (J.sort_columns, J.SORT_COLUMNS_SQL),
    (J.filter_rows, J.FILTER_ROWS_SQL),
    (J.table_scan_window, J.TABLE_SCAN_WINDOW_SQL),
    (J.strip_control_chars, J.STRIP_CONTROL_CHARS_SQL),
    (J.date_shift_format, J.DATE_SHIFT_FORMAT_SQL),
    (J.period_starts, J.PERIOD_STARTS_SQL),
    (J.job_store_quality, J.JOB_STORE_QUALITY_SQL),
    (L.load_spec_resolve, L.LOAD_SPEC_RESOLVE_SQL),
    (L.date_range_split, L.DATE_RANGE_SPLIT_SQL),
    (L.backfill_chunk_plan, L.BACKFILL_CHUNK_PLAN_SQL),
    (L.relative_windows_resolve, L.RELATIVE_WINDOWS_RESOLVE_SQL),
    (L.batch_bounds, L.BATCH_BOUNDS_SQL),
    (L.last_batch_per_tenant, L.LAST_BATCH_PER_TENANT_SQL),
    (L.jobs_lookback_refresh, L.JOBS_LOOKBACK_REFRESH_SQL),
    (L.jobs_daily_snapshot, L.JOBS_DAILY_SNAPSHOT_SQL),
    (L.bulk_load_tsv, L.BULK_LOAD_TSV_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), sql, folder)
