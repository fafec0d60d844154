"""Period rollups and pull analysis against DuckDB statements; the
distinct-job estimate against the exact count."""

from __future__ import annotations

import pytest

from ingestry.plans import analysis as AN
from ingestry.plans import periods as PE
from ingestry.plans import timesheets as TS
from tests.oracle import duck

from tests.oracle import assert_same

CASES = [
    (PE.technician_period_rollup, PE.TECHNICIAN_PERIOD_ROLLUP_SQL),
    (PE.technician_period_refresh, PE.TECHNICIAN_PERIOD_REFRESH_SQL),
    (PE.replace_by_value_sets, PE.REPLACE_BY_VALUE_SETS_SQL),
    (AN.late_rows_in_pulls, AN.LATE_ROWS_IN_PULLS_SQL),
    (AN.rescheduled_jobs, AN.RESCHEDULED_JOBS_SQL),
    (AN.removed_at_source, AN.REMOVED_AT_SOURCE_SQL),
    (AN.pull_repeated_keys, AN.PULL_REPEATED_KEYS_SQL),
    (AN.refresh_coverage_gaps, AN.REFRESH_COVERAGE_GAPS_SQL),
    (AN.pull_chunk_overlap, AN.PULL_CHUNK_OVERLAP_SQL),
    (TS.technician_productivity, TS.TECHNICIAN_PRODUCTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), sql, folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_distinct_jobs_estimate_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r[2] for r in duck(folder).execute(AN.TENANT_DISTINCT_JOBS_EXACT_SQL).fetchall()}
    got = {(r["tenant_id"], r["month"]): r["approx_jobs"]
           for r in AN.tenant_distinct_jobs_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)
