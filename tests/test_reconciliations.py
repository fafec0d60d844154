"""Hours and backlog reports against SQL over the same loaded tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from ingestry.plans import timesheets as TS


def rounded(rows):
    return Counter(tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("load, name, table, report, sql", [
    (TS.time_summary_load, "time_summary", "time_entry_sets", lambda own, other: TS.compare_hours(other, own), TS.PAYROLL_HOURS_CHECK_SQL),
    ])
def test_reports_match_sql(spark, request, tmp_path, which, load, name, table, report, sql):
    folder = request.getfixturevalue(which)
    loaded = load(spark, folder)
    loaded.write.parquet(str(tmp_path / name))
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}/*.parquet'")
        db.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = db.sql(sql).fetchall()
    found = report(loaded, spark.read.parquet(f"{folder}/{table}.parquet")).collect()
    assert found and rounded(found) == rounded(expected)
