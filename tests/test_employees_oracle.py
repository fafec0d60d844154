"""HR queries against DuckDB statements, plus checks of the wide master."""

from __future__ import annotations

import pytest

from ingestry.plans import employees as E
from tests.oracle import assert_same

CASES = [
    (E.drop_sensitive_columns, E.DROP_SENSITIVE_COLUMNS_SQL),
    (E.employee_flatten, E.EMPLOYEE_FLATTEN_SQL),
    (E.managers_widen, E.MANAGERS_WIDEN_SQL),
    (E.skill_level_lookup, E.SKILL_LEVEL_LOOKUP_SQL),
    (E.photo_url_rewrite, E.PHOTO_URL_REWRITE_SQL),
    (E.employee_enrich, E.EMPLOYEE_ENRICH_SQL),
    (E.employee_master_core, E.EMPLOYEE_MASTER_CORE_SQL),
    (E.employee_cost_centers, E.EMPLOYEE_COST_CENTERS_SQL),
    (E.employee_status_changes, E.EMPLOYEE_STATUS_CHANGES_SQL),
    (E.hr_employees_upsert, E.HR_EMPLOYEES_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), sql, folder)


def test_master_is_one_wide_row_per_employee(spark, odd_dir):
    m = E.employee_master(spark, odd_dir)
    cols = m.columns
    assert "social_security" not in cols and "national_id_numbers" not in cols
    assert {"photo_url", "manager_1_id", "manager_2_id", "skill_level", "cost_center_1"} <= set(cols)
    n = m.count()
    assert n == m.select("id").distinct().count()
    assert n == E.employees(spark, odd_dir).select("id").distinct().count()


def test_cost_centers_widen_matches_long_form(spark, odd_dir):
    wide = E.cost_centers_widen(spark, odd_dir)
    long = {(r["id"], r["position"]): r["cost_center_id"]
            for r in E.employee_cost_centers(spark, odd_dir).collect()}
    width = len([c for c in wide.columns if c.startswith("cost_center_")])
    for r in wide.collect():
        for i in range(1, width + 1):
            assert r[f"cost_center_{i}"] == long.get((r["id"], i))
