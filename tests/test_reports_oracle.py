"""Report payload queries against DuckDB statements, and the date-time
layout check against hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ingestry.functions import dates as D
from ingestry.plans import reports as RP
from tests.oracle import assert_same

CASES = [
    (RP.report_payload_cells, RP.REPORT_PAYLOAD_CELLS_SQL),
    (RP.report_label_normalize, RP.REPORT_LABEL_NORMALIZE_SQL),
    (RP.jobs_money_prefix, RP.JOBS_MONEY_PREFIX_SQL),
    (RP.report_column_types, RP.REPORT_COLUMN_TYPES_SQL),
    (RP.date_prefix_check, RP.DATE_PREFIX_CHECK_SQL),
    (RP.timestamp_columns_infer, RP.TIMESTAMP_COLUMNS_INFER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), sql, folder)


LAYOUT_SAMPLES = [
    ("2023-11-24T14:30:59.123Z", True), ("2023-11-24T14:30:59Z", True),
    ("2023-11-24T14:30:59", True), ("2023-11-24", True), ("2023-11-24 14:30:59", True),
    ("2023-11-24 02:30:59 PM", True), ("24/11/2023 14:30", True), ("11/24/2023 02:30 PM", True),
    ("24-Nov-2023 14:30:59", True), ("2023/11/24 14:30", True), ("24 Nov 2023 02:30:59 PM", True),
    ("Nov 24, 2023 14:30:59", True), ("24-11-2023 02:30 PM", True), ("11-24-2023 14:30", True),
    ("2023.11.24 14:30:59", True), ("24.11.2023 02:30:59 PM", True), ("2023-1-5", True),
    ("2023-11-24T14:30:59.5Z", True), ("junk", False), ("2023-02-30", False), (None, False),
    ("", False),
]


def test_datetime_layouts(spark):
    df = spark.createDataFrame(LAYOUT_SAMPLES, "value string, expected boolean")
    got = df.select("value", "expected", D.is_valid_datetime(F.col("value")).alias("ok")).collect()
    bad = [(r["value"], r["ok"]) for r in got if r["ok"] != r["expected"]]
    assert not bad, bad


def test_label_rule_examples():
    from ingestry.functions.text import normalize_label
    assert normalize_label("PO / Bill Costs") == "po_by_bill_costs"
    assert normalize_label("Gross Margin %") == "gross_margin_pct"
    assert normalize_label("A - B") == "a__b"
    assert normalize_label("Job #") == "job_#"


def test_timestamp_prefix_examples(spark):
    import datetime as dt
    df = spark.createDataFrame([("2024-03-01T23:00:00.5-05:00",), ("2024-03-01",),
                                ("2024-03-01 7:00",), ("2024-02-30 01:00:00",), (None,)], "v string")
    got = [r[0] for r in df.select(D.parse_timestamp_prefix(F.col("v"))).collect()]
    assert got == [dt.datetime(2024, 3, 1, 23, 0), dt.datetime(2024, 3, 1), None, None, None]
