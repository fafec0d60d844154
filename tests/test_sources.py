"""Sources over landed files: JSON record envelopes and paged report
fetches.  All records and pages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ingestry.plans.loads import report_requests
from ingestry.sources.json_records import read_json_records
from ingestry.sources.payload import payload_cells
from ingestry.sources.report_api import fetch_report_pages

RECORD = StructType([
    StructField("id", LongType()),
    StructField("full_name", StringType()),
    StructField("managers", ArrayType(StructType([StructField("account_id", LongType())]))),
])

# Made-up employee pages: a NULL array, an empty array, a NULL name,
# a repeated record and a page with an empty list.
PAGES = [
    {"employees": [{"id": 1, "full_name": "Ann\tLee", "managers": [{"account_id": 7}]},
                   {"id": 2, "full_name": None, "managers": None}],
     "next": "page-2"},
    {"employees": [{"id": 3, "full_name": "Bo", "managers": []},
                   {"id": 3, "full_name": "Bo", "managers": []}]},
    {"employees": []},
]


def _write_pages(pages, lines=False):
    d = tempfile.mkdtemp(prefix="envelopes-")
    if lines:
        with open(os.path.join(d, "pages.json"), "w") as f:
            for p in pages:
                f.write(json.dumps(p) + "\n")
    else:
        for i, p in enumerate(pages):
            with open(os.path.join(d, f"page-{i}.json"), "w") as f:
                json.dump(p, f, indent=2)
    return d


def _expected():
    return sorted((r["id"], r["full_name"], None if r["managers"] is None
                   else tuple(m["account_id"] for m in r["managers"]))
                  for p in PAGES for r in p.get("employees") or [])


def _got(df):
    return sorted((r["id"], r["full_name"], None if r["managers"] is None
                   else tuple(m["account_id"] for m in r["managers"])) for r in df.collect())


@pytest.mark.parametrize("lines", [False, True])
def test_json_records_with_schema(spark, lines):
    df = read_json_records(spark, _write_pages(PAGES, lines), "employees", RECORD,
                           multi_line=not lines)
    assert df.columns == ["id", "full_name", "managers"]
    assert _got(df) == _expected()


def test_json_records_inferred(spark):
    df = read_json_records(spark, _write_pages(PAGES), "employees")
    assert set(df.columns) == {"id", "full_name", "managers"}
    assert _got(df) == _expected()


def test_json_records_missing_key(spark):
    with pytest.raises(ValueError):
        read_json_records(spark, _write_pages([{"cost_centers": [{"id": 9}]}]), "employees")


# Made-up broken answers: cut off, without the list, with a NULL list, and with a
# text for a number.
@pytest.mark.parametrize("bad", ['{"employees": [{"id": 1}', '{"staff": []}', '{"employees": null}', '{"employees": [{"id": "x"}]}'])
def test_one_broken_document_stops_the_read(spark, tmp_path, bad):
    (tmp_path / "good.json").write_text('{"employees": [{"id": 1}]}')
    (tmp_path / "bad.json").write_text(bad)
    with pytest.raises(Exception, match="bad.json"):
        read_json_records(spark, str(tmp_path), "employees", RECORD).collect()


def test_exact_values_in_json_documents(spark, tmp_path):
    """Large ids, microseconds, control characters, and NULL, empty and absent
    apart; identifiers that must not be stored are not read."""
    record = {"full_name": "A\x00\t\"é\n ", "id": 2**63 - 1, "managers": [], "social_security": "made up"}
    (tmp_path / "a.json").write_text(json.dumps({"employees": [record, {"id": -(2**63)}, {"full_name": ""}], "at": "2024-01-02 03:04:05.123456"}, indent=1))
    schema = StructType([*RECORD.fields, StructField("social_security", StringType())])
    df = read_json_records(spark, str(tmp_path), "employees", schema, envelope=StructType([StructField("at", TimestampNTZType())]))
    assert df.columns == ["at", "id", "full_name", "managers"]
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert [tuple(r) for r in df.collect()] == [(at, 2**63 - 1, record["full_name"], []), (at, -(2**63), None, None), (at, None, "", None)]


# ---------------------------------------------------------------- report pages

SPECS = [
    # spec_name, table_name, tenant_id, from_offset, to_offset, allow_division
    ("calls_recent", "calls", None, -3, 1, True),
    ("calls_year", "calls", "77", -365, 0, True),
    ("calls_whole", "calls", "77", -200, 0, False),
    ("no_window", "calls", None, None, None, True),
]
SPEC_SCHEMA = ("spec_name string, table_name string, tenant_id string, from_offset int, "
               "to_offset int, allow_date_range_division boolean")
ANCHOR = "2024-03-14"


def test_report_requests_chunks(spark):
    specs = spark.createDataFrame(SPECS, SPEC_SCHEMA)
    got = sorted(tuple(r) for r in report_requests(specs, ANCHOR, ["5", "77"]).collect())
    a = dt.date(2024, 3, 14)
    want = [("calls_recent", t, "calls", 0, a - dt.timedelta(3), a + dt.timedelta(1))
            for t in ("5", "77")]
    want.append(("calls_whole", "77", "calls", 0, a - dt.timedelta(200), a))
    # 366 days in ten chunks of 37 days, the last clamped.
    s = a - dt.timedelta(365)
    for i in range(10):
        lo = s + dt.timedelta(37 * i)
        want.append(("calls_year", "77", "calls", i, lo, min(lo + dt.timedelta(36), a)))
    assert got == sorted(want)


def _land(root, tenant, report, lo, hi, pages):
    d = os.path.join(root, tenant, report, f"{lo}_{hi}")
    os.makedirs(d, exist_ok=True)
    for n, p in enumerate(pages, start=1):
        with open(os.path.join(d, f"page-{n}.json"), "w") as f:
            json.dump(p, f)


FIELDS = [{"label": "Call ID"}, {"label": "Call Date"}, {"label": "Booked?"}]


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "spec_name string, tenant_id string, report_name string, chunk_no int, "
              "chunk_from date, chunk_to date")


def test_fetch_pages_in_order_per_request(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 9)
    # Request 1: two pages; cells of JSON types, a short row, a NULL cell,
    # a control character.  Request 2: one empty page.
    _land(root, "5", "calls", d1, d2, [
        {"fields": FIELDS, "data": [[1, "2024-01-02T10:00:00", True], [2, None]], "hasMore": True},
        {"fields": FIELDS, "data": [["3", "2024-01-03", "false\r\n"]], "hasMore": False},
    ])
    _land(root, "5", "calls", d2, d3, [{"fields": FIELDS, "data": [], "hasMore": False}])
    reqs = _requests(spark, [("s", "5", "calls", 0, d1, d2), ("s", "5", "calls", 1, d2, d3)])
    pages = fetch_report_pages(spark, reqs, root=root, backoff_seconds=0)
    assert pages.rdd.getNumPartitions() == 2
    got = sorted(pages.select("chunk_no", "page_no", F.size("data").alias("n")).collect())
    assert [tuple(r) for r in got] == [(0, 1, 2), (0, 2, 1), (1, 1, 0)]
    cells = payload_cells(pages.withColumn("page_id", F.col("chunk_no") * 100 + F.col("page_no")))
    vals = sorted((r["page_id"], r["row_no"], r["column_name"], r["value"]) for r in cells.collect())
    assert vals == sorted([
        (1, 1, "call_id", "1"), (1, 1, "call_date", "2024-01-02T10:00:00"), (1, 1, "booked?", "true"),
        (1, 2, "call_id", "2"), (1, 2, "call_date", None), (1, 2, "booked?", None),
        (2, 1, "call_id", "3"), (2, 1, "call_date", "2024-01-03"), (2, 1, "booked?", "false"),
    ])


class Flaky:
    """Fails the first attempt of every page, then serves a one-row page."""

    def __init__(self, options):
        self.seen = set()
        self.pages = int(options.get("pages", 2))

    def fetch(self, tenant_id, report_name, date_from, date_to, page_no, page_size):
        from ingestry.sources.report_api import TransientError

        if page_no not in self.seen:
            self.seen.add(page_no)
            raise TransientError("throttled")
        return {"fields": FIELDS, "data": [[str(page_no), date_from, "true"]],
                "hasMore": page_no < self.pages}


def test_transient_failures_are_retried(spark):
    spark.sparkContext.addPyFile(os.path.abspath(__file__))
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 5)
    reqs = _requests(spark, [("s", "5", "calls", 0, d1, d2)])
    pages = fetch_report_pages(spark, reqs, transport="test_sources:Flaky", pages=3,
                               backoff_seconds=0)
    assert sorted(r["page_no"] for r in pages.collect()) == [1, 2, 3]
    with pytest.raises(Exception, match="throttled"):
        fetch_report_pages(spark, reqs, transport="test_sources:Flaky", attempts=1,
                           backoff_seconds=0).collect()


def test_missing_landed_page_fails(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 5)
    _land(root, "5", "calls", d1, d2, [{"fields": FIELDS, "data": [["1", None, None]],
                                        "hasMore": True}])
    reqs = _requests(spark, [("s", "5", "calls", 0, d1, d2)])
    with pytest.raises(Exception):
        fetch_report_pages(spark, reqs, root=root, backoff_seconds=0).collect()


def test_pages_match_stored_shape(spark):
    pages = fetch_report_pages(spark, _requests(spark, []), root="/nonexistent")
    assert pages.count() == 0
    assert [f.name for f in pages.schema.fields][-2:] == ["fields", "data"]
