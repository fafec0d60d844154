"""Fetching from services that fail at times; services and records are made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from ingestry.sources.keyed import NoRecord, fetch_by_key
from ingestry.sources.report_api import TransientError
from ingestry.streaming.fetches import fetch_all, page_rows


def test_every_key_has_a_row(spark):
    class Service:
        def __init__(self):
            self.failed = Counter()

        def fetch(self, request, key):
            self.failed[request, key] += 1
            if key == 4 or self.failed[request, key] <= key:  # key 3 succeeds with the third retry
                raise TransientError("busy")
            if request == "pay" and key == 2:
                raise NoRecord("none")
            return {"name": f"n{key}", "secret": "made up"} if request == "detail" else {"rate": {"amount": key}}

    keys = spark.createDataFrame([(k,) for k in (1, 2, 2, 3, 4, None)], "id long")
    requests = {"detail": StructType.fromDDL("name string"), "pay": StructType.fromDDL("rate struct<amount: long>")}
    found = fetch_by_key(keys, "id", requests, Service, backoff_seconds=0)
    assert "secret" not in found.schema.simpleString()
    assert sorted((r.id, r.detail and r.detail.name, r.pay and r.pay.rate.amount) for r in found.collect()) == [
        (1, "n1", 1), (2, "n2", None), (3, "n3", 3), (4, None, None)]
    assert fetch_by_key(keys.limit(0), "id", requests, Service).count() == 0


@pytest.mark.parametrize("page_size", [1, 3, 7, 100])
def test_pages_are_fetched_once_across_a_stop(spark, tmp_path, page_size):
    repaired = str(tmp_path / "repaired")

    class Service:
        """Request n has n rows; request 5 has no answer until it's repaired."""

        def __init__(self):
            self.seen = set()

        def fetch(self, request, page_no, page_size):
            if (request["n"], page_no) not in self.seen:
                self.seen.add((request["n"], page_no))
                raise TransientError("busy")
            if request["n"] == 5 and page_no * page_size >= 5 and not os.path.exists(repaired):
                raise TransientError("down")
            rows = [["\t", str(i), None, ""] for i in range(request["n"])]
            first = (page_no - 1) * page_size
            return {"fields": ["text", "i", "none", "empty"], "data": rows[first:first + page_size], "hasMore": len(rows) > first + page_size}

    asked, root = str(tmp_path / "asked"), str(tmp_path / "root")
    for n in range(1, 8):
        spark.createDataFrame([(n,)], "n int").coalesce(1).write.mode("append").parquet(asked)
    schema = StructType.fromDDL("n int")
    how = {"files_per_batch": 2, "page_size": page_size, "backoff_seconds": 0}
    with pytest.raises(Exception, match="down"):
        fetch_all(spark, asked, schema, root, Service, **how)
    open(repaired, "w").close()
    for _ in range(2):  # nothing is left to fetch the second time
        pages = fetch_all(spark, asked, schema, root, Service, **how)
        rows = page_rows(pages, StructType.fromDDL("i int, text string, none string, empty string, absent long"), ["n"])
        assert sorted(map(tuple, rows.collect())) == [(n, i, "\t", None, "", None) for n in range(1, 8) for i in range(n)]


def test_pages_are_stored_row_by_row(spark, tmp_path):
    """A reader takes thousands of stored rows at once, so none may be a page."""
    class Service:
        def fetch(self, request, page_no, page_size):
            return {"fields": ["i"], "data": [[str(i)] for i in range(request["n"])], "hasMore": False}

    spark.createDataFrame([(0,), (50,)], "n int").write.parquet(f"{tmp_path}/asked")
    pages = fetch_all(spark, f"{tmp_path}/asked", StructType.fromDDL("n int"), f"{tmp_path}/root", Service)
    assert Counter(r.n for r in pages.collect()) == {0: 1, 50: 50}
    assert sorted(r.i for r in page_rows(pages, StructType.fromDDL("i int")).collect()) == list(range(50))
