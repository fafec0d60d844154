"""Paged report fetches as a Spark data source.

A parameterised report is requested for a tenant and a date window and
answered in pages: ``{"fields": [{"label": ...}], "data": [[cell, ...]],
"hasMore": bool}``.  The source ``report_pages_api`` plans one input
partition per (spec, tenant, chunk) request, so the requests of a backfill
are fetched in parallel by the executors; inside a partition pages are
fetched in order until ``hasMore`` is false, each with a bounded number of
retries for transient failures.  Its rows have the shape of stored payload
pages, so :mod:`ingestry.sources.payload` decodes them unchanged.

How a page is obtained is a pluggable *transport*: a class with
``__init__(options: dict)`` and ``fetch(tenant_id, report_name, date_from,
date_to, page_no, page_size) -> dict``, named as ``module:Class`` in the
``transport`` option.  Transports raise :class:`TransientError` for failures
worth retrying (throttling, timeouts); any other error fails the task, and
Spark's own task retry applies on top.  :class:`LandedPages` serves responses
already landed in storage, laid out as
``<root>/<tenant_id>/<report_name>/<date_from>_<date_to>/page-<n>.json``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "report_pages_api"
PAGE_SCHEMA = ("spec_name string, tenant_id string, report_name string, chunk_no int, chunk_from date, "
               "chunk_to date, page_no int, fields array<struct<label: string>>, "
               "data array<array<string>>")
REQUEST_COLUMNS = ("spec_name", "tenant_id", "report_name", "chunk_no", "chunk_from", "chunk_to")
#: A request is made once and tried again up to three times.
ATTEMPTS = 4
DEFAULT_TRANSPORT = "ingestry.sources.report_api:LandedPages"


class TransientError(Exception):
    """A fetch failure that may succeed when tried again."""


def retried(ask: Callable[[], dict], attempts: int, backoff: float) -> dict:
    """The answer to ``ask``, which is called again after each transient
    failure, at most ``attempts`` times in all; the last failure is raised."""
    for attempt in range(1, attempts):
        try:
            return ask()
        except TransientError:
            time.sleep(backoff * 2 ** (attempt - 1))
    return ask()


class LandedPages:
    """Serves report pages from landed response files.  The root may be any
    location pyarrow's file systems open (local, HDFS, object stores)."""

    def __init__(self, options: dict):
        from pyarrow import fs

        self._fs, self._root = fs.FileSystem.from_uri(options["root"])

    def fetch(self, tenant_id, report_name, date_from, date_to, page_no, page_size):
        path = (f"{self._root.rstrip('/')}/{tenant_id}/{report_name}/"
                f"{date_from}_{date_to}/page-{page_no}.json")
        with self._fs.open_input_stream(path) as f:
            return json.loads(f.read())


def _text(v):
    """Cells arrive as JSON scalars; store them as text, NULL kept."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


class _Request(InputPartition):
    def __init__(self, spec_name, tenant_id, report_name, chunk_no, chunk_from, chunk_to):
        super().__init__((spec_name, tenant_id, chunk_no))
        self.spec_name, self.tenant_id, self.report_name = spec_name, tenant_id, report_name
        self.chunk_no, self.chunk_from, self.chunk_to = chunk_no, chunk_from, chunk_to


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)
        self.requests = json.loads(self.options["requests"])
        self.page_size = int(self.options.get("page_size", 25000))
        self.attempts = int(self.options.get("attempts", ATTEMPTS))
        self.backoff = float(self.options.get("backoff_seconds", 1.0))

    def partitions(self):
        return [_Request(r["spec_name"], r["tenant_id"], r["report_name"], int(r["chunk_no"]),
                         r["chunk_from"], r["chunk_to"]) for r in self.requests]

    def _fetch(self, transport, p: _Request, page_no: int) -> dict:
        return retried(lambda: transport.fetch(p.tenant_id, p.report_name, p.chunk_from, p.chunk_to,
                                               page_no, self.page_size), self.attempts, self.backoff)

    def read(self, partition: _Request) -> Iterator[tuple]:
        if partition is None:  # no requests: Spark still reads one empty partition
            return
        module, _, cls = self.options.get("transport", DEFAULT_TRANSPORT).partition(":")
        transport = getattr(importlib.import_module(module), cls)(self.options)
        lo = dt.date.fromisoformat(partition.chunk_from)
        hi = dt.date.fromisoformat(partition.chunk_to)
        page_no = 1
        while True:
            page = self._fetch(transport, partition, page_no)
            fields = [(f.get("label"),) for f in page.get("fields") or []]
            data = [[_text(c) for c in row] if row is not None else None
                    for row in page.get("data") or []]
            yield (partition.spec_name, partition.tenant_id, partition.report_name,
                   partition.chunk_no, lo, hi, page_no, fields, data)
            if not page.get("hasMore"):
                return
            page_no += 1


class ReportPagesSource(DataSource):
    """``spark.read.format("report_pages_api")``; options ``requests`` (JSON
    list of request objects with the keys of :data:`REQUEST_COLUMNS`, dates
    as ``yyyy-MM-dd``), ``transport``, ``page_size``, ``attempts``,
    ``backoff_seconds`` and whatever the transport reads (``root``)."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return _Reader(self.options)


def fetch_report_pages(spark: SparkSession, requests: DataFrame, **options) -> DataFrame:
    """Pages of every request in ``requests`` (columns
    :data:`REQUEST_COLUMNS`), one Spark partition per request.

    The request list is configuration -- report specs x tenants x at most
    ten chunks -- and is planned on the driver; the pages themselves are
    fetched and decoded by the executors.
    """
    spark.dataSource.register(ReportPagesSource)
    reqs = [{"spec_name": r["spec_name"], "tenant_id": r["tenant_id"],
             "report_name": r["report_name"],
             "chunk_no": int(r["chunk_no"]), "chunk_from": r["chunk_from"].isoformat(),
             "chunk_to": r["chunk_to"].isoformat()}
            for r in requests.select(*REQUEST_COLUMNS).distinct().collect()]
    reqs.sort(key=lambda r: (r["spec_name"], r["tenant_id"], r["chunk_no"]))
    reader = spark.read.format(SOURCE_NAME).option("requests", json.dumps(reqs))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
