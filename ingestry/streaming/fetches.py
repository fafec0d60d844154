"""Paged answers of a service, fetched by a stream that can be stopped.

Requests lie as rows in a folder.  The stream takes them in order of arrival,
its tasks fetch every page of a request, and the rows of the pages are appended to
a folder.
Spark's checkpoint tells which requests are done, and the folder's own log which
files count, so a stop at any point neither loses nor repeats a page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ingestry.functions.columns import q
from ingestry.sources.report_api import ATTEMPTS, retried

PAGE_SIZE = 25_000
_CELLS = ArrayType(StringType())


class PageService(Protocol):
    def fetch(self, request: dict, page_no: int, page_size: int) -> dict:
        """``fields`` (labels), ``data`` (rows of cells as text, in the order of
        the fields) and ``hasMore``; pages count from 1."""


def pages_of(requests: DataFrame, connect: Callable[[], PageService], page_size: int = PAGE_SIZE,
             attempts: int = ATTEMPTS, backoff_seconds: float = 1.0) -> DataFrame:
    """Each request's columns with ``page_no``, ``fields`` and ``data``, one row
    for every page up to its last.  A task holds one page at a time.  When the
    attempts for a page run out, the run fails: no page is skipped."""
    out = StructType([*requests.schema, StructField("page_no", IntegerType()), StructField("fields", _CELLS),
                      StructField("data", ArrayType(_CELLS))])
    arrow = to_arrow_schema(out)

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        service = connect()
        for batch in batches:
            for request in batch.to_pylist():
                page_no, more = 0, True
                while more:
                    page_no += 1
                    page = retried(lambda: service.fetch(request, page_no, page_size), attempts, backoff_seconds)
                    more = page["hasMore"]
                    yield pa.RecordBatch.from_pylist(
                        [{**request, "page_no": page_no, "fields": page["fields"], "data": page["data"]}], arrow)

    # With a number, Spark keeps the tasks apart: requests are small, their answers aren't.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(tasks, *[q(c) for c in requests.columns]).mapInArrow(fetched, out)


def fetch_all(spark: SparkSession, requests: str, schema: StructType, root: str, connect: Callable[[], PageService],
              files_per_batch: int = 100, **how) -> DataFrame:
    """The pages of all requests in the Parquet folder ``requests``, kept under
    ``root``: each row of a page as ``cells``, beside the request's columns,
    ``page_no`` and ``fields``.  A page without rows has one row, with NULL
    ``cells``.  A call with the same ``root`` goes on where the last one stopped,
    and fetches only requests that came since."""
    asked = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(requests)
    pages = pages_of(asked, connect, **how)
    # Parquet is read thousands of rows at a time, which must not be whole pages.
    rows = pages.select(*[q(c) for c in pages.columns if c != "data"], F.explode_outer("data").alias("cells"))
    (rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).start(f"{root}/pages").awaitTermination())
    return spark.read.parquet(f"{root}/pages")


def page_rows(pages: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row for each data row of ``pages`` from :func:`fetch_all`, after
    its columns ``keep``.
    Cells are found by their label; a label that a page lacks gives NULL."""
    rows = pages.where("cells IS NOT NULL")
    cell = {f.name: F.get("cells", F.nullif(F.array_position("fields", f.name), F.lit(0)).cast("int") - 1) for f in schema}
    return rows.select(*[q(c) for c in keep], *[cell[f.name].cast(f.dataType).alias(f.name) for f in schema])
