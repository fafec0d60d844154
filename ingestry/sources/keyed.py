"""Records fetched from a service by key.

Some services answer only for one id at a time.  The ids are dealt out to the
executors, which ask for each and put the answers beside it.  A request that
fails gives NULL: no id is lost, and one bad record doesn't stop a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ingestry.sources.report_api import ATTEMPTS, TransientError, retried


class NoRecord(Exception):
    """The service has no answer for this key; asking again is no use."""


class RecordService(Protocol):
    def fetch(self, request: str, key: object) -> dict:
        """The record that ``request`` gives for ``key``."""


def fetch_by_key(keys: DataFrame, key_col: str, requests: Mapping[str, StructType], connect: Callable[[], RecordService],
                 attempts: int = ATTEMPTS, backoff_seconds: float = 1.0) -> DataFrame:
    """One row for each distinct non-NULL key, with a struct column for every
    request, named like it and typed as given.

    ``connect`` is called once in each task.  Transient failures are tried again;
    a request that still fails, or that has no record, gives NULL.  Any other
    error stops the run.  Fields not named in a request's type are dropped as the
    answer arrives, so what must not be stored never is.
    """
    ids = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    out = StructType([ids.schema[key_col], *[StructField(name, kind) for name, kind in requests.items()]])
    fields = {name: kind.fieldNames() for name, kind in requests.items()}
    arrow = to_arrow_schema(out)

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        service = connect()

        def answer(name: str, key: object) -> dict | None:
            try:
                found = retried(lambda: service.fetch(name, key), attempts, backoff_seconds)
            except (TransientError, NoRecord):
                return None
            return {field: found.get(field) for field in fields[name]}

        for batch in batches:
            rows = [{key_col: key, **{name: answer(name, key) for name in fields}} for key in batch[0].to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return ids.mapInArrow(fetched, out)
