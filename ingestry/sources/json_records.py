"""Record arrays inside JSON envelopes.

HR endpoints answer with one JSON document per page whose records sit under
one key (``{"employees": [...]}``, ``{"cost_centers": [...]}``,
``{"items": [...]}``).  Landed pages are read with Spark's JSON source and
the array is turned into rows with ``inline`` -- no Python touches the
records.  Each multi-line document is read whole by one task (JSON documents
cannot be split), which is fine for API pages of bounded size; many pages
spread over many tasks.

A page that cannot be read in full stops the read: its records would be missing
from the table without a sign.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from ingestry.functions.columns import SENSITIVE_COLUMNS, q

_BROKEN = "__broken"


def _as_read(field: StructField) -> StructField:
    # Times are read as text and cast, which keeps all six digits of a second.
    return StructField(field.name, StringType()) if isinstance(field.dataType, TimestampNTZType) else field


def read_json_records(spark: SparkSession, path: str, key: str,
                      record_schema: StructType | None = None,
                      multi_line: bool = True, envelope: StructType | None = None,
                      drop: Iterable[str] = SENSITIVE_COLUMNS) -> DataFrame:
    """One row per record under ``key`` in every page at ``path``, after the
    page's own fields named in ``envelope``.

    A page that isn't valid JSON, that has a value of another type than the
    schema's, or that lacks the list, fails the read with the page's path; an empty
    list gives no rows.  Fields that a record leaves out are NULL.  With
    ``record_schema`` only that key is parsed and no inference pass runs; without
    it the schema is inferred from all pages.  Fields named in ``drop`` are never
    parsed.  ``multi_line=False`` reads JSON Lines, one envelope per line.
    """
    reader = spark.read.option("multiLine", "true" if multi_line else "false").option("columnNameOfCorruptRecord", _BROKEN)
    if record_schema is None:
        found = reader.json(path).schema
        if key not in found.names:
            raise ValueError(f"no page at {path} has the key {key!r}")
        record_schema = found[key].dataType.elementType
    drop, own = set(drop), list(envelope or [])
    record_schema = StructType([f for f in record_schema if f.name not in drop])
    pages = reader.schema(StructType([*map(_as_read, own), StructField(key, ArrayType(record_schema)), StructField(_BROKEN, StringType())])).json(path)
    # The message names the page, not its content: records are personal data.
    fail = F.raise_error(F.concat(F.lit(f"a page is broken or lacks the list {key}: "), F.input_file_name()))
    whole = F.when(F.col(_BROKEN).isNull() & q(key).isNotNull(), q(key)).otherwise(fail.cast(pages.schema[key].dataType))
    return pages.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in own], F.inline(whole))
