"""Reading file bytes: Spark lists the store, tasks read the chosen files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from ingestry.session import work_dir

#: Bytes that one task reads, about.
TASK_BYTES = 128 << 20


def read_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path, name, length, modificationTime, content) of every file under
    ``root``; ``name`` is the last path element, so objects stored under
    their id join on it.  Content is only read if the column is used."""
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    df = r.load(root)
    return df.withColumn("name", F.element_at(F.split("path", "/"), -1))


def _reader(root: str, schema: StructType):
    """Replaces the column ``path`` of each row by the file's bytes, one file at a time."""
    if "://" not in root:
        root = "file://" + root.removeprefix("file:")
    inside = urlsplit(root).path.rstrip("/") + "/"
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(quote(root, safe=":/@?=&%"))
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                with store.open_input_stream(f"{base.rstrip('/')}/{path.partition(inside)[2]}") as file:
                    content = pa.array([file.read()], pa.binary())
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*[row[n] for n in arrow.names[:-1]], content], schema=arrow)

    return read


def wanted_objects(spark: SparkSession, root: str, wanted: DataFrame, id_col: str) -> DataFrame:
    """``wanted`` with ``length`` and ``content`` of the object whose name equals
    ``wanted[id_col]``.  The store is listed without content, and only the
    chosen objects are opened, in tasks of about TASK_BYTES.  A wanted id
    without an object is an error; so is an empty object, which Spark doesn't
    list.  ``wanted`` has no column ``path``."""
    listed = read_objects(spark, root).select("name", "path", "length")
    missing = F.raise_error(F.concat(F.lit("no object is named "), F.coalesce(wanted[id_col].cast("string"), F.lit("NULL"))))
    found = wanted.join(listed, wanted[id_col] == listed["name"], "left").drop("name")
    chosen = f"{work_dir(spark, 'wanted-objects')}/data"
    found.withColumn("path", F.coalesce("path", missing.cast("string"))).write.parquet(chosen)
    found = spark.read.parquet(chosen)
    count, size = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(1, min(count, max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))))
    schema = StructType([*[f for f in found.schema if f.name != "path"], StructField("content", BinaryType())])
    return found.repartition(tasks, "path").mapInArrow(_reader(root, schema), schema)
