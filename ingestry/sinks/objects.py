"""Publishing binary objects under names of our choosing.

Spark's file sinks name their own files, so each object is written by the
task that holds it, through ``pyarrow.fs`` (local disks, HDFS, object
stores).  Writes overwrite the same name, so a retried task or a rerun
job publishes the same objects again without duplicates.  The tasks return
a manifest row per object.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "employee_id long, url string, bytes long, sha256 string"


def _writer(prefix: str, url_prefix: str):
    def write(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(prefix)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            out = []
            for emp, content in zip(pdf["employee_id"], pdf["content"]):
                data = bytes(content)
                name = f"{int(emp)}.jpg"
                with filesystem.open_output_stream(f"{base}/{name}") as f:
                    f.write(data)
                out.append((int(emp), f"{url_prefix}{name}", len(data),
                            hashlib.sha256(data).hexdigest()))
            yield pd.DataFrame(out, columns=["employee_id", "url", "bytes", "sha256"])
    return write


def publish_objects(objects: DataFrame, prefix: str, url_prefix: str) -> DataFrame:
    """Write each row's ``content`` to ``<prefix>/<employee_id>.jpg``;
    return the manifest (employee_id, url, bytes, sha256).  ``prefix`` is a
    URI or an absolute path."""
    if prefix.startswith("file:") and "://" not in prefix:
        prefix = "file://" + "/" + prefix[len("file:"):].lstrip("/")
    if "://" not in prefix and not prefix.startswith("/"):
        raise ValueError("prefix must be a URI or an absolute path")
    uri = prefix if "://" in prefix else f"file://{prefix}"
    rows = objects.select(F.col("employee_id").cast("long"), "content")
    return rows.mapInPandas(_writer(uri, url_prefix), MANIFEST_SCHEMA)
