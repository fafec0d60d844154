"""Publishing tables whole.

Parquet tables cannot be updated in place, and overwriting a path that the
plan is still reading destroys it.  A :class:`VersionedTable` therefore
writes every new state to a fresh folder under its root.  A small file
``v-NNNNNNNN.json`` then names that folder and holds the version's metadata;
it appears by one rename, so rows and metadata become visible together.
A writer that stops before it leaves the previous version as it was and an
unnamed folder that nobody reads.  One writer per table is assumed.

File system calls go through Hadoop's ``FileSystem`` so the same code works
on local disks and on cluster stores.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: A version's file; the first version after a reset is marked.
_VERSION = re.compile(r"v-(\d{8})(-reset)?\.json")


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self.root.getFileSystem(conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def children(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root)]

    def commit_text(self, text: str, name: str) -> None:
        """Write a file that appears whole or not at all."""
        draft = self.path(f"draft-{uuid.uuid4().hex}")
        out = self.fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(draft, self.path(name)):
            raise OSError(f"{name} could not be committed under {self.root}")

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        reader = self._jvm.java.io.BufferedReader(
            self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()


class VersionedTable:
    """A table published whole, one folder per version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def _files(self) -> dict[int, str]:
        """File name of each readable version: those from the last reset on."""
        found = {int(m[1]): m for name in self._fs.children() if (m := _VERSION.fullmatch(name))}
        first = max((v for v, m in found.items() if m[2]), default=0)
        return {v: m[0] for v, m in sorted(found.items()) if v >= first}

    def _record(self, version: int | None) -> dict | None:
        files = self._files()
        if version is None:
            version = max(files, default=None)
        return json.loads(self._fs.read_text(files[version])) if version in files else None

    def versions(self) -> list[int]:
        return list(self._files())

    def latest(self) -> int | None:
        return max(self._files(), default=None)

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        record = self._record(version)
        if record is None:
            raise FileNotFoundError(f"no such published version under {self.root}")
        # A version without rows may have no file to take the schema from.
        schema = StructType.fromJson(record["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{record['folder']}")

    def meta(self, version: int | None = None) -> dict:
        return (self._record(version) or {}).get("meta") or {}

    def publish(self, df: DataFrame, meta: dict | None = None,
                partition_by=None, reset: bool = False) -> int:
        """Write ``df`` as the next version and return its number.  The
        version becomes visible, with ``meta``, only once the write has
        committed.  After a ``reset`` earlier versions cannot be read."""
        folder = f"rows-{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.root}/{folder}")
        v = (self.latest() or 0) + 1
        self._fs.commit_text(json.dumps({"folder": folder, "meta": meta, "schema": df.schema.jsonValue()}, sort_keys=True),
                             f"v-{v:08d}{'-reset' if reset else ''}.json")
        return v

    def bootstrap_or_reset(self, batch: DataFrame, reset: bool = False) -> bool:
        """Create the table from ``batch`` when it does not exist, or
        discard it and start over from ``batch`` when ``reset`` is asked.
        The new table is exactly the batch (NULL-key rows are not doubled).
        Returns True when a version was written."""
        if reset or not self.exists():
            self.publish(batch, reset=reset)
            return True
        return False


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition
    overwrite); other partitions of the table are left as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))
