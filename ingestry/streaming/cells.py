"""Decoding report payload pages as they arrive, under Structured Streaming.

Decoding is stateless (two generators and positional lookups), so the
stream is the batch transformation applied to a file stream, written with
the parquet file sink.  The sink's metadata log and the query checkpoint
make the output exactly once: a restarted query resumes after the last
committed micro-batch, and readers of the output folder see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ingestry.session import work_dir
from ingestry.sources.payload import payload_cells
from ingestry.sources.tables import read_table, table_path
from ingestry.streaming.pulls import file_stream


def run_cells_stream(spark: SparkSession, source: str, schema: StructType, out: str,
                     checkpoint: str, max_files_per_trigger: int = 1,
                     available_now: bool = True):
    """Start (or resume) decoding the pages that land at ``source``, a file or
    a folder, into cells appended at ``out``.  Returns the streaming query."""
    cells = payload_cells(file_stream(spark, source, schema, max_files_per_trigger)).drop("label")
    writer = (cells.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(out)


def report_cells_stream(spark: SparkSession, folder: str):
    """Cells of every landed report page, decoded by the stream; equals the
    batch decode."""
    root = work_dir(spark, "report_cells")
    q = run_cells_stream(spark, table_path(folder, "report_pages"), read_table(spark, folder, "report_pages").schema,
                         f"{root}/cells", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/cells")
