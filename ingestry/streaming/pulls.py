"""Merging pulls as they arrive, under Structured Streaming.

A file stream reads the landed pulls.  Those of a micro-batch are applied one after
another, each with the merge that its load spec names, and published as one version
of a :class:`~ingestry.streaming.ledger.PullLedger`.  Spark's checkpoint and the ledger's metadata together make
it exactly once: after a stop the stream goes on with the next micro-batch.  A pull that
arrives after a later one takes its own place.

A table's own path can be the source, be it one file or a folder of part files.
Part files do not hold whole pulls, so a micro-batch then takes all that has
landed; with `max_files_per_trigger` each file must hold whole pulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingestry.plans.common import pulls, store
from ingestry.plans.estimates import MergeRules, estimate_batches, require_known_specs
from ingestry.plans.loads import JOBS_TABLE, batch_rows, spec_table
from ingestry.session import work_dir
from ingestry.sources.tables import read_table, table_path
from ingestry.streaming.ledger import PullLedger, apply_pulls


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """New Parquet files at `source`, a file or a folder."""
    stream = spark.readStream.schema(schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder; a pattern may also name one file.
    source = source.rstrip("/")
    return stream.parquet(f"{source[:-1]}[{source[-1]}]")


def start(stream: DataFrame, run, checkpoint: str, available_now: bool):
    """Starts or resumes a stream into `run`.  With `available_now` it processes
    what has landed and stops; otherwise it keeps polling."""
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def job_ledger(spark: SparkSession, target: DataFrame, spec_df: DataFrame, root: str) -> PullLedger:
    """The ledger of the stored jobs table, which starts from `target`."""
    rules = MergeRules.of(spec_df.where(F.col("table_name") == JOBS_TABLE), target.columns)
    ledger = PullLedger(spark, root, rules, target.columns)
    ledger.start_from(target)
    return ledger


def run_pull_stream(spark: SparkSession, source: str, schema: StructType, target: DataFrame,
                    spec_df: DataFrame, table_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) merging the job report pulls that land at `source` into
    the stored jobs table.  Returns the streaming query."""
    ledger = job_ledger(spark, target, spec_df, table_root)

    def rows_of(p: DataFrame) -> DataFrame:
        require_known_specs(p, ledger.rules.specs)
        return batch_rows(p, spec_df, target.schema, keep=["spec_name"])

    return start(file_stream(spark, source, schema, max_files_per_trigger),
                 apply_pulls(ledger, ["pulled_at"], rows_of), checkpoint, available_now)


def jobs_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored jobs table after the stream has delivered every landed job
    report pull; equals the batch report load."""
    root, specs, target = work_dir(spark, "jobs_stream"), spec_table(spark, folder), store(spark, folder)
    run_pull_stream(spark, table_path(folder, "job_pulls"), pulls(spark, folder).schema, target, specs,
                    f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return job_ledger(spark, target, specs, f"{root}/table").current()


def run_estimate_stream(spark: SparkSession, source: str, schema: StructType, rows: DataFrame, specs: DataFrame,
                        table_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start (or resume) merging the pulls of the estimates report, whose headers
    land at `source` in order of arrival, into the estimates table.  `rows` are the
    rows delivered with them.  Returns the streaming query and the ledger."""
    empty = estimate_batches(spark.createDataFrame([], schema), rows.limit(0))
    columns = [c for c in empty.columns if c not in ("spec_name", "__seq")]
    ledger = PullLedger(spark, table_root, MergeRules.of(specs, columns), columns)
    ledger.start_from(empty)

    def rows_of(p: DataFrame) -> DataFrame:
        require_known_specs(p, specs)
        return estimate_batches(p, rows)

    return start(file_stream(spark, source, schema, max_files_per_trigger),
                 apply_pulls(ledger, ["arrived_at"], rows_of), checkpoint, available_now), ledger


def stream_out_of_order_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """The estimates table after every pull has arrived, many of them after later
    ones; equals the load of all pulls in order."""
    root = work_dir(spark, "estimates_stream")
    query, ledger = run_estimate_stream(
        spark, table_path(folder, "estimate_pulls"), read_table(spark, folder, "estimate_pulls").schema,
        read_table(spark, folder, "estimate_rows"), read_table(spark, folder, "estimate_specs"), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return ledger.current()
