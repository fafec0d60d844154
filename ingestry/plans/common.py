"""Shared building blocks of the job plans: table names, the stored jobs
columns, and batches cut from the pulled job rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.functions.columns import AUDIT_COLUMN, conform_to_schema, q
from ingestry.sources.tables import read_table

# Columns of the stored jobs table, in stored order.
STORE_COLUMNS = (
    "job_id", "tenant_id", "scheduled_date", "completion_date", "created_date",
    "job_status", "business_unit", "job_type", "technician_id", "customer_name",
    "jobs_subtotal", "jobs_total", "jobs_payments", "jobs_po_by_bill_costs",
    "jobs_estimate_sales_subtotal", "jobs_estimate_sales_installed",
    "jobs_total_costs", "jobs_total_revenue", "jobs_gross_margin",
    "jobs_gross_margin_pct", "days_out", "equipment", AUDIT_COLUMN,
)

# Columns that describe a pull rather than a job.
PULL_COLUMNS = ("pull_id", "spec_name", "pulled_at", "window_from",
                "window_to", "chunk_no")

STORE_COLS_SQL = ", ".join(STORE_COLUMNS)
# The pulled rows of a pull as stored rows: the load time is the pull time.
PULL_AS_STORE_SQL = ", ".join(
    "pulled_at AS _etl_update_datetime_utc" if c == AUDIT_COLUMN else c
    for c in STORE_COLUMNS)


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_store")


def pulls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_pulls")


def specs(spark: SparkSession, folder: str) -> DataFrame:
    """The load specs.  Spark broadcasts them by itself while they are small."""
    return read_table(spark, folder, "load_specs")


def first_pull(pulls_df: DataFrame, spec_name: str | None = None):
    """(pull_id, tenant_id) of the earliest pull by (pulled_at, pull_id),
    optionally of one spec; None when there is none.  A top-1 over pull
    headers, so only one small row reaches the driver."""
    df = pulls_df
    if spec_name is not None:
        df = df.where(F.col("spec_name") == F.lit(spec_name))
    row = (df.select("pull_id", "tenant_id", "pulled_at")
           .orderBy(F.col("pulled_at").asc(), F.col("pull_id").asc()).first())
    return None if row is None else (row["pull_id"], row["tenant_id"])


def pull_rows_as_store(pulls_df: DataFrame, target_schema) -> DataFrame:
    """Pulled rows conformed to the stored table by name, stamped with the
    pull time as load time; pull columns dropped, repeats kept."""
    stamped = pulls_df.withColumn(AUDIT_COLUMN, F.col("pulled_at"))
    return conform_to_schema(stamped, target_schema, mode="shared")


def pull_batch(spark: SparkSession, folder: str, spec_name: str | None = None):
    """(target, batch, tenant) for a merge of the first pull (of a spec)
    into the stored jobs table."""
    target = store(spark, folder)
    p = pulls(spark, folder)
    head = first_pull(p, spec_name)
    if head is None:
        return target, target.limit(0), None
    pull_id, tenant = head
    batch = pull_rows_as_store(p.where(F.col("pull_id") == F.lit(pull_id)), target.schema)
    return target, batch, tenant


def first_pull_sql(spec_name: str | None = None) -> str:
    """DuckDB text of the first-pull batch, for oracle queries."""
    where = f"WHERE spec_name = '{spec_name}'" if spec_name else ""
    return (
        f"fp AS (SELECT pull_id, tenant_id FROM job_pulls {where} "
        f"ORDER BY pulled_at, pull_id LIMIT 1), "
        f"batch AS (SELECT {PULL_AS_STORE_SQL} FROM job_pulls "
        f"WHERE pull_id = (SELECT pull_id FROM fp))")


def cols(df: DataFrame, names) -> DataFrame:
    return df.select(*[q(c) for c in names])
