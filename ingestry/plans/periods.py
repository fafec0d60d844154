"""Technician performance per named reporting period: rolled up from the
stored jobs and merged into the stored period table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.functions import dates as D
from ingestry.functions.columns import AUDIT_COLUMN
from ingestry.operators import merge as M
from ingestry.plans.common import store
from ingestry.session import work_dir
from ingestry.sinks.versioned import VersionedTable
from ingestry.sources.tables import read_table

ANCHOR = "2024-12-15"
LOAD_TIME = "2024-12-16 06:00:00"
PERIOD_COLUMNS = ("data_timeframe", "data_start_date", "data_end_date")
TECH_COLUMNS = ("technician_id", "tenant_id", "data_timeframe", "data_start_date",
                "data_end_date", "completed_jobs", "total_sales", "hours_worked", AUDIT_COLUMN)


def tech_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tech_periods")


def period_rollup(jobs: DataFrame, anchor: str = ANCHOR, names=D.PERIOD_NAMES) -> DataFrame:
    """Completed jobs and sales per tenant, technician and named period.

    Each job is matched to the periods containing its completion day by
    filtering a literal nine-element array (no join), and the aggregate is
    partial per task, so a technician holding a large share of the jobs is
    reduced before the shuffle."""
    done = jobs.where((F.col("job_status") == "Completed") & F.col("tenant_id").isNotNull()
                      & F.col("technician_id").isNotNull() & F.col("completion_date").isNotNull())
    day = F.to_date("completion_date")
    ps = F.filter(D.named_periods(F.lit(anchor).cast("date")),
                  lambda p: p["name"].isin(list(names)) & (day >= p["start"]) & (day <= p["end"]))
    e = done.select("tenant_id", "technician_id", "jobs_total", F.explode(ps).alias("__p"))
    return (e.groupBy("tenant_id", "technician_id", F.col("__p.name").alias("data_timeframe"),
                      F.date_format("__p.start", "yyyy-MM-dd").alias("data_start_date"),
                      F.date_format("__p.end", "yyyy-MM-dd").alias("data_end_date"))
            .agg(F.count(F.lit(1)).alias("completed_jobs"), F.sum("jobs_total").alias("total_sales")))


def technician_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Completed jobs and sales per tenant, technician and named period."""
    return period_rollup(store(spark, folder))


PERIODS_SQL = """
(VALUES ('TDY', DATE '2024-12-16', DATE '2024-12-16'), ('YST', DATE '2024-12-15', DATE '2024-12-15'),
 ('WTD', DATE '2024-12-09', DATE '2024-12-15'), ('LWK', DATE '2024-12-02', DATE '2024-12-08'),
 ('MTD', DATE '2024-12-01', DATE '2024-12-15'), ('MTH', DATE '2024-11-01', DATE '2024-11-30'),
 ('YTD', DATE '2024-01-01', DATE '2024-12-15'), ('L30', DATE '2024-11-15', DATE '2024-12-15'),
 ('L90', DATE '2024-09-16', DATE '2024-12-15')) p(name, s, e)
"""

TECHNICIAN_PERIOD_ROLLUP_SQL = f"""
SELECT tenant_id, technician_id, p.name data_timeframe, strftime(p.s, '%Y-%m-%d') data_start_date,
  strftime(p.e, '%Y-%m-%d') data_end_date, count(*) completed_jobs, sum(jobs_total) total_sales
FROM job_store j JOIN {PERIODS_SQL} ON CAST(j.completion_date AS DATE) BETWEEN p.s AND p.e
WHERE job_status = 'Completed' AND tenant_id IS NOT NULL AND technician_id IS NOT NULL
GROUP BY ALL
"""


def as_period_rows(rollup: DataFrame, load_time: str = LOAD_TIME) -> DataFrame:
    """Rollup rows in the stored period table's shape."""
    return rollup.select(
        "technician_id", "tenant_id", *PERIOD_COLUMNS, "completed_jobs", "total_sales",
        F.lit(None).cast("double").alias("hours_worked"),
        F.lit(load_time).cast("timestamp_ntz").alias(AUDIT_COLUMN))


def replace_periods(target: DataFrame, batch: DataFrame) -> DataFrame:
    """For each tenant and period in the batch, replace the target rows of
    that period and tenant (or with a NULL tenant)."""
    keys = batch.select("tenant_id", *PERIOD_COLUMNS).distinct()
    scoped = target.where(F.col("tenant_id").isNotNull()).join(
        keys, ["tenant_id", *PERIOD_COLUMNS], "left_anti")
    unscoped = target.where(F.col("tenant_id").isNull()).join(
        keys.select(*PERIOD_COLUMNS).distinct(), list(PERIOD_COLUMNS), "left_anti")
    cols = list(TECH_COLUMNS)
    return scoped.select(*cols).unionByName(unscoped.select(*cols)).unionByName(batch.select(*cols))


def technician_period_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Roll stored jobs up per technician and period and replace those
    periods in the technician performance table; published whole."""
    batch = as_period_rows(period_rollup(store(spark, folder)))
    out = replace_periods(tech_periods(spark, folder), batch)
    table = VersionedTable(spark, work_dir(spark, "tech_periods"))
    table.publish(out)
    return table.read()


TECHNICIAN_PERIOD_REFRESH_SQL = f"""
WITH b AS (SELECT technician_id, tenant_id, p.name data_timeframe,
    strftime(p.s, '%Y-%m-%d') data_start_date, strftime(p.e, '%Y-%m-%d') data_end_date,
    count(*) completed_jobs, sum(jobs_total) total_sales, NULL::DOUBLE hours_worked,
    TIMESTAMP '2024-12-16 06:00:00' _etl_update_datetime_utc
  FROM job_store j JOIN {PERIODS_SQL} ON CAST(j.completion_date AS DATE) BETWEEN p.s AND p.e
  WHERE job_status = 'Completed' AND tenant_id IS NOT NULL AND technician_id IS NOT NULL
  GROUP BY technician_id, tenant_id, p.name, p.s, p.e)
SELECT * FROM tech_periods t WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE (b.tenant_id = t.tenant_id OR t.tenant_id IS NULL)
    AND b.data_timeframe = t.data_timeframe AND b.data_start_date = t.data_start_date
    AND b.data_end_date = t.data_end_date)
UNION ALL SELECT * FROM b
"""


def replace_by_value_sets(spark: SparkSession, folder: str) -> DataFrame:
    """MTD and WTD rows rolled up from stored jobs replace every stored
    period row whose three period columns each hold a value seen in the
    batch (a cross product of the value sets, tenants ignored)."""
    batch = as_period_rows(period_rollup(store(spark, folder), names=("MTD", "WTD")))
    return M.replace_by_value_sets(tech_periods(spark, folder), batch, list(PERIOD_COLUMNS))


REPLACE_BY_VALUE_SETS_SQL = f"""
WITH b AS (SELECT technician_id, tenant_id, p.name data_timeframe,
    strftime(p.s, '%Y-%m-%d') data_start_date, strftime(p.e, '%Y-%m-%d') data_end_date,
    count(*) completed_jobs, sum(jobs_total) total_sales, NULL::DOUBLE hours_worked,
    TIMESTAMP '2024-12-16 06:00:00' _etl_update_datetime_utc
  FROM job_store j JOIN {PERIODS_SQL} ON CAST(j.completion_date AS DATE) BETWEEN p.s AND p.e
  WHERE job_status = 'Completed' AND tenant_id IS NOT NULL AND technician_id IS NOT NULL
    AND p.name IN ('MTD', 'WTD')
  GROUP BY technician_id, tenant_id, p.name, p.s, p.e)
SELECT * FROM tech_periods t WHERE NOT coalesce(
  t.data_timeframe IN (SELECT data_timeframe FROM b) AND t.data_start_date IN (SELECT data_start_date FROM b)
  AND t.data_end_date IN (SELECT data_end_date FROM b), false)
UNION ALL SELECT * FROM b
"""
