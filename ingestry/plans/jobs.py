"""Queries over the stored jobs table and single pulled batches.

Each query is a function of ``(spark, folder)`` that reads the named tables
in ``folder`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in DuckDB SQL over views named like the tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.functions import columns as C
from ingestry.functions import dates as D
from ingestry.functions.text import strip_control_chars_df
from ingestry.operators import merge as M
from ingestry.plans.common import (STORE_COLS_SQL, STORE_COLUMNS, first_pull_sql,
                                   pull_batch, pulls, store)
from ingestry.sinks.versioned import VersionedTable
from ingestry.session import work_dir

# ---------------------------------------------------------------- merges


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored jobs whose id arrives in the first pull, add the pull."""
    target, batch, _ = pull_batch(spark, folder)
    return M.upsert_by_key(target, batch, "job_id")


UPSERT_BY_KEY_SQL = f"""
WITH {first_pull_sql()}
SELECT * FROM job_store t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.job_id = t.job_id)
UNION ALL SELECT * FROM batch
"""


def upsert_by_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored jobs whose (job_id, tenant_id) pair arrives."""
    target, batch, _ = pull_batch(spark, folder)
    return M.upsert_by_composite_key(target, batch, ["job_id", "tenant_id"])


UPSERT_BY_COMPOSITE_KEY_SQL = f"""
WITH {first_pull_sql()}
SELECT * FROM job_store t
WHERE NOT EXISTS (SELECT 1 FROM batch b
                  WHERE b.job_id = t.job_id AND b.tenant_id = t.tenant_id)
UNION ALL SELECT * FROM batch
"""


def replace_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored jobs completed inside the first completion pull's
    own range, whatever their id or tenant."""
    target, batch, _ = pull_batch(spark, folder, "jobs_completed")
    return M.replace_date_range(target, batch, "completion_date")


REPLACE_DATE_RANGE_SQL = f"""
WITH {first_pull_sql('jobs_completed')},
b AS (SELECT min(completion_date) lo, max(completion_date) hi FROM batch)
SELECT t.* FROM job_store t, b
WHERE NOT coalesce(t.completion_date BETWEEN b.lo AND b.hi, false)
UNION ALL SELECT * FROM batch
"""


def tenant_scoped_range_replace(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`replace_date_range`, for the loading tenant (and NULL
    tenants) only."""
    target, batch, tenant = pull_batch(spark, folder, "jobs_completed")
    return M.replace_date_range(target, batch, "completion_date", tenant=tenant)


TENANT_SCOPED_RANGE_REPLACE_SQL = f"""
WITH {first_pull_sql('jobs_completed')},
b AS (SELECT min(completion_date) lo, max(completion_date) hi FROM batch)
SELECT t.* FROM job_store t, b
WHERE NOT coalesce((t.tenant_id = (SELECT tenant_id FROM fp) OR t.tenant_id IS NULL)
                   AND t.completion_date BETWEEN b.lo AND b.hi, false)
UNION ALL SELECT * FROM batch
"""


def replace_range_and_keys(spark: SparkSession, folder: str) -> DataFrame:
    """For the loading tenant, replace stored jobs in the batch's scheduled
    range or with a batch id."""
    target, batch, tenant = pull_batch(spark, folder, "jobs_scheduled")
    return M.replace_range_and_keys(target, batch, "job_id", "scheduled_date",
                                    tenant=tenant)


REPLACE_RANGE_AND_KEYS_SQL = f"""
WITH {first_pull_sql('jobs_scheduled')},
b AS (SELECT min(scheduled_date) lo, max(scheduled_date) hi FROM batch)
SELECT t.* FROM job_store t, b
WHERE NOT coalesce((t.tenant_id = (SELECT tenant_id FROM fp) OR t.tenant_id IS NULL)
                   AND (t.scheduled_date BETWEEN b.lo AND b.hi
                        OR t.job_id IN (SELECT job_id FROM batch WHERE job_id IS NOT NULL)),
                   false)
UNION ALL SELECT * FROM batch
"""


def bootstrap_or_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Start the jobs table over from the first pull: the stored table is
    published, then a load with ``reset`` discards it and the result is
    exactly the batch."""
    target, batch, _ = pull_batch(spark, folder)
    table = VersionedTable(spark, work_dir(spark, "jobs_bootstrap"))
    table.publish(target)
    table.bootstrap_or_reset(batch, reset=True)
    return table.read()


BOOTSTRAP_OR_RESET_SQL = f"""
WITH {first_pull_sql()} SELECT * FROM batch
"""

# ------------------------------------------------------------ batch shape


def conform_pulls_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every pulled row with exactly the stored table's columns and types,
    by name; the load time, absent from pulls, is NULL (shared mode)."""
    target = store(spark, folder)
    return C.conform_to_schema(pulls(spark, folder), target.schema, mode="shared")


CONFORM_PULLS_TO_STORE_SQL = "SELECT " + ", ".join(
    "CAST(NULL AS TIMESTAMP) AS _etl_update_datetime_utc"
    if c == C.AUDIT_COLUMN else c for c in STORE_COLUMNS) + " FROM job_pulls"


def batch_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp each pulled row with its spec's constants, its tenant and the
    load time (the pull time), added last."""
    from ingestry.plans.loads import spec_table, stamp_with_specs
    p = pulls(spark, folder)
    return stamp_with_specs(p, spec_table(spark, folder)).withColumn(
        C.AUDIT_COLUMN, F.col("pulled_at"))


_PULL_ALL = ("pull_id", "spec_name", "pulled_at", "window_from", "window_to",
             "chunk_no") + STORE_COLUMNS[:-1]


def _stamp_expr(c: str) -> str:
    if c == "tenant_id":
        return "coalesce(s.tenant_id, p.tenant_id) AS tenant_id"
    if c in ("days_out", "equipment", "job_status", "business_unit", "job_type",
             "customer_name"):
        return (f"coalesce((SELECT a.value FROM (SELECT unnest(s.add_cols) a) "
                f"WHERE a.name = '{c}' LIMIT 1), p.{c}) AS {c}")
    return f"p.{c}"


BATCH_STAMP_SQL = ("SELECT " + ", ".join(_stamp_expr(c) for c in _PULL_ALL)
                   + ", p.pulled_at AS _etl_update_datetime_utc "
                   "FROM job_pulls p LEFT JOIN load_specs s USING (spec_name)")


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs, then pulled rows, matched by column name."""
    return M.union_by_name(store(spark, folder), pulls(spark, folder))


UNION_BY_NAME_SQL = (
    f"SELECT {STORE_COLS_SQL}, NULL::BIGINT pull_id, NULL::VARCHAR spec_name, "
    "NULL::TIMESTAMP pulled_at, NULL::DATE window_from, NULL::DATE window_to, "
    "NULL::INTEGER chunk_no FROM job_store UNION ALL "
    "SELECT " + ", ".join("NULL::TIMESTAMP" if c == C.AUDIT_COLUMN else c
                          for c in STORE_COLUMNS)
    + ", pull_id, spec_name, pulled_at, window_from, window_to, chunk_no FROM job_pulls")

# ------------------------------------------------------------ table rules


def fill_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Missing job and technician ids become 0."""
    return C.fill_null_ids(store(spark, folder), ["job_id", "technician_id"])


FILL_NULL_IDS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 0) AS {c}" if c in ("job_id", "technician_id") else c
    for c in STORE_COLUMNS) + " FROM job_store"


def sort_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored jobs with columns in code-point order of their names."""
    return C.sort_columns(store(spark, folder))


SORT_COLUMNS_SQL = "SELECT " + ", ".join(sorted(STORE_COLUMNS)) + " FROM job_store"

# Predicates of the completed-jobs extract of one tenant.
COMPLETED_TENANT_PREDICATES = ("job_status = 'Completed'", "tenant_id = '7741203'")


def filter_rows_by(df: DataFrame, predicates) -> DataFrame:
    """Keep rows for which every SQL predicate is true (NULL fails); an
    empty list keeps every row."""
    for p in predicates:
        df = df.where(F.coalesce(F.expr(p), F.lit(False)))
    return df


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs passing every predicate of the completed-jobs extract."""
    return filter_rows_by(store(spark, folder), COMPLETED_TENANT_PREDICATES)


FILTER_ROWS_SQL = ("SELECT * FROM job_store WHERE "
                   + " AND ".join(COMPLETED_TENANT_PREDICATES))


def table_scan_window(spark: SparkSession, folder: str) -> DataFrame:
    """One tenant's jobs scheduled in June 2024, four columns.  Both
    predicates and the projection reach the parquet scan."""
    return (store(spark, folder)
            .where((F.col("tenant_id") == "5520871")
                   & (F.col("scheduled_date") >= F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))
                   & (F.col("scheduled_date") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")))
            .select("job_id", "tenant_id", "scheduled_date", "jobs_total"))


TABLE_SCAN_WINDOW_SQL = """
SELECT job_id, tenant_id, scheduled_date, jobs_total FROM job_store
WHERE tenant_id = '5520871' AND scheduled_date >= TIMESTAMP '2024-06-01 00:00:00'
  AND scheduled_date < TIMESTAMP '2024-07-01 00:00:00'
"""


def strip_control_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Delete NUL, TAB, LF and CR from every text column."""
    return strip_control_chars_df(store(spark, folder))


_STRING_STORE_COLS = ("tenant_id", "job_status", "business_unit", "job_type",
                      "customer_name", "days_out", "equipment")
STRIP_CONTROL_CHARS_SQL = "SELECT " + ", ".join(
    f"regexp_replace({c}, '[\\x00\\t\\n\\r]', '', 'g') AS {c}" if c in _STRING_STORE_COLS
    else c for c in STORE_COLUMNS) + " FROM job_store"


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recently loaded stored rows, ranked."""
    order = [F.col(C.AUDIT_COLUMN).desc(), F.col("job_id").asc_nulls_last(),
             F.col("created_date").asc()]
    return M.latest_rows(store(spark, folder), 5, order)


LATEST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY _etl_update_datetime_utc DESC,
       job_id ASC NULLS LAST, created_date ASC) AS INTEGER) AS rank, {STORE_COLS_SQL}
FROM job_store ORDER BY rank LIMIT 5
"""

# ------------------------------------------------------------ dates


def date_shift_format(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled time as the previous US Eastern calendar day, MM/dd/yyyy."""
    s = store(spark, folder).where(F.col("scheduled_date").isNotNull())
    return s.select("job_id", "scheduled_date",
                    D.shift_and_format(F.col("scheduled_date"), -1, "MM/dd/yyyy",
                                       zone="America/New_York").alias("local_day"))


DATE_SHIFT_FORMAT_SQL = """
SELECT job_id, scheduled_date,
  strftime(CAST(timezone('America/New_York', timezone('UTC', scheduled_date)) AS DATE)
           - INTERVAL 1 DAY, '%m/%d/%Y') AS local_day
FROM job_store WHERE scheduled_date IS NOT NULL
"""


def period_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Week (Monday), month, quarter and year start and month end of each
    distinct completion day."""
    days = (store(spark, folder).where(F.col("completion_date").isNotNull())
            .select(F.to_date("completion_date").alias("day")).distinct())
    return days.select("day", *D.period_boundaries(F.col("day")))


PERIOD_STARTS_SQL = """
SELECT DISTINCT CAST(completion_date AS DATE) AS day,
  CAST(date_trunc('week', CAST(completion_date AS DATE)) AS DATE) week_start,
  CAST(date_trunc('month', CAST(completion_date AS DATE)) AS DATE) month_start,
  CAST(date_trunc('quarter', CAST(completion_date AS DATE)) AS DATE) quarter_start,
  CAST(date_trunc('year', CAST(completion_date AS DATE)) AS DATE) year_start,
  CAST(last_day(CAST(completion_date AS DATE)) AS DATE) month_end
FROM job_store WHERE completion_date IS NOT NULL
"""

# ------------------------------------------------------------ profiles


def job_store_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant (NULL as one group): rows, NULL keys and dates, duplicated
    rows and repeated job ids.

    Rows are first counted per distinct row (map-side combine, so copies
    cost nothing downstream); both profiles are derived from that.
    """
    s = store(spark, folder)
    distinct_rows = s.groupBy(*[C.q(c) for c in s.columns]).agg(F.count(F.lit(1)).alias("__n"))
    per_tenant = distinct_rows.groupBy("tenant_id").agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(F.col("job_id").isNull(), F.col("__n")).otherwise(0)).alias("null_job_ids"),
        F.sum(F.when(F.col("scheduled_date").isNull(), F.col("__n")).otherwise(0)).alias("null_scheduled"),
        (F.sum("__n") - F.count(F.lit(1))).alias("duplicate_rows"))
    per_job = (distinct_rows.where(F.col("job_id").isNotNull())
               .groupBy("tenant_id", "job_id").agg(F.sum("__n").alias("__c"))
               .groupBy("tenant_id").agg(F.count(F.when(F.col("__c") > 1, 1)).alias("repeated_job_ids")))
    j = per_tenant.join(per_job.withColumnRenamed("tenant_id", "__t"),
                        per_tenant["tenant_id"].eqNullSafe(F.col("__t")), "left")
    return j.select("tenant_id", F.col("rows").cast("bigint").alias("rows"),
                    F.col("null_job_ids").cast("bigint").alias("null_job_ids"),
                    F.col("null_scheduled").cast("bigint").alias("null_scheduled"),
                    F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
                    F.coalesce(F.col("repeated_job_ids"), F.lit(0)).cast("bigint").alias("repeated_job_ids"))


JOB_STORE_QUALITY_SQL = f"""
WITH d AS (SELECT {STORE_COLS_SQL}, count(*) n FROM job_store GROUP BY ALL),
pt AS (SELECT tenant_id, sum(n) rows, sum(CASE WHEN job_id IS NULL THEN n ELSE 0 END) null_job_ids,
       sum(CASE WHEN scheduled_date IS NULL THEN n ELSE 0 END) null_scheduled,
       sum(n) - count(*) duplicate_rows FROM d GROUP BY tenant_id),
pj AS (SELECT tenant_id, count(*) FILTER (WHERE c > 1) repeated_job_ids
       FROM (SELECT tenant_id, job_id, sum(n) c FROM d WHERE job_id IS NOT NULL GROUP BY ALL)
       GROUP BY tenant_id)
SELECT pt.tenant_id, CAST(rows AS BIGINT) rows, CAST(null_job_ids AS BIGINT) null_job_ids,
  CAST(null_scheduled AS BIGINT) null_scheduled, CAST(duplicate_rows AS BIGINT) duplicate_rows,
  CAST(coalesce(repeated_job_ids, 0) AS BIGINT) repeated_job_ids
FROM pt LEFT JOIN pj ON pt.tenant_id IS NOT DISTINCT FROM pj.tenant_id
"""

