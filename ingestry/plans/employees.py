"""HR queries: employee records flattened, cleaned of personal numbers,
enriched and spread into one wide row per employee."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ingestry.functions.columns import drop_sensitive_columns as drop_sensitive
from ingestry.operators import merge as M
from ingestry.operators import nested as N
from ingestry.session import work_dir
from ingestry.sinks.versioned import VersionedTable
from ingestry.sources.keyed import RecordService, fetch_by_key
from ingestry.sources.tables import read_table

# Public address of a published staff photo: prefix, employee id, '.jpg'.
PHOTO_URL_PREFIX = "https://cdn.example.invalid/staff/avatars/"
SKILL_FIELD = "Skill Level"


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hr_employees")


def photo_url(id_col: Column, href: Column, prefix: str = PHOTO_URL_PREFIX) -> Column:
    """Public photo URL built from the employee id, when a photo exists."""
    return F.when(href.isNotNull(), F.concat(F.lit(prefix), id_col.cast("string"), F.lit(".jpg")))


def current_employees(df: DataFrame) -> DataFrame:
    """Each id's current record: latest pulled_at; ties by status, then
    full_name, sorting first."""
    return N.current_records(df, "id", [(F.col("pulled_at"), False), (F.col("status"), True),
                                        (F.col("full_name"), True)])


CURRENT_SQL = """
cur AS (SELECT * FROM hr_employees
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC, status, full_name) = 1)
"""


def drop_sensitive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Employee records without national identifiers."""
    return drop_sensitive(employees(spark, folder))


DROP_SENSITIVE_COLUMNS_SQL = """
SELECT id, pulled_at, full_name, status, photo_href, cost_centers_info, managers,
  custom_fields, pay_info FROM hr_employees
"""


def employee_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Nested employee records as underscore-joined columns; arrays whole."""
    return N.flatten_structs(employees(spark, folder))


_FLAT_SQL = ("id, pulled_at, full_name, status, photo_href, {extra}"
             "cost_centers_info.defaults AS cost_centers_info_defaults, managers, custom_fields, "
             "pay_info.default_job.id AS pay_info_default_job_id")
EMPLOYEE_FLATTEN_SQL = ("SELECT " + _FLAT_SQL.format(extra="social_security, national_id_numbers, ")
                        + " FROM hr_employees")


def managers_widen(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's manager list in exactly two manager id columns, by
    array position."""
    e = employees(spark, folder)
    return e.select("id", "pulled_at",
                    *N.widen_array(F.col("managers"), 2, ["empl_ref", "account_id"], "manager_{i}_id"))


MANAGERS_WIDEN_SQL = """
SELECT id, pulled_at, managers[1].empl_ref.account_id manager_1_id,
  managers[2].empl_ref.account_id manager_2_id FROM hr_employees
"""


def skill_level_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The 'Skill Level' custom field of each record, exact name match."""
    e = employees(spark, folder)
    return e.select("id", "pulled_at", N.lookup_by_name(F.col("custom_fields"), SKILL_FIELD).alias("skill_level"))


SKILL_LEVEL_LOOKUP_SQL = """
SELECT id, pulled_at, (list_filter(custom_fields, lambda x: x.name = 'Skill Level'))[1].value skill_level
FROM hr_employees
"""


def photo_url_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's photo link rewritten to the public URL."""
    e = employees(spark, folder)
    return e.select("id", "pulled_at", photo_url(F.col("id"), F.col("photo_href")).alias("photo_url"))


PHOTO_URL_REWRITE_SQL = f"""
SELECT id, pulled_at, CASE WHEN photo_href IS NOT NULL
  THEN '{PHOTO_URL_PREFIX}' || id || '.jpg' END photo_url FROM hr_employees
"""


def employee_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee id with its current record and default job; a failed
    pay lookup gives NULL, never a dropped id."""
    cur = current_employees(employees(spark, folder))
    return cur.select("id", "full_name", "status",
                      F.col("pay_info.default_job.id").alias("default_job_id"))


EMPLOYEE_ENRICH_SQL = f"""
WITH {CURRENT_SQL}
SELECT id, full_name, status, pay_info.default_job.id default_job_id FROM cur
"""


def master_core_rows(cur: DataFrame) -> DataFrame:
    return cur.select(
        "id", "full_name", "status",
        photo_url(F.col("id"), F.col("photo_href")).alias("photo_url"),
        F.col("pay_info.default_job.id").alias("default_job_id"),
        *N.widen_array(F.col("managers"), 2, ["empl_ref", "account_id"], "manager_{i}_id"),
        N.lookup_by_name(F.col("custom_fields"), SKILL_FIELD).alias("skill_level"))


def upsert_master(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Upsert rows into the employee master table at ``root`` by id and
    return the published table."""
    table = VersionedTable(spark, root)
    if not table.bootstrap_or_reset(rows):
        table.publish(M.upsert_by_key(table.read(), rows, "id"))
    return table.read()


def employee_master_core(spark: SparkSession, folder: str) -> DataFrame:
    """One row per employee from the current record: photo URL, default
    job, first two managers and skill level; national identifiers are
    dropped before anything is stored, and the master table is upserted."""
    cur = current_employees(drop_sensitive(employees(spark, folder)))
    return upsert_master(spark, master_core_rows(cur), work_dir(spark, "employee_master_core"))


EMPLOYEE_MASTER_CORE_SQL = f"""
WITH {CURRENT_SQL}
SELECT id, full_name, status,
  CASE WHEN photo_href IS NOT NULL THEN '{PHOTO_URL_PREFIX}' || id || '.jpg' END photo_url,
  pay_info.default_job.id default_job_id,
  managers[1].empl_ref.account_id manager_1_id, managers[2].empl_ref.account_id manager_2_id,
  (list_filter(custom_fields, lambda x: x.name = 'Skill Level'))[1].value skill_level
FROM cur
"""


def employee_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's default cost centres in array order, named from the
    cost centre table."""
    cur = current_employees(employees(spark, folder))
    cc = read_table(spark, folder, "cost_centers").select(
        F.col("id").alias("cost_center_id"), "name", "code", F.col("parent_id").alias("region_id"))
    e = cur.select("id", F.posexplode("cost_centers_info.defaults").alias("__pos", "__cc"))
    e = e.select("id", (F.col("__pos") + 1).cast("int").alias("position"),
                 F.col("__cc.value.id").alias("cost_center_id"))
    return e.join(cc, "cost_center_id", "left").select(
        "id", "position", "cost_center_id", "name", "code", "region_id")


EMPLOYEE_COST_CENTERS_SQL = f"""
WITH {CURRENT_SQL},
e AS (SELECT id, cost_centers_info.defaults d,
        unnest(generate_series(1, len(cost_centers_info.defaults))) pos
      FROM cur WHERE len(cost_centers_info.defaults) > 0)
SELECT e.id, CAST(pos AS INTEGER) position, d[pos].value.id cost_center_id, c.name, c.code,
  c.parent_id region_id
FROM e LEFT JOIN cost_centers c ON c.id = d[pos].value.id
"""


def cost_center_columns(cur: DataFrame, width: int | None = None) -> list[Column]:
    arr = F.col("cost_centers_info.defaults")
    n = N.max_array_size(cur, arr) if width is None else width
    return N.widen_array(arr, n, ["value", "id"], "cost_center_{i}")


def cost_centers_widen(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's default cost centre ids spread into cost_center_1
    to cost_center_N by array position, N being the longest list."""
    cur = current_employees(employees(spark, folder))
    return cur.select("id", *cost_center_columns(cur))


def employee_master(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per employee: the current record flattened, without
    national identifiers, with default job, photo URL, two managers, skill
    level and cost centres in numbered columns; upserted by id."""
    cur = current_employees(drop_sensitive(employees(spark, folder)))
    flat = N.flatten_structs(cur.drop("managers", "custom_fields", "cost_centers_info"))
    wide = cur.select(
        "id",
        photo_url(F.col("id"), F.col("photo_href")).alias("photo_url"),
        *N.widen_array(F.col("managers"), 2, ["empl_ref", "account_id"], "manager_{i}_id"),
        N.lookup_by_name(F.col("custom_fields"), SKILL_FIELD).alias("skill_level"),
        *cost_center_columns(cur))
    rows = flat.join(wide, "id")
    return upsert_master(spark, rows, work_dir(spark, "employee_master"))


def employee_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of an employee's status between consecutive pulls."""
    e = employees(spark, folder)
    per_pull = e.groupBy("id", "pulled_at").agg(F.min("status").alias("status"))
    w = Window.partitionBy("id").orderBy("pulled_at")
    lagged = per_pull.withColumn("old_status", F.lag("status").over(w))
    return (lagged.where(F.col("old_status").isNotNull() & (F.col("old_status") != F.col("status")))
            .select("id", F.col("pulled_at").alias("changed_at"), "old_status",
                    F.col("status").alias("new_status")))


EMPLOYEE_STATUS_CHANGES_SQL = """
WITH s AS (SELECT id, pulled_at, min(status) status FROM hr_employees GROUP BY ALL),
l AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY pulled_at) prev FROM s)
SELECT id, pulled_at changed_at, prev old_status, status new_status FROM l
WHERE prev IS NOT NULL AND prev <> status
"""


def latest_pull_rows(df: DataFrame, key: str, pull_col: str) -> DataFrame:
    """Rows that survive upserting every pull (rows sharing ``pull_col``)
    in order: a row stays exactly when no later pull carries its key, so
    these are the rows of each key's latest pull -- repeats included."""
    latest = df.groupBy(key).agg(F.max(pull_col).alias("__latest"))
    return (df.join(latest, key)
            .where(F.col(pull_col) == F.col("__latest")).drop("__latest"))


def hr_employees_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Pulled employee records upserted by id, pull after pull, into the
    employees table: flattened and without personal identifiers."""
    e = drop_sensitive(employees(spark, folder))
    rows = N.flatten_structs(latest_pull_rows(e, "id", "pulled_at"))
    table = VersionedTable(spark, work_dir(spark, "employees"))
    table.publish(rows)
    return table.read()


HR_EMPLOYEES_UPSERT_SQL = ("WITH m AS (SELECT *, max(pulled_at) OVER (PARTITION BY id) mp "
                           "FROM hr_employees) SELECT " + _FLAT_SQL.format(extra="")
                           + " FROM m WHERE pulled_at = mp")


def working_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of everyone who worked a job or recorded time."""
    jobs = read_table(spark, folder, "job_store").select(F.col("technician_id").alias("id"))
    times = read_table(spark, folder, "time_entry_sets").select(F.col("employee.account_id").alias("id"))
    return jobs.union(times).where("id IS NOT NULL").distinct()


def staff_records(ids: DataFrame, connect: Callable[[], RecordService], **how) -> DataFrame:
    """Name, status and default job of each id, from its detail and its pay
    record; what the service doesn't answer is NULL."""
    text, number = StringType(), LongType()
    requests = {"detail": StructType([StructField("full_name", text), StructField("status", text)]),
                "pay": StructType([StructField("default_job", StructType([StructField("id", number)]))])}
    found = fetch_by_key(ids, "id", requests, connect, **how)
    return found.select("id", F.col("detail").isNotNull().alias("detail_found"), "detail.full_name", "detail.status",
                        F.col("pay.default_job.id").alias("default_job_id"))
