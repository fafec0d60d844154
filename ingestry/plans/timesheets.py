"""Time tracking: nested weekly time entry sets and CSV time summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.functions import dates as D
from ingestry.functions import text as T
from ingestry.operators import replay as R
from ingestry.operators import merge as M
from ingestry.operators.nested import explode_with_parent
from ingestry.plans.common import store
from ingestry.session import work_dir
from ingestry.sinks.versioned import VersionedTable
from ingestry.sources.csv_lines import header_names, parse_report_lines, typed
from ingestry.sources.tables import read_table

PERIOD_ANCHOR = "2024-12-15"


def entry_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "time_entry_sets")


def entries(sets: DataFrame) -> DataFrame:
    """One row per time entry carrying its set's dates and employee."""
    return explode_with_parent(sets, "time_entries", {
        "start_date": F.col("start_date"), "end_date": F.col("end_date"),
        "employee_account_id": F.col("employee.account_id")})


def time_entries_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Nested weekly sets to one row per time entry, upserted by id into
    the time entry table."""
    e = entries(entry_sets(spark, folder)).select(
        "id", "date", "start_time", "end_time", "hours", "cost_center_id", "pay_type",
        "start_date", "end_date", "employee_account_id")
    table = VersionedTable(spark, work_dir(spark, "time_entries"))
    if not table.bootstrap_or_reset(e):
        table.publish(M.upsert_by_key(table.read(), e, "id"))
    return table.read()


TIME_ENTRIES_EXPLODE_SQL = """
SELECT e.id, e.date, e.start_time, e.end_time, e.hours, e.cost_center_id, e.pay_type,
  start_date, end_date, employee.account_id employee_account_id
FROM (SELECT start_date, end_date, employee, unnest(time_entries) e FROM time_entry_sets)
"""


def _entry_day(c):
    return F.when(F.regexp_like(c, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")),
                  F.try_make_timestamp_ntz(F.substring(c, 1, 4).cast("int"),
                                           F.substring(c, 6, 2).cast("int"),
                                           F.substring(c, 9, 2).cast("int"),
                                           F.lit(0), F.lit(0), F.lit(0))).cast("date")


def hours_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and hours per cost centre (NULL as a group), region and
    month.  Aggregated first; only the small result meets the cost centre
    table."""
    e = entries(entry_sets(spark, folder)).withColumn("__day", _entry_day(F.col("date")))
    agg = (e.where(F.col("__day").isNotNull())
           .groupBy("cost_center_id", F.trunc("__day", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours")))
    cc = read_table(spark, folder, "cost_centers").select(
        F.col("id").alias("__cc"), F.col("parent_id").alias("region_id"))
    j = agg.join(cc, agg["cost_center_id"] == cc["__cc"], "left")
    return j.select("cost_center_id", "month", "region_id", "entries", "hours")


HOURS_BY_COST_CENTER_SQL = """
WITH e AS (SELECT unnest(time_entries) e FROM time_entry_sets),
d AS (SELECT e.cost_center_id cc, e.hours h,
        CASE WHEN regexp_matches(e.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) END dday FROM e),
a AS (SELECT cc cost_center_id, CAST(date_trunc('month', dday) AS DATE) AS "month",
        count(*) AS entries, sum(h) AS "hours" FROM d WHERE dday IS NOT NULL GROUP BY ALL)
SELECT a.cost_center_id, a."month", c.parent_id AS region_id, a.entries, a."hours"
FROM a LEFT JOIN cost_centers c ON c.id = a.cost_center_id
"""


def periods_of(day, anchor: str):
    """The named periods (name, start, end) containing ``day``: a filter of
    a nine-element literal array, so no join is needed."""
    ps = D.named_periods(F.lit(anchor).cast("date"))
    return F.filter(ps, lambda p: (day >= p["start"]) & (day <= p["end"]))


def timesheet_hours_by_period(spark: SparkSession, folder: str,
                              anchor: str = PERIOD_ANCHOR) -> DataFrame:
    """Each employee's entries, hours and overtime hours per named period."""
    e = entries(entry_sets(spark, folder)).where(F.col("employee_account_id").isNotNull())
    e = e.withColumn("__day", _entry_day(F.col("date")))
    e = e.select("employee_account_id", "hours", "pay_type",
                 F.explode(periods_of(F.col("__day"), anchor)).alias("__p"))
    ot = F.when(F.upper(F.col("pay_type")) == "OT", F.col("hours"))
    return (e.groupBy(F.col("employee_account_id").alias("employee_id"),
                      F.col("__p.name").alias("data_timeframe"),
                      F.col("__p.start").alias("data_start_date"),
                      F.col("__p.end").alias("data_end_date"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours"),
                 F.coalesce(F.sum(ot), F.lit(0.0)).alias("overtime_hours")))


PERIODS_2024_12_15_SQL = """
(VALUES ('TDY', DATE '2024-12-16', DATE '2024-12-16'), ('YST', DATE '2024-12-15', DATE '2024-12-15'),
 ('WTD', DATE '2024-12-09', DATE '2024-12-15'), ('LWK', DATE '2024-12-02', DATE '2024-12-08'),
 ('MTD', DATE '2024-12-01', DATE '2024-12-15'), ('MTH', DATE '2024-11-01', DATE '2024-11-30'),
 ('YTD', DATE '2024-01-01', DATE '2024-12-15'), ('L30', DATE '2024-11-15', DATE '2024-12-15'),
 ('L90', DATE '2024-09-16', DATE '2024-12-15')) p(name, s, e)
"""

TIMESHEET_HOURS_BY_PERIOD_SQL = f"""
WITH e AS (SELECT employee.account_id emp, unnest(time_entries) e FROM time_entry_sets
           WHERE employee.account_id IS NOT NULL),
d AS (SELECT emp, e.hours h, e.pay_type pt,
        CASE WHEN regexp_matches(e.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
             THEN CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) END dday FROM e)
SELECT emp employee_id, p.name data_timeframe, p.s data_start_date, p.e data_end_date,
  count(*) AS entries, sum(h) AS "hours", coalesce(sum(h) FILTER (WHERE upper(pt) = 'OT'), 0) AS overtime_hours
FROM d JOIN {PERIODS_2024_12_15_SQL} ON d.dday BETWEEN p.s AND p.e
GROUP BY ALL
"""


def technician_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Each technician's completed jobs and sales against the regular and
    overtime hours they worked, per month.  Both sides are totalled before they
    meet, so neither multiplies the other."""
    done = (store(spark, folder).where((F.col("job_status") == "Completed") & F.col("technician_id").isNotNull()
                                       & F.col("completion_date").isNotNull()).distinct()
            .groupBy(F.col("technician_id").alias("employee_id"),
                     F.trunc("completion_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("completed_jobs"), F.sum("jobs_total").alias("sales")))
    worked = (entries(entry_sets(spark, folder))
              .where(F.col("employee_account_id").isNotNull() & F.upper("pay_type").isin("REG", "OT"))
              .withColumn("__day", _entry_day(F.col("date"))).where(F.col("__day").isNotNull())
              .groupBy(F.col("employee_account_id").alias("employee_id"), F.trunc("__day", "month").alias("month"))
              .agg(F.sum("hours").alias("hours")))
    return done.join(worked, ["employee_id", "month"], "full").select(
        "employee_id", "month", F.coalesce("completed_jobs", F.lit(0)).cast("bigint").alias("completed_jobs"),
        "sales", "hours", F.try_divide("sales", "hours").alias("sales_per_hour"))


TECHNICIAN_PRODUCTIVITY_SQL = """
WITH j AS (SELECT technician_id employee_id, CAST(date_trunc('month', completion_date) AS DATE) "month",
    count(*) completed_jobs, sum(jobs_total) sales
  FROM (SELECT DISTINCT * FROM job_store WHERE job_status = 'Completed') WHERE technician_id IS NOT NULL
    AND completion_date IS NOT NULL GROUP BY ALL),
e AS (SELECT employee.account_id emp, unnest(time_entries) e FROM time_entry_sets WHERE employee.account_id IS NOT NULL),
d AS (SELECT emp, e.hours h, CASE WHEN regexp_matches(e.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    THEN CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) END d FROM e WHERE upper(e.pay_type) IN ('REG', 'OT')),
h AS (SELECT emp employee_id, CAST(date_trunc('month', d) AS DATE) "month", sum(h) "hours"
  FROM d WHERE d IS NOT NULL GROUP BY ALL)
SELECT employee_id, "month", coalesce(completed_jobs, 0) completed_jobs, sales, "hours",
  CASE WHEN "hours" <> 0 THEN sales / "hours" END sales_per_hour
FROM j FULL JOIN h USING (employee_id, "month")
"""

# ------------------------------------------------------------ CSV exports


def summary_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "time_summary_lines")


def column_name_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of each export in four cleaning styles."""
    h = header_names(summary_lines(spark, folder))
    raw = F.col("raw_name")
    return h.select("report_id", "position", "raw_name",
                    T.trim_col(raw).alias("trimmed"), F.lower(raw).alias("lowered"),
                    T.dotted_col(raw).alias("dotted"), T.snake_col(raw).alias("snake"))


# Columns of a time summary export and their types.
SUMMARY_COLUMNS = {
    "employee_id": "bigint", "first_name": "string", "last_name": "string", "date": "date",
    "hours_total": "double", "regular_hours": "double", "overtime_hours": "double",
    "entry_count": "bigint", "cost_center_1": "bigint", "cost_center_2": "bigint",
    "time_off_hours": "double", "pay_period": "string", "notes": "string",
}


def parse_summaries(lines: DataFrame) -> DataFrame:
    return parse_report_lines(lines, SUMMARY_COLUMNS)


def csv_report_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Time summary exports parsed into typed rows."""
    return parse_summaries(summary_lines(spark, folder))


def time_summary_load(spark: SparkSession, folder: str) -> DataFrame:
    """Exports applied in report_id order to an empty time summary table,
    each replacing the date range it covers; published whole.

    All exports are applied in one set-based replay: a row lives until the
    first later export whose date range covers its date."""
    parsed = parse_summaries(summary_lines(spark, folder))
    cols = list(SUMMARY_COLUMNS)
    seq = R.seq_struct(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                       F.col("report_id"), F.lit(0))
    rows = parsed.select(*cols, seq.alias(R.SEQ))
    merges = (parsed.select("report_id").distinct()
              .select(R.seq_struct(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                   F.col("report_id"), F.lit(0)).alias(R.SEQ),
                      F.lit(None).cast("string").alias("__tenant"),
                      F.lit(False).alias("__by_keys"), F.lit("date").alias("__date_col")))
    empty = parsed.select(*cols).limit(0)
    replayed = R.replay(empty, rows, merges, [], tenant_col=None, date_cols=["date"])
    table = VersionedTable(spark, work_dir(spark, "time_summary"))
    table.publish(R.survivors(replayed, cols))
    return table.read()


def payroll_hours_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in employees' time entries beside those of the time summary exports,
    per employee and exported day, to be settled before payroll relies on them."""
    return compare_hours(entry_sets(spark, folder), time_summary_load(spark, folder))


def compare_hours(sets: DataFrame, summaries: DataFrame) -> DataFrame:
    """One row per employee and day that either side has, for days on which
    ``summaries`` has anyone's hours.  Regular and overtime entries count, by the
    entry's own date; repeated summary rows count once."""
    day = F.when(F.regexp_like("date", F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")), typed(F.col("date"), "date"))
    keys = ["employee_id", "work_date"]
    entered = (entries(sets).where(F.upper("pay_type").isin("REG", "OT"))
               .select(F.col("employee_account_id").alias("employee_id"), day.alias("work_date"), "hours").dropna()
               .groupBy(*keys).agg(F.sum("hours").alias("entry_hours")))
    exported = (summaries.distinct().select("employee_id", F.col("date").alias("work_date"), "hours_total").dropna()
                .groupBy(*keys).agg(F.sum("hours_total").alias("summary_hours")))
    outcome = (F.when(F.col("summary_hours").isNull(), "entries_only").when(F.col("entry_hours").isNull(), "summary_only")
               .when(F.abs(F.col("entry_hours") - F.col("summary_hours")) < 0.005, "equal").otherwise("different"))
    entered = entered.join(exported.select("work_date").distinct(), "work_date", "left_semi")
    return entered.join(exported, keys, "full").select(*keys, "entry_hours", "summary_hours", outcome.alias("outcome"))


# Over time_entry_sets and the loaded table time_summary.
PAYROLL_HOURS_CHECK_SQL = """
WITH s AS (SELECT employee_id, date work_date, sum(hours_total) summary_hours FROM (SELECT DISTINCT * FROM time_summary)
  WHERE employee_id IS NOT NULL AND date IS NOT NULL AND hours_total IS NOT NULL GROUP BY ALL),
u AS (SELECT employee.account_id employee_id, unnest(time_entries) t FROM time_entry_sets),
e AS (SELECT employee_id, try_cast(t.date AS DATE) work_date, sum(t.hours) entry_hours FROM u
  WHERE upper(t.pay_type) IN ('REG', 'OT') AND employee_id IS NOT NULL AND t.hours IS NOT NULL
    AND try_cast(t.date AS DATE) IN (SELECT work_date FROM s) GROUP BY ALL)
SELECT employee_id, work_date, entry_hours, summary_hours, CASE WHEN summary_hours IS NULL THEN 'entries_only'
  WHEN entry_hours IS NULL THEN 'summary_only' WHEN abs(entry_hours - summary_hours) < 0.005 THEN 'equal' ELSE 'different' END outcome
FROM e FULL JOIN s USING (employee_id, work_date)
"""
