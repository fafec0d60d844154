"""Looking at pulls before and after they are merged: rows dated outside
their window, jobs the source moved or no longer sends, repeated keys,
approximate distinct jobs, days never refreshed, chunks that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestry.functions.columns import q
from ingestry.plans.common import pulls, specs, store
from ingestry.plans.loads import merge_kind_col
from ingestry.sources.tables import read_table


def _spec_dates(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    s = specs(spark, folder).select(
        "spec_name", F.nullif(F.col("dates_between_col"), F.lit("")).alias("date_column"),
        merge_kind_col(F.col("id_col"), F.col("dates_between_col"), F.col("value_cols")).alias("merge_kind"),
        F.coalesce((F.length("id_col") > 0) & (F.length("dates_between_col") > 0),
                   F.lit(False)).alias("__ranged_keys"))
    names = sorted(r[0] for r in s.select("date_column").distinct().collect() if r[0])
    return s, names


def value_of(name_col: Column, names, available) -> Column:
    """The value of the column whose name is in ``name_col``."""
    out = F.lit(None).cast("timestamp_ntz")
    for n in names:
        if n in available:
            out = F.when(name_col == n, q(n)).otherwise(out)
    return out


def pulls_with_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Pulled rows with their spec's date column name and its value."""
    p = pulls(spark, folder)
    s, names = _spec_dates(spark, folder)
    j = p.join(s, "spec_name", "left")
    return j.withColumn("value", value_of(F.col("date_column"), names, p.columns))


def late_rows_in_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Pulled rows dated outside the window their pull asked for, with how
    many days outside."""
    j = pulls_with_dates(spark, folder).where(F.col("value").isNotNull())
    d = F.to_date("value")
    days = (F.when(d < F.col("window_from"), F.datediff(d, F.col("window_from")))
            .when(d > F.col("window_to"), F.datediff(d, F.col("window_to"))))
    return (j.withColumn("days_outside", days.cast("int")).where(F.col("days_outside").isNotNull())
            .select("pull_id", "job_id", "date_column", "value", "days_outside"))


_VALUE_SQL = """CASE l.dates_between_col WHEN 'scheduled_date' THEN p.scheduled_date
  WHEN 'completion_date' THEN p.completion_date WHEN 'created_date' THEN p.created_date END"""

LATE_ROWS_IN_PULLS_SQL = f"""
WITH v AS (SELECT p.pull_id, p.job_id, nullif(l.dates_between_col, '') date_column, {_VALUE_SQL} value,
             p.window_from, p.window_to FROM job_pulls p JOIN load_specs l USING (spec_name))
SELECT pull_id, job_id, date_column, value,
  CAST(CASE WHEN CAST(value AS DATE) < window_from THEN CAST(value AS DATE) - window_from
            ELSE CAST(value AS DATE) - window_to END AS INTEGER) days_outside
FROM v WHERE value IS NOT NULL
  AND (CAST(value AS DATE) < window_from OR CAST(value AS DATE) > window_to)
"""


def rescheduled_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Pulled jobs whose windowed date differs from the stored value.

    Both sides are reduced to distinct values before the join on
    (tenant, job), so repeated rows never multiply."""
    pv = (pulls_with_dates(spark, folder)
          .where(F.col("job_id").isNotNull() & F.col("date_column").isNotNull()
                 & F.col("value").isNotNull() & F.col("tenant_id").isNotNull())
          .select("pull_id", "tenant_id", "job_id", "date_column",
                  F.col("value").alias("pulled_value")).distinct())
    _, names = _spec_dates(spark, folder)
    s = store(spark, folder)
    date_cols = [n for n in names if n in s.columns]
    sv = (s.where(F.col("job_id").isNotNull() & F.col("tenant_id").isNotNull())
          .select("tenant_id", "job_id", *date_cols).distinct())
    j = pv.join(sv, ["tenant_id", "job_id"])
    stored = value_of(F.col("date_column"), date_cols, s.columns)
    j = j.withColumn("stored_value", stored)
    j = j.where(F.col("stored_value").isNotNull() & (F.col("stored_value") != F.col("pulled_value")))
    return (j.select("pull_id", "tenant_id", "job_id", "date_column", "stored_value", "pulled_value",
                     F.datediff(F.to_date("pulled_value"), F.to_date("stored_value")).cast("int")
                     .alias("shift_days"))
            .distinct())


RESCHEDULED_JOBS_SQL = f"""
WITH v AS (SELECT DISTINCT p.pull_id, p.tenant_id, p.job_id, l.dates_between_col date_column,
             {_VALUE_SQL} pulled_value
           FROM job_pulls p JOIN load_specs l USING (spec_name)
           WHERE p.job_id IS NOT NULL AND nullif(l.dates_between_col, '') IS NOT NULL),
s AS (SELECT DISTINCT v.pull_id, v.tenant_id, v.job_id, v.date_column,
        CASE v.date_column WHEN 'scheduled_date' THEN t.scheduled_date
          WHEN 'completion_date' THEN t.completion_date WHEN 'created_date' THEN t.created_date END
        stored_value, v.pulled_value
      FROM v JOIN job_store t ON t.tenant_id = v.tenant_id AND t.job_id = v.job_id)
SELECT pull_id, tenant_id, job_id, date_column, stored_value, pulled_value,
  CAST(CAST(pulled_value AS DATE) - CAST(stored_value AS DATE) AS INTEGER) shift_days
FROM s WHERE stored_value IS NOT NULL AND pulled_value IS NOT NULL AND stored_value <> pulled_value
"""


def removed_at_source(spark: SparkSession, folder: str) -> DataFrame:
    """Stored jobs inside a tenant's latest refreshed range (range-and-key
    specs) that the latest pull no longer sends."""
    j = pulls_with_dates(spark, folder).where(F.col("__ranged_keys"))
    latest = (j.groupBy("tenant_id")
              .agg(F.max(F.struct("pulled_at", "pull_id")).alias("__l")))
    rows = j.join(latest, (j["tenant_id"] == latest["tenant_id"])
                  & (j["pull_id"] == F.col("__l.pull_id")), "left_semi")
    bounds = rows.groupBy("pull_id").agg(
        F.first("tenant_id").alias("tenant_id"), F.first("date_column").alias("date_column"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    sent = rows.where(F.col("job_id").isNotNull()).select("pull_id", "job_id").distinct()
    _, names = _spec_dates(spark, folder)
    s = store(spark, folder).where(F.col("job_id").isNotNull())
    sj = s.join(bounds, "tenant_id")
    sj = sj.withColumn("stored_date", value_of(F.col("date_column"), names, s.columns))
    sj = sj.where(F.col("stored_date").between(F.col("lo"), F.col("hi")))
    gone = sj.join(sent, ["pull_id", "job_id"], "left_anti")
    return gone.select("pull_id", "tenant_id", "job_id", "date_column", "stored_date").distinct()


REMOVED_AT_SOURCE_SQL = f"""
WITH v AS (SELECT p.*, l.dates_between_col date_column, {_VALUE_SQL} value
           FROM job_pulls p JOIN load_specs l USING (spec_name)
           WHERE coalesce(length(l.id_col) > 0, false)
             AND coalesce(length(l.dates_between_col) > 0, false)),
lp AS (SELECT tenant_id, arg_max(pull_id, (pulled_at, pull_id)) pull_id FROM v GROUP BY tenant_id),
b AS (SELECT v.pull_id, any_value(v.tenant_id) tenant_id, any_value(date_column) date_column,
        min(value) lo, max(value) hi
      FROM v WHERE pull_id IN (SELECT pull_id FROM lp) GROUP BY v.pull_id),
s AS (SELECT DISTINCT b.pull_id, t.tenant_id, t.job_id, b.date_column,
        CASE b.date_column WHEN 'scheduled_date' THEN t.scheduled_date
          WHEN 'completion_date' THEN t.completion_date WHEN 'created_date' THEN t.created_date END
        stored_date, b.lo, b.hi
      FROM job_store t JOIN b ON t.tenant_id = b.tenant_id WHERE t.job_id IS NOT NULL)
SELECT pull_id, tenant_id, job_id, date_column, stored_date FROM s
WHERE stored_date BETWEEN lo AND hi
  AND NOT EXISTS (SELECT 1 FROM job_pulls p WHERE p.pull_id = s.pull_id AND p.job_id = s.job_id)
"""


def pull_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Job ids delivered more than once in one pull: copies and how many
    of them are distinct rows.  Rows are first counted per distinct row
    (map-side combine), then per (pull, job)."""
    p = pulls(spark, folder).where(F.col("job_id").isNotNull())
    per_row = p.groupBy(*[q(c) for c in p.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy("pull_id", "job_id")
            .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") > 1)
            .select("pull_id", "job_id", F.col("copies").cast("bigint"),
                    F.col("distinct_rows").cast("bigint")))


PULL_REPEATED_KEYS_SQL = """
WITH d AS (SELECT *, count(*) n FROM job_pulls WHERE job_id IS NOT NULL GROUP BY ALL)
SELECT pull_id, job_id, CAST(sum(n) AS BIGINT) copies, count(*) distinct_rows FROM d
GROUP BY pull_id, job_id HAVING sum(n) > 1
"""

# Relative standard deviation asked of the distinct-count sketch: estimates
# must stay within 5% of the exact count.
APPROX_RSD = 0.01


def tenant_distinct_jobs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct jobs per tenant and scheduled month over all
    pulls (HyperLogLog++ sketches merged across tasks)."""
    p = pulls(spark, folder).where(F.col("job_id").isNotNull() & F.col("scheduled_date").isNotNull())
    return (p.groupBy("tenant_id", F.trunc(F.to_date("scheduled_date"), "month").alias("month"))
            .agg(F.approx_count_distinct("job_id", APPROX_RSD).cast("double").alias("approx_jobs")))


TENANT_DISTINCT_JOBS_EXACT_SQL = """
SELECT tenant_id, CAST(date_trunc('month', scheduled_date) AS DATE) AS "month",
  CAST(count(DISTINCT job_id) AS DOUBLE) approx_jobs
FROM job_pulls WHERE job_id IS NOT NULL AND scheduled_date IS NOT NULL GROUP BY ALL
"""


def refresh_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days that no pull of a tenant ever refreshed, per date column, as runs
    of consecutive days between the tenant's first and last refreshed day.

    Windows are reduced to the furthest end for each start before they are put
    in order, so a group holds one row for each calendar day at most."""
    named = specs(spark, folder).select("spec_name", F.nullif("dates_between_col", F.lit("")).alias("date_column"))
    windows = (pulls(spark, folder).where(F.col("window_from") <= F.col("window_to"))
               .groupBy("tenant_id", "spec_name", "window_from").agg(F.max("window_to").alias("window_to"))
               .join(named.where(F.col("date_column").isNotNull()), "spec_name")
               .groupBy("tenant_id", "date_column", "window_from").agg(F.max("window_to").alias("window_to")))
    before = (Window.partitionBy("tenant_id", "date_column").orderBy("window_from")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = windows.withColumn("covered_to", F.max("window_to").over(before))
    return covered.select(
        "tenant_id", "date_column", F.date_add("covered_to", 1).alias("gap_from"),
        F.date_sub("window_from", 1).alias("gap_to"),
        (F.datediff("window_from", "covered_to") - 1).alias("days")).where(F.col("days") > 0)


REFRESH_COVERAGE_GAPS_SQL = """
WITH w AS (SELECT DISTINCT p.tenant_id, l.dates_between_col date_column, window_from f, window_to t
  FROM job_pulls p JOIN load_specs l ON l.spec_name = p.spec_name WHERE l.dates_between_col <> ''),
b AS (SELECT tenant_id, date_column, min(f) f, max(t) t FROM w GROUP BY ALL),
d AS (SELECT tenant_id, date_column,
        CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(t AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) d FROM b),
u AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY tenant_id, date_column ORDER BY d) AS INTEGER) g
  FROM d WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.tenant_id = d.tenant_id
    AND w.date_column = d.date_column AND d.d BETWEEN w.f AND w.t))
SELECT tenant_id, date_column, min(d) gap_from, max(d) gap_to, CAST(count(*) AS INTEGER) AS "days"
FROM u GROUP BY tenant_id, date_column, g
"""


def chunk_marks(rows: DataFrame, spec_df: DataFrame, key: str, report: str) -> DataFrame:
    """Report, pull, chunk and key of each row, and `at`: its value in the date
    column that its spec names, NULL where there is none."""
    dates = [f.name for f in rows.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    named = spec_df.select("spec_name", F.col("dates_between_col").alias("__date_column"))
    at = F.coalesce(*[F.when(F.col("__date_column") == n, q(n)) for n in dates])
    return rows.join(named, "spec_name", "left").select(
        F.lit(report).alias("report"), "pull_id", "chunk_no", q(key).alias("key"), at.alias("at"))


def overlapping_chunks(marks: DataFrame) -> DataFrame:
    """Pairs of chunks of one pull that cover a common time.  A pull has ten
    chunks at most, so it has 45 pairs at most.

    `repeated_keys` are in both chunks, so the later one's rows win.
    `lost_keys` are in the earlier one alone, dated in the time that the later
    one covers, which deletes them and brings nothing instead."""
    pull = ["report", "pull_id"]
    chunks = (marks.groupBy(*pull, "chunk_no").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
              .where(F.col("lo").isNotNull()))
    earlier = chunks.select(*pull, F.col("chunk_no").alias("earlier_chunk"), F.col("lo").alias("__lo"), F.col("hi").alias("__hi"))
    pairs = (earlier.join(chunks.withColumnRenamed("chunk_no", "later_chunk"), pull)
             .where((F.col("earlier_chunk") < F.col("later_chunk")) & (F.col("__lo") <= F.col("hi")) & (F.col("lo") <= F.col("__hi")))
             .select(*pull, "earlier_chunk", "later_chunk", F.greatest("__lo", "lo").alias("overlap_from"),
                     F.least("__hi", "hi").alias("overlap_to"), "lo", "hi"))
    keyed = marks.where(F.col("key").isNotNull())
    pair = [*pull, "earlier_chunk", "later_chunk", "overlap_from", "overlap_to"]
    mine = (pairs.join(keyed.withColumnRenamed("chunk_no", "earlier_chunk"), [*pull, "earlier_chunk"], "left")
            .groupBy(*pair, "key").agg(F.bool_or(F.col("at").between(F.col("lo"), F.col("hi"))).alias("inside")))
    later = keyed.select(*pull, F.col("chunk_no").alias("later_chunk"), "key").distinct().withColumn("again", F.lit(True))
    return mine.join(later, [*pull, "later_chunk", "key"], "left").groupBy(*pair).agg(
        F.count_if("again").alias("repeated_keys"),
        F.count_if(F.col("again").isNull() & F.col("key").isNotNull() & F.col("inside")).alias("lost_keys"))


def pull_chunk_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping chunks of the pulls of both reports, jobs and estimates."""
    heads = read_table(spark, folder, "estimate_pulls").select("pull_id", "spec_name")
    rows = read_table(spark, folder, "estimate_rows").join(heads, "pull_id")
    estimates = chunk_marks(rows, read_table(spark, folder, "estimate_specs"), "estimate_id", "estimates")
    jobs = chunk_marks(pulls(spark, folder), specs(spark, folder), "job_id", "jobs")
    return overlapping_chunks(jobs.unionByName(estimates))


PULL_CHUNK_OVERLAP_SQL = """
WITH r AS (SELECT 'jobs' report, p.pull_id, p.chunk_no, p.job_id k, CASE l.dates_between_col
    WHEN 'scheduled_date' THEN scheduled_date WHEN 'completion_date' THEN completion_date
    WHEN 'created_date' THEN created_date END v
  FROM job_pulls p LEFT JOIN load_specs l ON l.spec_name = p.spec_name
  UNION ALL SELECT 'estimates', e.pull_id, e.chunk_no, e.estimate_id, CASE s.dates_between_col
    WHEN 'creation_date' THEN creation_date WHEN 'sold_on' THEN sold_on END
  FROM estimate_rows e JOIN estimate_pulls p ON p.pull_id = e.pull_id
  LEFT JOIN estimate_specs s ON s.spec_name = p.spec_name),
c AS (SELECT report, pull_id, chunk_no, min(v) lo, max(v) hi FROM r GROUP BY ALL),
o AS (SELECT a.report, a.pull_id, a.chunk_no earlier_chunk, b.chunk_no later_chunk,
    greatest(a.lo, b.lo) overlap_from, least(a.hi, b.hi) overlap_to, b.lo, b.hi
  FROM c a JOIN c b ON a.report = b.report AND a.pull_id = b.pull_id AND a.chunk_no < b.chunk_no
    AND a.lo <= b.hi AND b.lo <= a.hi)
SELECT report, pull_id, earlier_chunk, later_chunk, overlap_from, overlap_to,
  len(list_intersect(mine, theirs)) repeated_keys,
  len(list_filter(hit, lambda k: NOT list_contains(theirs, k))) lost_keys
FROM (SELECT o.*,
    coalesce((SELECT list(DISTINCT k) FROM r WHERE r.report = o.report AND r.pull_id = o.pull_id
      AND chunk_no = earlier_chunk AND k IS NOT NULL), []) mine,
    coalesce((SELECT list(DISTINCT k) FROM r WHERE r.report = o.report AND r.pull_id = o.pull_id
      AND chunk_no = earlier_chunk AND k IS NOT NULL AND v >= o.lo AND v <= o.hi), []) hit,
    coalesce((SELECT list(DISTINCT k) FROM r WHERE r.report = o.report AND r.pull_id = o.pull_id
      AND chunk_no = later_chunk AND k IS NOT NULL), []) theirs FROM o)
"""
