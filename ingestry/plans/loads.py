"""The job report load and what surrounds it: load specifications, batch
stamping, chunk plans, the ordered multi-pull merge, its counts and side
table, the trailing-window refresh, daily snapshots and bulk text copies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingestry.functions import dates as D
from ingestry.functions.columns import AUDIT_COLUMN, conform_to_schema, q
from ingestry.operators import replay as R
from ingestry.plans.common import STORE_COLS_SQL, STORE_COLUMNS, pulls, specs, store
from ingestry.session import work_dir
from ingestry.sinks.bulk import read_tsv, write_tsv
from ingestry.sinks.versioned import VersionedTable, replace_partitions

# ------------------------------------------------------------ load specs


def _is_set(c):
    return F.coalesce(F.length(c) > 0, F.lit(False))


def merge_kind_col(id_col, date_col, value_cols):
    """Which merge a spec performs, from which of its fields are set
    (empty strings and lists count as unset)."""
    i, d = _is_set(id_col), _is_set(date_col)
    v = F.coalesce(F.size(value_cols) > 0, F.lit(False))
    return (F.when(i & d & ~v, "replace_range_and_keys")
            .when(~i & d & ~v, "replace_date_range")
            .when(i & ~d & ~v, "upsert_by_key")
            .when(~i & ~d & v, "replace_by_value_sets")
            .otherwise("invalid"))


def resolve_specs(specs_df: DataFrame) -> DataFrame:
    """Each spec with its merge kind, window length and validity."""
    s = specs_df
    kind = merge_kind_col(F.col("id_col"), F.col("dates_between_col"), F.col("value_cols"))
    both_null = F.col("from_offset").isNull() & F.col("to_offset").isNull()
    both_set = (F.col("from_offset").isNotNull() & F.col("to_offset").isNotNull()
                & (F.col("from_offset") <= F.col("to_offset")))
    valid = (kind != "invalid") & F.col("reset").isNotNull() & (both_null | both_set)
    return s.select(
        "spec_name", "table_name",
        kind.alias("merge_kind"),
        (F.col("to_offset") - F.col("from_offset") + 1).cast("int").alias("window_days"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def load_spec_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Validate load specs and name the merge each performs."""
    return resolve_specs(specs(spark, folder))


LOAD_SPEC_RESOLVE_SQL = """
WITH s AS (SELECT *, coalesce(length(id_col) > 0, false) i,
  coalesce(length(dates_between_col) > 0, false) d,
  coalesce(len(value_cols) > 0, false) v FROM load_specs),
k AS (SELECT *, CASE WHEN i AND d AND NOT v THEN 'replace_range_and_keys'
  WHEN NOT i AND d AND NOT v THEN 'replace_date_range'
  WHEN i AND NOT d AND NOT v THEN 'upsert_by_key'
  WHEN NOT i AND NOT d AND v THEN 'replace_by_value_sets' ELSE 'invalid' END merge_kind FROM s)
SELECT spec_name, table_name, merge_kind, CAST(to_offset - from_offset + 1 AS INTEGER) window_days,
  coalesce(merge_kind <> 'invalid' AND reset IS NOT NULL AND
   ((from_offset IS NULL AND to_offset IS NULL) OR
    (from_offset IS NOT NULL AND to_offset IS NOT NULL AND from_offset <= to_offset)), false) valid
FROM k
"""


def spec_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load specs with their resolved merge kind, held with the plan, so that
    the load's own reads of them (names, validation, the join with every pulled
    row) need no further scan.  They are made from an Arrow table, whose size
    Spark knows: few specs are broadcast, and pulled rows stay where they are."""
    s = specs(spark, folder)
    r = resolve_specs(s).select("spec_name", "merge_kind", "valid")
    j = s.join(r, "spec_name")
    return spark.createDataFrame(j.toArrow(), j.schema)


def add_col_names(spec_df: DataFrame) -> list[str]:
    return sorted(r[0] for r in spec_df.select(F.explode("add_cols.name")).distinct().collect()
                  if r[0] is not None)


def _name_is(name: str):
    return lambda a: a["name"] == F.lit(name)


def stamp_with_specs(pulls_df: DataFrame, spec_df: DataFrame,
                     override_tenant: bool = True) -> DataFrame:
    """Each pulled row with its spec's constants overwriting same-named
    columns and, with ``override_tenant``, the spec's tenant (when set)
    replacing the row's."""
    names = [n for n in add_col_names(spec_df) if n in pulls_df.columns]
    types = {f.name: f.dataType for f in pulls_df.schema.fields}
    s = spec_df.select(F.col("spec_name").alias("__spec"),
                       F.col("tenant_id").alias("__spec_tenant"),
                       F.col("add_cols").alias("__add"))
    j = pulls_df.join(s, pulls_df["spec_name"] == s["__spec"], "left")
    out = []
    for c in pulls_df.columns:
        if c == "tenant_id" and override_tenant:
            out.append(F.coalesce(F.col("__spec_tenant"), q(c)).alias(c))
        elif c in names:
            hit = F.get(F.filter(F.col("__add"), _name_is(c)), 0)
            out.append(F.when(hit.isNotNull(), hit["value"].cast(types[c]))
                       .otherwise(q(c)).alias(c))
        else:
            out.append(q(c))
    return j.select(*out)

# ------------------------------------------------------------ chunks


def pull_headers(p: DataFrame) -> DataFrame:
    """One row per pull: its tenant, spec, time and window."""
    return p.groupBy("pull_id").agg(
        F.first("spec_name").alias("spec_name"), F.first("tenant_id").alias("tenant_id"),
        F.min("pulled_at").alias("pulled_at"), F.min("window_from").alias("window_from"),
        F.max("window_to").alias("window_to"))


def _chunks(h: DataFrame, divided, keys=("pull_id",)) -> DataFrame:
    keys = list(keys)
    split = D.split_date_range(F.col("window_from"), F.col("window_to"), 10)
    single = F.array(F.struct(F.lit(0).alias("chunk_no"), F.col("window_from").alias("chunk_from"),
                              F.col("window_to").alias("chunk_to")))
    return (h.select(*keys, F.inline(F.when(divided, split).otherwise(single)))
            .select(*keys, F.col("chunk_no").cast("int"), "chunk_from", "chunk_to"))


def date_range_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each pull's requested window in ten nearly equal inclusive chunks."""
    return _chunks(pull_headers(pulls(spark, folder)), F.lit(True))


DATE_RANGE_SPLIT_SQL = """
WITH h AS (SELECT DISTINCT pull_id, window_from s, window_to e FROM job_pulls),
k AS (SELECT *, (e - s) // 10 k FROM h),
c AS (SELECT pull_id, CAST(i AS INTEGER) chunk_no, CAST(s + CAST(i * (k + 1) AS INTEGER) AS DATE) chunk_from,
        CAST(least(s + CAST(i * (k + 1) + k AS INTEGER), e) AS DATE) chunk_to, e
      FROM k, range(10) r(i))
SELECT pull_id, chunk_no, chunk_from, chunk_to FROM c WHERE chunk_from <= e
"""


def backfill_chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The chunks each pull is fetched in: ten for a divided window that
    starts over 90 days before the anchor (the day before the pull), else
    one."""
    h = pull_headers(pulls(spark, folder))
    s = specs(spark, folder).select("spec_name", "allow_date_range_division")
    h = h.join(s, "spec_name", "left")
    anchor = F.date_sub(F.to_date("pulled_at"), 1)
    divided = F.coalesce(F.col("allow_date_range_division")
                         & (F.datediff(anchor, F.col("window_from")) > 90), F.lit(False))
    return _chunks(h, divided)


def report_requests(spec_df: DataFrame, anchor: str, tenant_ids: list[str]) -> DataFrame:
    """The fetches of one scheduled run: (spec_name, tenant_id, report_name,
    chunk_no, chunk_from, chunk_to) for every spec with a day window, against
    ``anchor`` (the day before the run).  A spec naming a tenant is fetched
    for it; one without is fetched for each of ``tenant_ids``.  A window is
    cut into ten chunks when the spec allows it and it starts over 90 days
    before the anchor, as for stored pulls."""
    a = F.lit(anchor).cast("date")
    everyone = F.array(*[F.lit(t) for t in tenant_ids]) if tenant_ids else F.array().cast("array<string>")
    h = (spec_df.where(F.col("from_offset").isNotNull() & F.col("to_offset").isNotNull())
         .select("spec_name", F.explode(F.when(F.col("tenant_id").isNotNull(), F.array("tenant_id"))
                           .otherwise(everyone)).alias("tenant_id"),
                 F.col("table_name").alias("report_name"),
                 F.date_add(a, F.col("from_offset")).alias("window_from"),
                 F.date_add(a, F.col("to_offset")).alias("window_to"),
                 "allow_date_range_division"))
    divided = F.coalesce(F.col("allow_date_range_division")
                         & (F.datediff(a, F.col("window_from")) > 90), F.lit(False))
    return _chunks(h, divided, keys=("spec_name", "tenant_id", "report_name"))


BACKFILL_CHUNK_PLAN_SQL = """
WITH h AS (SELECT DISTINCT p.pull_id, p.window_from s, p.window_to e,
    coalesce(l.allow_date_range_division AND
             (CAST(p.pulled_at AS DATE) - INTERVAL 1 DAY)::DATE - p.window_from > 90, false) dv
  FROM job_pulls p LEFT JOIN load_specs l USING (spec_name)),
k AS (SELECT *, (e - s) // 10 k FROM h),
c AS (SELECT pull_id, CAST(i AS INTEGER) chunk_no, CAST(s + CAST(i * (k + 1) AS INTEGER) AS DATE) chunk_from,
        CAST(least(s + CAST(i * (k + 1) + k AS INTEGER), e) AS DATE) chunk_to, e
      FROM k, range(10) r(i) WHERE dv)
SELECT pull_id, chunk_no, chunk_from, chunk_to FROM c WHERE chunk_from <= e
UNION ALL SELECT pull_id, 0, s, e FROM h WHERE NOT dv
"""


def relative_windows_resolve(spark: SparkSession, folder: str,
                             anchor: str = "2024-03-14") -> DataFrame:
    """Spec day offsets and the nine named periods resolved against an
    anchor date."""
    a = F.lit(anchor).cast("date")
    s = (specs(spark, folder).where(F.col("from_offset").isNotNull() & F.col("to_offset").isNotNull())
         .select(F.col("spec_name").alias("name"),
                 F.date_add(a, F.col("from_offset")).alias("window_start"),
                 F.date_add(a, F.col("to_offset")).alias("window_end")))
    periods = (spark.range(1).select(F.inline(D.named_periods(a)))
               .select("name", F.col("start").alias("window_start"), F.col("end").alias("window_end")))
    return s.unionByName(periods)


RELATIVE_WINDOWS_RESOLVE_SQL = """
SELECT spec_name name, CAST(DATE '2024-03-14' + from_offset AS DATE) window_start,
  CAST(DATE '2024-03-14' + to_offset AS DATE) window_end
FROM load_specs WHERE from_offset IS NOT NULL AND to_offset IS NOT NULL
UNION ALL SELECT * FROM (VALUES
 ('TDY', DATE '2024-03-15', DATE '2024-03-15'), ('YST', DATE '2024-03-14', DATE '2024-03-14'),
 ('WTD', DATE '2024-03-11', DATE '2024-03-14'), ('LWK', DATE '2024-03-04', DATE '2024-03-10'),
 ('MTD', DATE '2024-03-01', DATE '2024-03-14'), ('MTH', DATE '2024-02-01', DATE '2024-02-29'),
 ('YTD', DATE '2024-01-01', DATE '2024-03-14'), ('L30', DATE '2024-02-13', DATE '2024-03-14'),
 ('L90', DATE '2023-12-15', DATE '2024-03-14')) v(name, window_start, window_end)
"""

# ------------------------------------------------------------ bounds


def _date_col_names(spec_df: DataFrame) -> list[str]:
    return sorted(r[0] for r in spec_df.select("dates_between_col").distinct().collect()
                  if r[0])


def batch_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull and chunk: the date range its rows actually cover in the
    spec's date column, and its row count."""
    p = pulls(spark, folder)
    s = specs(spark, folder)
    names = [n for n in _date_col_names(s) if n in p.columns]
    j = p.join(s.select("spec_name", F.col("dates_between_col").alias("date_column")),
               "spec_name", "left")
    val = F.lit(None).cast("timestamp_ntz")
    for n in names:
        val = F.when(F.col("date_column") == n, q(n).cast("timestamp_ntz")).otherwise(val)
    return j.groupBy("pull_id", "chunk_no").agg(
        F.first("tenant_id").alias("tenant_id"),
        F.first(F.nullif(F.col("date_column"), F.lit(""))).alias("date_column"),
        F.min(val).alias("lo"), F.max(val).alias("hi"),
        F.count(F.lit(1)).alias("rows"))


BATCH_BOUNDS_SQL = """
WITH j AS (SELECT p.*, nullif(l.dates_between_col, '') date_column FROM job_pulls p
           LEFT JOIN load_specs l USING (spec_name)),
v AS (SELECT *, CASE date_column WHEN 'scheduled_date' THEN scheduled_date
   WHEN 'completion_date' THEN completion_date WHEN 'created_date' THEN created_date END val FROM j)
SELECT pull_id, chunk_no, any_value(tenant_id) tenant_id, any_value(date_column) date_column,
  min(val) lo, max(val) hi, count(*) rows FROM v GROUP BY pull_id, chunk_no
"""

# ------------------------------------------------------------ the load


@dataclass
class LoadResult:
    """What a report load produced."""
    table: VersionedTable
    counts: DataFrame
    side_table_path: str | None


def validate_specs(spec_df: DataFrame, target_cols) -> None:
    """Every valid spec's merge columns exist in the target, and its merge
    can be replayed.  Specs are configuration, so this reads only them;
    a pull naming an unknown or invalid spec fails inside the load itself
    (see :func:`pull_merges`)."""
    rows = spec_df.where(F.col("valid")).select(
        "spec_name", "merge_kind", "id_col", "dates_between_col", "value_cols").collect()
    for r in rows:
        needed = [c for c in (r["id_col"], r["dates_between_col"]) if c] + list(r["value_cols"] or [])
        missing = [c for c in needed if c not in target_cols]
        if missing:
            raise ValueError(f"spec {r['spec_name']}: merge columns {missing} not in target")
        if r["merge_kind"] == "replace_by_value_sets" and list(r["value_cols"]) != ["job_id"]:
            raise ValueError(f"spec {r['spec_name']}: value-set merges on several columns "
                             "cannot be replayed together with key merges")


def pull_merges(p: DataFrame, spec_df: DataFrame) -> DataFrame:
    """One merge per (pull, chunk) with its sequence number, tenant and
    delete rule."""
    h = p.groupBy("pull_id", "chunk_no").agg(
        F.min("pulled_at").alias("pulled_at"), F.first("tenant_id").alias("__tenant"),
        F.first("spec_name").alias("spec_name"))
    s = spec_df.where(F.col("valid")).select("spec_name", "merge_kind", "dates_between_col")
    h = h.join(s, "spec_name", "left")
    kind = F.when(F.col("merge_kind").isNotNull(), F.col("merge_kind")).otherwise(
        F.raise_error(F.concat(F.lit("pull names an unknown or invalid load spec: "),
                               F.col("spec_name"))))
    return h.select(
        R.seq_struct(F.col("pulled_at"), F.col("pull_id"), F.col("chunk_no")).alias(R.SEQ),
        "pull_id", "chunk_no", "__tenant",
        kind.isin("replace_range_and_keys", "upsert_by_key", "replace_by_value_sets").alias("__by_keys"),
        F.when(kind.isin("replace_range_and_keys", "replace_date_range"),
               F.col("dates_between_col")).alias("__date_col"))


def batch_rows(p: DataFrame, spec_df: DataFrame, schema: StructType, keep=()) -> DataFrame:
    """Pulled rows as stored rows: spec constants applied, load time = pull
    time, conformed by name to the target, with their merge's sequence and
    the pulled columns named in ``keep``."""
    stamped = stamp_with_specs(p, spec_df, override_tenant=False)
    stamped = stamped.withColumns({
        AUDIT_COLUMN: F.col("pulled_at"),
        R.SEQ: R.seq_struct(F.col("pulled_at"), F.col("pull_id"), F.col("chunk_no"))})
    return conform_to_schema(stamped, schema, keep=[*keep, R.SEQ])


def range_columns(spec_df: DataFrame) -> list[str]:
    """Date columns that range merges of these specs may name."""
    return sorted(r[0] for r in spec_df.where(F.col("merge_kind").isin(
        "replace_range_and_keys", "replace_date_range")).select("dates_between_col")
        .distinct().collect() if r[0])


# The stored jobs table's name in load specs.
JOBS_TABLE = "jobs"


def replay_pulls(target: DataFrame, p: DataFrame, spec_df: DataFrame,
                 table_name: str = JOBS_TABLE) -> DataFrame:
    """Every row ever present during the load of pulls ``p`` into
    ``target`` (the table ``table_name`` of the specs), with its sequence
    number and death (see :mod:`ingestry.operators.replay`)."""
    spec_df = spec_df.where(F.col("table_name") == table_name)
    validate_specs(spec_df, target.columns)
    merges = pull_merges(p, spec_df)
    rows = batch_rows(p, spec_df, target.schema)
    dates = [c for c in range_columns(spec_df) if c in target.columns]
    return R.replay(target, rows, merges, ["job_id"], date_cols=dates)


def merge_count_table(replayed: DataFrame, p: DataFrame) -> DataFrame:
    """Rows received, deleted and inserted per pull."""
    received = p.groupBy("pull_id").agg(F.first("tenant_id").alias("tenant_id"),
                                        F.count(F.lit(1)).alias("received"))
    deleted = (R.deletes_per_merge(replayed)
               .groupBy(F.col(f"{R.SEQ}.p").alias("pull_id"))
               .agg(F.sum("deleted").alias("deleted")))
    return (received.join(deleted, "pull_id", "left")
            .select("pull_id", "tenant_id", "received",
                    F.coalesce(F.col("deleted"), F.lit(0)).cast("bigint").alias("deleted"),
                    F.col("received").alias("inserted")))


def last_batches(p: DataFrame, spec_df: DataFrame, schema: StructType) -> DataFrame:
    """For each tenant, the batch rows of its last pull (all chunks)."""
    last = p.groupBy("tenant_id").agg(F.max(F.struct("pulled_at", "pull_id")).alias("__last"))
    keep = last.select(F.col("__last.pull_id").alias("pull_id"))
    rows = batch_rows(p.join(keep, "pull_id", "left_semi"), spec_df, schema)
    return rows.drop(R.SEQ)


def run_report_load(spark: SparkSession, target: DataFrame, p: DataFrame, spec_df: DataFrame,
                    root: str) -> LoadResult:
    """Apply pulls ``p`` in (pulled_at, pull_id, chunk_no) order to
    ``target`` and publish the final table whole as a new version under
    ``root``; also write each tenant's last batch as a side table and the
    rows received, deleted and inserted per pull."""
    table = VersionedTable(spark, f"{root}/table")
    # One replay serves the table and the counts.
    replay_pulls(target, p, spec_df).write.parquet(f"{root}/replayed")
    replayed = spark.read.parquet(f"{root}/replayed")
    counts_path = f"{root}/merge_counts"
    side = f"{root}/last_batch"

    def publish_table():
        table.publish(R.survivors(replayed, target.columns))

    def write_counts():
        merge_count_table(replayed, p).write.parquet(counts_path)

    def write_side_table():
        lb = last_batches(p, spec_df, target.schema)
        if not lb.isEmpty():
            replace_partitions(lb, side, ["tenant_id"])

    # Three independent writes, submitted together so that Spark runs
    # their jobs side by side; any failure is raised here.
    with ThreadPoolExecutor(max_workers=3) as pool:
        for f in [pool.submit(w) for w in (publish_table, write_counts, write_side_table)]:
            f.result()
    counts = spark.read.parquet(counts_path)
    return LoadResult(table=table, counts=counts, side_table_path=side)


def jobs_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every job report pull applied, in order and per tenant, to the stored
    jobs table with the merge its spec names; the final table."""
    res = run_report_load(spark, store(spark, folder), pulls(spark, folder),
                          spec_table(spark, folder), work_dir(spark, "jobs_report_load"))
    return res.table.read()


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received, deleted and inserted by each pull of the report load."""
    p = pulls(spark, folder)
    replayed = replay_pulls(store(spark, folder), p, spec_table(spark, folder))
    return merge_count_table(replayed, p)


def last_batch_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's last applied batch, kept as a side table partitioned
    by tenant; a later load replaces only its own tenant's part."""
    p = pulls(spark, folder)
    side = f"{work_dir(spark, 'last_batch')}/table"
    schema = store(spark, folder).schema
    lb = last_batches(p, spec_table(spark, folder), schema)
    if not lb.isEmpty():
        replace_partitions(lb, side, ["tenant_id"])
        return spark.read.schema(schema).parquet(side).select(*[q(c) for c in schema.names])
    return lb


_STAMPED_SQL = ", ".join(
    "coalesce((SELECT a.value FROM (SELECT unnest(l.add_cols) a) WHERE a.name = 'days_out' LIMIT 1), p.days_out) AS days_out"
    if c == "days_out" else
    "coalesce((SELECT a.value FROM (SELECT unnest(l.add_cols) a) WHERE a.name = 'equipment' LIMIT 1), p.equipment) AS equipment"
    if c == "equipment" else
    "p.pulled_at AS _etl_update_datetime_utc" if c == AUDIT_COLUMN else f"p.{c}"
    for c in STORE_COLUMNS)

LAST_BATCH_PER_TENANT_SQL = f"""
WITH last AS (SELECT tenant_id, arg_max(pull_id, (pulled_at, pull_id)) pull_id
              FROM job_pulls GROUP BY tenant_id)
SELECT {_STAMPED_SQL} FROM job_pulls p JOIN load_specs l USING (spec_name)
WHERE p.pull_id IN (SELECT pull_id FROM last)
"""

# ------------------------------------------------------------ lookback refresh

LOOKBACK_ANCHOR = "2024-12-15"
LOOKBACK_DAYS = 21
LOOKBACK_LOAD_TIME = "2024-12-16 05:00:00"


def latest_source_rows(p: DataFrame) -> DataFrame:
    """For each (tenant, non-NULL job id), all rows from the latest pull
    holding that pair.

    The latest pull of each pair is an aggregate that combines map-side, so
    a pair repeated across many rows is reduced inside each task; rows then
    find it through an equi-join that adaptive execution splits when one
    (pair, pull) is hot."""
    keyed = p.where(F.col("job_id").isNotNull())
    latest = (keyed.groupBy("tenant_id", "job_id")
              .agg(F.max(F.struct("pulled_at", "pull_id")).alias("__latest"))
              .select("tenant_id", "job_id", F.col("__latest.pull_id").alias("pull_id")).alias("l"))
    k = keyed.alias("k")
    # A NULL tenant is a group of its own, as in the grouping above.
    cond = (F.col("k.tenant_id").eqNullSafe(F.col("l.tenant_id"))
            & (F.col("k.job_id") == F.col("l.job_id")) & (F.col("k.pull_id") == F.col("l.pull_id")))
    return k.join(latest, cond, "left_semi")


def jobs_lookback_refresh(spark: SparkSession, folder: str, anchor: str = LOOKBACK_ANCHOR,
                          days: int = LOOKBACK_DAYS, load_time: str = LOOKBACK_LOAD_TIME) -> DataFrame:
    """Re-read a trailing completion-date window from the latest source rows
    and replace it, per tenant, in the jobs table; published whole."""
    target = store(spark, folder)
    a = F.lit(anchor).cast("date")
    src = latest_source_rows(pulls(spark, folder))
    in_window = ((F.col("completion_date") >= F.date_sub(a, days).cast("timestamp_ntz"))
                 & (F.col("completion_date") < F.date_add(a, 1).cast("timestamp_ntz")))
    batch = src.where(in_window).withColumn(
        AUDIT_COLUMN, F.lit(load_time).cast("timestamp_ntz"))
    # One merge per tenant, all at the same load time; tenants are ordered
    # by name only to give each merge its own sequence number.
    tenants = batch.select("tenant_id").distinct().withColumn(
        "__rank", F.dense_rank().over(Window.orderBy("tenant_id")))
    batch = batch.join(tenants, "tenant_id").withColumn(
        R.SEQ, R.seq_struct(F.col(AUDIT_COLUMN), F.lit(0), F.col("__rank")))
    rows = conform_to_schema(batch, target.schema, keep=[R.SEQ])
    merges = (batch.groupBy(R.SEQ).agg(F.first("tenant_id").alias("__tenant"))
              .withColumn("__by_keys", F.lit(True))
              .withColumn("__date_col", F.lit("completion_date")))
    replayed = R.replay(target, rows, merges, ["job_id"], date_cols=["completion_date"])
    table = VersionedTable(spark, work_dir(spark, "jobs_lookback"))
    table.publish(R.survivors(replayed, target.columns))
    return table.read()


JOBS_LOOKBACK_REFRESH_SQL = f"""
WITH ranked AS (SELECT *, max((pulled_at, pull_id)) OVER (PARTITION BY tenant_id, job_id) lp
                FROM job_pulls WHERE job_id IS NOT NULL),
batch AS (SELECT {", ".join("TIMESTAMP '2024-12-16 05:00:00' AS _etl_update_datetime_utc" if c == AUDIT_COLUMN else c for c in STORE_COLUMNS)}
          FROM ranked WHERE lp = (pulled_at, pull_id)
            AND completion_date >= TIMESTAMP '2024-11-24 00:00:00'
            AND completion_date < TIMESTAMP '2024-12-16 00:00:00'),
b AS (SELECT tenant_id, min(completion_date) lo, max(completion_date) hi FROM batch GROUP BY tenant_id)
SELECT t.* FROM job_store t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE (t.tenant_id = b.tenant_id OR t.tenant_id IS NULL)
                    AND t.completion_date BETWEEN b.lo AND b.hi)
  AND NOT EXISTS (SELECT 1 FROM batch s WHERE s.job_id = t.job_id
                    AND (t.tenant_id = s.tenant_id OR t.tenant_id IS NULL))
UNION ALL SELECT * FROM batch
"""

# ------------------------------------------------------------ snapshots

SNAPSHOT_TENANT = "7741203"
SNAPSHOT_RUNS = ("2024-03-15 02:00:00", "2024-03-15 14:00:00", "2024-03-15 23:30:00")
SNAPSHOT_WRITER = "snapshot_job"
SNAPSHOT_ZONE = "America/New_York"


def snapshot_copy(df: DataFrame, as_of_utc: str, writer: str, zone: str) -> DataFrame:
    """Rows stamped with the snapshot instant, its calendar date in
    ``zone`` and the writer."""
    ntz = F.lit(as_of_utc).cast("timestamp_ntz")
    return df.withColumns({
        "_snapshot_timestamp": F.lit(as_of_utc + "+00:00").cast("timestamp"),
        "_snapshot_report_date": F.to_date(D.utc_to_zone(ntz, zone)),
        "_snapshot_updated_by": F.lit(writer)})


def save_snapshot(df: DataFrame, path: str, as_of_utc: str, writer: str,
                  zone: str = SNAPSHOT_ZONE, daily: bool = True) -> None:
    """Append a stamped copy to the snapshot table at ``path``, partitioned
    by report date; a daily snapshot replaces that day's earlier copy, also
    when it has no rows."""
    copy = snapshot_copy(df, as_of_utc, writer, zone)
    if daily:
        # All rows have one date, so its folder is the whole partition.
        instant = datetime.fromisoformat(as_of_utc).replace(tzinfo=timezone.utc)
        day = instant.astimezone(ZoneInfo(zone)).date()
        copy.drop("_snapshot_report_date").write.mode("overwrite").parquet(f"{path}/_snapshot_report_date={day}")
    else:
        copy.write.mode("append").partitionBy("_snapshot_report_date").parquet(path)


def jobs_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Three daily snapshot runs of one tenant's jobs; the table keeps one
    copy per US Eastern day."""
    path = f"{work_dir(spark, 'jobs_snapshot')}/table"
    src = store(spark, folder).where(F.col("tenant_id") == SNAPSHOT_TENANT)
    for run in SNAPSHOT_RUNS:
        save_snapshot(src, path, run, SNAPSHOT_WRITER)
    out = spark.read.parquet(path)
    return out.select(*[q(c) for c in STORE_COLUMNS], "_snapshot_timestamp",
                      F.col("_snapshot_report_date").cast("date").alias("_snapshot_report_date"),
                      "_snapshot_updated_by")


JOBS_DAILY_SNAPSHOT_SQL = f"""
SELECT {STORE_COLS_SQL}, TIMESTAMPTZ '2024-03-15 02:00:00+00' _snapshot_timestamp,
  DATE '2024-03-14' _snapshot_report_date, 'snapshot_job' _snapshot_updated_by
FROM job_store WHERE tenant_id = '7741203'
UNION ALL
SELECT {STORE_COLS_SQL}, TIMESTAMPTZ '2024-03-15 23:30:00+00', DATE '2024-03-15', 'snapshot_job'
FROM job_store WHERE tenant_id = '7741203'
"""

# ------------------------------------------------------------ bulk text


def bulk_load_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The stored jobs written as tab-separated text and read back typed."""
    s = store(spark, folder)
    path = f"{work_dir(spark, 'jobs_tsv')}/data"
    if not write_tsv(s, path, mode="overwrite"):
        return s.limit(0)
    return read_tsv(spark, path, s.schema)


_STR = ("tenant_id", "job_status", "business_unit", "job_type", "customer_name",
        "days_out", "equipment")
BULK_LOAD_TSV_SQL = "SELECT " + ", ".join(
    f"nullif(replace({c}, chr(10), ''), '') AS {c}" if c in _STR else c
    for c in STORE_COLUMNS) + " FROM job_store"
