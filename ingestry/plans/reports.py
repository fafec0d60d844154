"""Queries over raw report payload pages: cells, column names, inferred
types, date detection and parsing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestry.functions import dates as D
from ingestry.functions.columns import AUDIT_COLUMN, JOBS_MONEY_COLUMNS, prefixed_name_col, q
from ingestry.functions.text import normalize_label_col
from ingestry.operators import replay as R
from ingestry.session import work_dir
from ingestry.sinks.versioned import VersionedTable
from ingestry.sources.payload import payload_cells, payload_labels, payload_to_table
from ingestry.sources.tables import read_table


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_pages")


def report_payload_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload cell by page, row and normalized column name, with
    control characters removed."""
    return payload_cells(pages(spark, folder)).drop("label")


# DuckDB form of the label rule (lists are 1-based there).
_NORM_SQL = ("replace(replace(replace(replace(replace(lower({x}), ' ', '_'), '-', '_'), "
             "'/', '_by_'), '__', '_'), '%', 'pct')")

CELLS_SQL_CTE = f"""
r AS (SELECT page_id, report_name, fields, data,
             unnest(generate_series(1, len(data))) AS row_no
      FROM report_pages WHERE len(data) > 0),
c AS (SELECT page_id, report_name, row_no, data[row_no] AS rowv, fields,
             unnest(generate_series(1, len(fields))) AS col_no
      FROM r WHERE len(fields) > 0),
cells AS (SELECT page_id, report_name, CAST(row_no AS INTEGER) row_no,
             CAST(col_no AS INTEGER) col_no, fields[col_no].label AS label,
             {_NORM_SQL.format(x='fields[col_no].label')} AS column_name,
             regexp_replace(rowv[col_no], '[\\x00\\t\\n\\r]', '', 'g') AS value
      FROM c)
"""

REPORT_PAYLOAD_CELLS_SQL = f"""
WITH {CELLS_SQL_CTE}
SELECT page_id, report_name, row_no, col_no, column_name, value FROM cells
"""


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    labels = payload_labels(pages(spark, folder))
    named = labels.withColumn("column_name", normalize_label_col(F.col("label")))
    w = Window.partitionBy("report_name", "column_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def report_label_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels to storable column names, flagging names that two
    labels of one report share."""
    return label_names(spark, folder).select("report_name", "label", "column_name", "collides")


REPORT_LABEL_NORMALIZE_SQL = f"""
WITH l AS (SELECT DISTINCT report_name, f.label AS label
           FROM (SELECT report_name, unnest(fields) AS f FROM report_pages)),
n AS (SELECT report_name, label, {_NORM_SQL.format(x='label')} AS column_name FROM l)
SELECT report_name, label, column_name,
  count(*) OVER (PARTITION BY report_name, column_name) > 1 AS collides FROM n
"""


def jobs_money_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Label names with the jobs table's money columns prefixed 'jobs_'."""
    n = label_names(spark, folder)
    return n.select("report_name", "label", "column_name",
                    prefixed_name_col(F.col("column_name")).alias("prefixed_name"))


_MONEY_SQL = ", ".join(f"'{c}'" for c in JOBS_MONEY_COLUMNS)
JOBS_MONEY_PREFIX_SQL = f"""
WITH l AS (SELECT DISTINCT report_name, f.label AS label
           FROM (SELECT report_name, unnest(fields) AS f FROM report_pages)),
n AS (SELECT report_name, label, {_NORM_SQL.format(x='label')} AS column_name FROM l)
SELECT report_name, label, column_name,
  CASE WHEN column_name IN ({_MONEY_SQL}) THEN 'jobs_' || column_name ELSE column_name END
  AS prefixed_name FROM n
"""

# Text forms of the inferred storage types.
_BIGINT_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_column_types(cells: DataFrame, group=("report_name", "column_name"),
                       extra: dict | None = None) -> DataFrame:
    """A storage type per column from all its non-empty values: bigint,
    else double, else boolean, else string; in one aggregate.  ``extra``
    adds aggregates over all of a column's cells (empty ones included)."""
    v = F.col("value")
    considered = v.isNotNull() & (v != "")
    is_long = F.regexp_like(v, F.lit(_BIGINT_RE)) & v.try_cast("bigint").isNotNull()
    is_double = F.regexp_like(v, F.lit(_DOUBLE_RE))
    is_bool = F.lower(v).isin("true", "false")
    extra = extra or {}
    agg = cells.groupBy(*group).agg(
        F.count(F.when(considered, 1)).alias("values_seen"),
        F.bool_and(F.when(considered, is_long)).alias("__l"),
        F.bool_and(F.when(considered, is_double)).alias("__d"),
        F.bool_and(F.when(considered, is_bool)).alias("__b"),
        *[e.alias(n) for n, e in extra.items()])
    kind = (F.when(F.col("values_seen") == 0, "string").when(F.col("__l"), "bigint")
            .when(F.col("__d"), "double").when(F.col("__b"), "boolean").otherwise("string"))
    return agg.select(*group, kind.alias("inferred_type"),
                      F.col("values_seen").cast("bigint").alias("values_seen"), *extra)


def report_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """A storage type for every report column, from all its values."""
    return infer_column_types(payload_cells(pages(spark, folder)))


REPORT_COLUMN_TYPES_SQL = f"""
WITH {CELLS_SQL_CTE},
k AS (SELECT report_name, column_name, value,
        regexp_matches(value, '{_BIGINT_RE}') AND TRY_CAST(value AS BIGINT) IS NOT NULL il,
        regexp_matches(value, '{_DOUBLE_RE}') id,
        lower(value) IN ('true', 'false') ib
      FROM cells WHERE value IS NOT NULL AND value <> ''),
a AS (SELECT report_name, column_name, count(*) n, bool_and(il) l, bool_and(id) d, bool_and(ib) b
      FROM k GROUP BY ALL),
g AS (SELECT DISTINCT report_name, column_name FROM cells)
SELECT g.report_name, g.column_name,
  CASE WHEN a.l THEN 'bigint' WHEN a.d THEN 'double' WHEN a.b THEN 'boolean' ELSE 'string' END
  AS inferred_type, CAST(coalesce(a.n, 0) AS BIGINT) values_seen
FROM g LEFT JOIN a USING (report_name, column_name)
"""


def date_prefix_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each payload cell starts with a real calendar date."""
    c = payload_cells(pages(spark, folder))
    return c.select("page_id", "row_no", "col_no",
                    D.has_date_prefix(F.col("value")).alias("has_date_prefix"))


_PREFIX_SQL = ("coalesce(regexp_matches(left({x}, 10), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
               "AND try_strptime(left({x}, 10), '%Y-%m-%d') IS NOT NULL, false)")

DATE_PREFIX_CHECK_SQL = f"""
WITH {CELLS_SQL_CTE}
SELECT page_id, row_no, col_no, {_PREFIX_SQL.format(x='value')} AS has_date_prefix FROM cells
"""


def timestamp_columns_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of report columns in which any value starts with a date,
    parsed from their first 19 characters (fraction and offset ignored).

    Detection is one aggregate over all values of every column; the set of
    detected columns is small (bounded by the labels) and joins back."""
    c = payload_cells(pages(spark, folder))
    detected = (c.groupBy("report_name", "column_name")
                .agg(F.bool_or(D.has_date_prefix(F.col("value"))).alias("__hit"))
                .where("__hit").drop("__hit"))
    return (c.join(detected, ["report_name", "column_name"], "left_semi")
            .select("page_id", "row_no", "col_no", "column_name",
                    D.parse_timestamp_prefix(F.col("value")).alias("parsed")))


TIMESTAMP_COLUMNS_INFER_SQL = f"""
WITH {CELLS_SQL_CTE},
det AS (SELECT report_name, column_name FROM cells GROUP BY ALL
        HAVING bool_or({_PREFIX_SQL.format(x='value')}))
SELECT page_id, row_no, col_no, column_name,
  coalesce(
    CASE WHEN regexp_matches(left(value, 19), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN try_strptime(replace(left(value, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN try_strptime(value, '%Y-%m-%d') END) AS parsed
FROM cells WHERE (report_name, column_name) IN (SELECT (report_name, column_name) FROM det)
"""


def datetime_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of date-labelled report columns checked against the
    sixteen accepted date-time layouts."""
    c = payload_cells(pages(spark, folder))
    vals = (c.where(F.lower(F.col("label")).contains("date") & F.col("value").isNotNull())
            .select("value").distinct())
    return vals.select("value", D.is_valid_datetime(F.col("value")).alias("is_valid"))


# ------------------------------------------------------------ loading reports

def _typed_cell(c, typ: str):
    if typ == "timestamp":
        return D.parse_timestamp_prefix(c)
    if typ == "string":
        return c
    return c.try_cast(typ)


def column_plan(pages_df: DataFrame) -> list[tuple[str, str]]:
    """(column name, storage type) of one report: every normalized label,
    typed from all its values; columns where any value starts with a date
    are timestamps.  Two small aggregates; the plan is per column, not per
    row, so it is read on the driver."""
    cells = payload_cells(pages_df).withColumn(
        "__dated", D.has_date_prefix(F.col("value")))
    typed = infer_column_types(cells, extra={"__dated": F.bool_or("__dated")})
    return [(r["column_name"], "timestamp" if r["__dated"] and r["inferred_type"] == "string"
             else r["inferred_type"]) for r in typed.orderBy("column_name").collect()]


#: Merge columns of reports that no load spec names.
REPORT_MERGES = {
    "estimates": {"id_col": "estimate_id", "dates_between_col": "creation_date"},
    "invoice_items": {"dates_between_col": "scheduled_date"},
    "audit_trail": {"dates_between_col": "date"},
}


def report_spec(name: str, specs: dict) -> dict:
    """How a report's pulls merge: by its load spec, or else as REPORT_MERGES
    says.  Without merge columns old rows would pile up or be lost, so that is an
    error."""
    spec = {"id_col": None, "dates_between_col": None, "value_cols": None, "add_cols": None} | specs.get(name, REPORT_MERGES.get(name, {}))
    if not (spec["id_col"] or spec["dates_between_col"] or spec["value_cols"]):
        raise ValueError(f"report {name} has no merge columns")
    return spec


def report_batches(pages_df: DataFrame) -> DataFrame:
    """One row for each pull and tenant of a report, with its load time, the
    first page's, and its place in the order of batches."""
    first = pages_df.groupBy("pull_id", "tenant_id").agg(F.min("received_at").alias(AUDIT_COLUMN))
    # Tenants of one pull are batches of their own, however close they arrive.
    number = F.row_number().over(Window.partitionBy("pull_id").orderBy("tenant_id"))
    return first.withColumn(R.SEQ, R.seq_struct(F.col(AUDIT_COLUMN), F.col("pull_id"), number))


def report_rows(pages_df: DataFrame, plan, spec) -> DataFrame:
    """Typed, stamped rows of one report, and what its merges compare: ids and
    values as text, where an empty text matches nothing, and the date as a time."""
    raw = payload_to_table(pages_df, [n for n, _ in plan], keep=["pull_id", "tenant_id"])
    texts = {n: q(n) for n, _ in plan if n not in ("tenant_id", "pull_id")}
    out = raw.join(report_batches(pages_df), ["pull_id", "tenant_id"])
    constants = {a["name"]: a["value"] for a in (spec["add_cols"] or [])}
    texts |= {name: F.lit(value) for name, value in constants.items()}
    if constants.get("data_timeframe") in D.PERIOD_NAMES:
        # A period slice: rows carry the bounds of the named period, seen from
        # the day before the pull.
        periods = D.named_periods(F.date_sub(F.to_date(AUDIT_COLUMN), 1))
        own = F.get(F.filter(periods, lambda x: x["name"] == F.lit(constants["data_timeframe"])), 0)
        texts |= {"data_start_date": F.date_format(own["start"], "yyyy-MM-dd"), "data_end_date": F.date_format(own["end"], "yyyy-MM-dd")}
    named = [c for c in (spec["id_col"], spec["dates_between_col"], *(spec["value_cols"] or [])) if c]
    if missing := [c for c in named if c not in texts]:
        raise ValueError(f"merge columns {missing} are not in the report")
    types = dict(plan) | dict.fromkeys(constants, "string")
    compared = [F.nullif(texts[c], F.lit("")).alias(f"__by_{c}") for c in (spec["id_col"], *(spec["value_cols"] or [])) if c]
    if spec["dates_between_col"]:
        compared.append(D.parse_timestamp_prefix(texts[spec["dates_between_col"]]).alias("__dated"))
    return out.select("tenant_id", AUDIT_COLUMN, *[_typed_cell(c, types.get(n, "string")).alias(n) for n, c in texts.items()], *compared, R.SEQ)


def load_report(spark: SparkSession, pages_df: DataFrame, name: str, spec: dict, root: str) -> DataFrame:
    """Merges every pull of one report, in order and for each tenant, into the
    report's own table, published whole under ``root``.  Returns the data rows
    received, deleted and stored per tenant."""
    rows = report_rows(pages_df, column_plan(pages_df), spec)
    by_id, by_date, by_values = bool(spec["id_col"]), bool(spec["dates_between_col"]), bool(spec["value_cols"])
    merges = rows.groupBy(R.SEQ).agg(F.first("tenant_id").alias("__tenant")).withColumns({
        "__by_keys": F.lit(by_id), "__by_values": F.lit(by_values),
        "__date_col": F.lit("__dated" if by_date else None).cast("string")})
    judged = R.judge(rows, rows, merges, [f"__by_{spec['id_col']}"] if by_id else [],
                     value_cols=[f"__by_{c}" for c in spec["value_cols"] or []], date_cols=["__dated"] if by_date else [])
    judged.write.parquet(f"{root}/judged/{name}")
    judged = spark.read.parquet(f"{root}/judged/{name}")
    VersionedTable(spark, f"{root}/{name}").publish(R.survivors(judged, [c for c in rows.columns if not c.startswith("__")]))
    counts = judged.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("received"), F.count(R.DEATH).alias("deleted"))
    tenants = pages_df.select("tenant_id").distinct()
    return (tenants.join(counts, "tenant_id", "left").fillna(0, ["received", "deleted"])
            .select(F.lit(name).alias("report_name"), "tenant_id", "received", "deleted", (F.col("received") - F.col("deleted")).alias("stored")))


# Reports loaded at the same time by report_pages_load.
REPORT_LOAD_THREADS = 4


def report_pages_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every report's pages, clean, type and stamp them, and merge each
    report into its own table.  Returns the data rows received, deleted and stored
    per report and tenant.

    Each report is its own table with its own columns, so each is one
    load; the loads are independent and are submitted from a few threads,
    so that Spark runs their jobs side by side."""
    pg = pages(spark, folder)
    specs = {r["table_name"]: r.asDict() for r in read_table(spark, folder, "load_specs").collect()}
    names = [r[0] for r in pg.select("report_name").distinct().orderBy("report_name").collect()]
    own = {name: report_spec(name, specs) for name in names}
    root = work_dir(spark, "report_tables")
    with ThreadPoolExecutor(max_workers=REPORT_LOAD_THREADS) as pool:
        each = list(pool.map(lambda name: load_report(spark, pg.where(F.col("report_name") == name), name, own[name], root), names))
    empty = spark.createDataFrame([], "report_name string, tenant_id string, received long, deleted long, stored long")
    return reduce(DataFrame.unionByName, each, empty)
