"""Report payloads: a list of field labels and rows of positional cells.

A payload page carries ``fields: array<struct<label>>`` and
``data: array<array<string>>``; cell i of a data row belongs to field i.
Decoding is two ``posexplode`` generators and positional ``get`` -- all in
the JVM, one pass over the pages, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestry.functions.text import normalize_label_col, strip_control_chars


def payload_cells(pages: DataFrame, keep=("page_id", "report_name")) -> DataFrame:
    """One row per page, data row and field position.

    Columns: ``keep`` columns, row_no and col_no (1-based), label,
    column_name (the normalized label) and value with NUL, TAB, LF and CR
    deleted; NULL when the cell is NULL or the row is shorter than the
    fields.  Cells past the last field are dropped; pages without data rows
    give no rows.  Labels are normalized once per page, not per cell.
    """
    keep = list(keep)
    p = pages.select(*keep, "fields",
                     F.transform("fields", lambda f: normalize_label_col(f["label"])).alias("__names"),
                     F.posexplode("data").alias("__ri", "__row"))
    c = p.select(*keep, (F.col("__ri") + 1).alias("row_no"), "__row", "fields", "__names",
                 F.posexplode("fields").alias("__ci", "__f"))
    return c.select(*keep, F.col("row_no").cast("int"),
                    (F.col("__ci") + 1).cast("int").alias("col_no"),
                    F.col("__f.label").alias("label"),
                    F.get("__names", F.col("__ci")).alias("column_name"),
                    strip_control_chars(F.get("__row", F.col("__ci"))).alias("value"))


def payload_labels(pages: DataFrame) -> DataFrame:
    """Distinct (report_name, label) over all pages' fields."""
    return (pages.select("report_name", F.explode("fields.label").alias("label"))
            .distinct())


def payload_to_table(pages: DataFrame, names: list[str], keep=()) -> DataFrame:
    """Pivot decoded cells back to one row per data row with one string
    column per normalized label (``names`` fixes the column set, so the
    schema does not depend on the data).  Rows of all pages keep their
    ``keep`` columns.  A page with two labels for one of the columns is an
    error: either's values would be lost."""
    keep = list(keep)
    p = pages.select(*keep, "fields",
                     F.transform("fields", lambda f: normalize_label_col(f["label"])).alias("__names"),
                     F.explode("data").alias("__row"))
    cols = []
    for n in names:
        pos = F.array_position(F.col("__names"), F.lit(n))
        again = F.size(F.filter("__names", lambda x: x == n)) > 1
        cell = F.when(again, F.raise_error(F.lit(f"two labels of a page give the column {n}")).cast("string")).when(
            pos > 0, F.get("__row", (pos - 1).cast("int")))
        cols.append(strip_control_chars(cell).alias(n))
    return p.select(*keep, *cols)
