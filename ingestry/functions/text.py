"""Text rules: control characters, report label names, header name styles.

Every rule exists twice where useful: as a Column expression, so it runs
inside whole-stage codegen over whole tables, and as a plain Python function
for renaming DataFrame columns (names live on the driver, values never do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters deleted from stored text: NUL, TAB, LF and CR.
CONTROL_CHARS = "\u0000\t\n\r"


def strip_control_chars(c: Column) -> Column:
    """Delete NUL, TAB, LF and CR; nothing is put in their place."""
    return F.translate(c, CONTROL_CHARS, "")


def strip_control_chars_df(df: DataFrame) -> DataFrame:
    """Apply :func:`strip_control_chars` to every top-level string column
    in one projection; other columns pass through untouched."""
    cols = []
    for f in df.schema.fields:
        ref = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            cols.append(strip_control_chars(ref).alias(f.name))
        else:
            cols.append(ref)
    return df.select(*cols)


def normalize_label(label: str) -> str:
    """Report display label to a storable column name.

    In order: lower case; space and '-' to '_'; '/' to '_by_'; one
    left-to-right pass turning '__' into '_'; '%' to 'pct'.
    """
    s = label.lower().replace(" ", "_").replace("-", "_")
    s = s.replace("/", "_by_")
    s = s.replace("__", "_")
    return s.replace("%", "pct")


def normalize_label_col(c: Column) -> Column:
    """Column form of :func:`normalize_label` (Java's replace, like
    Python's, makes one non-overlapping left-to-right pass)."""
    s = F.translate(F.lower(c), " -", "__")
    s = F.replace(s, F.lit("/"), F.lit("_by_"))
    s = F.replace(s, F.lit("__"), F.lit("_"))
    return F.replace(s, F.lit("%"), F.lit("pct"))


def normalize_labels(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_label`; two labels that give
    one name are an error rather than a silent overwrite."""
    names = [normalize_label(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"labels {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


# Header name styles for CSV exports.

def trim_name(name: str) -> str:
    return name.strip(" ")


def lower_name(name: str) -> str:
    return name.lower()


def dotted_name(name: str) -> str:
    return trim_name(name).replace(".", "_")


def snake_name(name: str) -> str:
    s = trim_name(name).lower().replace(" ", "_")
    return s.replace("(", "").replace(")", "")


def trim_col(c: Column) -> Column:
    return F.btrim(c, F.lit(" "))


def dotted_col(c: Column) -> Column:
    return F.translate(trim_col(c), ".", "_")


def snake_col(c: Column) -> Column:
    return F.translate(F.lower(trim_col(c)), " ()", "_")


def clean_column_names(df: DataFrame, style: str = "trim") -> DataFrame:
    """Rename columns in one of four styles: 'trim', 'lower', 'dotted'
    (trim, then '.' to '_') or 'snake' (trim, lower case, space to '_',
    parentheses dropped)."""
    rule = {"trim": trim_name, "lower": lower_name, "dotted": dotted_name,
            "snake": snake_name}[style]
    return df.toDF(*[rule(c) for c in df.columns])
