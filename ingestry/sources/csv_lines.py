"""CSV exports stored one text line per row: ``(report_id, line_no, line)``.

Each report is one CSV file.  Blank lines before the header are skipped, the
header's names are trimmed, and blanks after a separator are ignored.  Lines
are parsed with Spark's own CSV parser (``from_csv``), so quoting and
escaping follow the CSV reader; a data line's fields are matched to its
report's header by position, so reports may order their columns freely.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestry.functions.text import snake_col, trim_col

# Each stored line is exactly one record: line breaks inside a line are
# field content, so the record separator is set to a noncharacter.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE",
               "lineSep": "\uffff", "maxColumns": "1000000"}


def header_width(heads: DataFrame) -> int:
    """Upper bound of fields per header: commas + 1 (quoted commas only make
    it larger).  Fields of a data line beyond its header have no name, so data
    lines don't count."""
    n = heads.agg(F.max(F.size(F.split(F.col("header"), ",", -1)))).first()[0]
    return max(int(n or 1), 1)


def parse_fields(line: Column, width: int) -> Column:
    """The first CSV fields of one line as an array of ``width`` strings
    (NULL past the last field)."""
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def not_blank(line: Column) -> Column:
    """True when the line holds more than whitespace."""
    return F.length(F.regexp_replace(line, r"^\s+|\s+$", "")) > 0


def header_lines(lines: DataFrame) -> DataFrame:
    """Each report's header: its first line (by line_no) that is not blank."""
    nonblank = lines.where(not_blank(F.col("line")))
    return nonblank.groupBy("report_id").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header"))


def header_names(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per report and 1-based position with the raw header name
    (split as CSV, double quotes removed, blanks kept)."""
    h = header_lines(lines)
    raw = F.split(F.col("header"), ",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)", -1)
    return (h.select("report_id", F.posexplode(raw).alias("__pos", "__raw"))
            .select("report_id", (F.col("__pos") + 1).cast("int").alias("position"),
                    F.translate(F.col("__raw"), '"', "").alias("raw_name")))


def parse_report_lines(lines: DataFrame, columns: Mapping[str, str],
                       missing=("", "NA")) -> DataFrame:
    """Data lines typed by header name.

    ``columns`` maps output column (the header trimmed, lower case, spaces
    to '_', parentheses dropped) to a Spark type.  Values in ``missing`` and
    unparseable values are NULL.  One row per data line, repeats kept, with
    report_id and line_no first.
    """
    heads = header_lines(lines)
    width = header_width(heads)
    heads = heads.select(
        "report_id", "header_no",
        F.transform(parse_fields(F.col("header"), width), lambda n: snake_col(n)).alias("__names"))
    data = lines.join(heads, "report_id").where(
        (F.col("line_no") > F.col("header_no")) & not_blank(F.col("line")))
    data = data.select("report_id", "line_no", "__names",
                       parse_fields(F.col("line"), width).alias("__vals"))
    out = []
    for name, typ in columns.items():
        pos = F.array_position(F.col("__names"), F.lit(name))
        raw = F.when(pos > 0, F.get(F.col("__vals"), (pos - 1).cast("int")))
        raw = F.when(raw.isin(*missing), F.lit(None)).otherwise(raw)
        out.append(typed(raw, typ).alias(name))
    return data.select("report_id", F.col("line_no").cast("int"), *out)


_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def typed(raw: Column, typ: str) -> Column:
    """Text to a type; anything unparseable is NULL."""
    if typ == "string":
        return raw
    if typ == "date":
        t = trim_col(raw)
        return F.when(F.regexp_like(t, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")),
                      F.try_make_timestamp_ntz(F.substring(t, 1, 4).cast("int"),
                                               F.substring(t, 6, 2).cast("int"),
                                               F.substring(t, 9, 2).cast("int"),
                                               F.lit(0), F.lit(0), F.lit(0))).cast("date")
    # A cast alone would also take forms like "1.5d".
    t = trim_col(raw)
    return F.when(F.regexp_like(t, F.lit(_NUMBER_RE)), t).try_cast(typ)
