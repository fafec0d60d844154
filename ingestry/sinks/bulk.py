"""Bulk text transfer of tables: tab-separated files that read back with the
table's own types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ingestry.functions.columns import q

# Writer and reader settings that make text round-trip exactly: quote what
# needs it (RFC style doubling), keep blanks, full microsecond precision.
TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def prepare_for_copy(df: DataFrame) -> DataFrame:
    """In text columns delete LF and store empty strings as NULL."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            v = F.replace(q(f.name), F.lit("\n"), F.lit(""))
            out.append(F.nullif(v, F.lit("")).alias(f.name))
        else:
            out.append(q(f.name))
    return df.select(*out)


def write_tsv(df: DataFrame, path: str, mode: str = "append") -> bool:
    """Write ``df`` as tab-separated text; an empty batch writes nothing.
    Returns True when something was written."""
    if df.isEmpty():
        return False
    prepare_for_copy(df).write.mode(mode).options(**TSV_OPTIONS).csv(path)
    return True


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated text written by :func:`write_tsv`.  Quoted values
    may hold TAB and CR, so records are parsed across physical lines."""
    return (spark.read.schema(schema).options(**TSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
