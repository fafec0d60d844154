"""Reading stored tables (parquet) by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table.  Projections and filters applied afterwards reach
    the parquet scan (column pruning, pushed filters)."""
    return spark.read.parquet(table_path(folder, name))


def scan(spark: SparkSession, folder: str, name: str, columns=None,
         predicates=()) -> DataFrame:
    """Read a table with a projection and AND-ed SQL predicates."""
    df = read_table(spark, folder, name)
    for p in predicates:
        df = df.where(p)
    if columns:
        df = df.select(*[f"`{c}`" for c in columns])
    return df
