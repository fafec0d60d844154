"""Cutting lineage by a table in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ingestry.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder under the shared checkpoint
    folder, and read again: later steps neither repeat its work nor depend on
    the executors that did it."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
