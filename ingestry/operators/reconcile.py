"""Reconciling a file store listing with tables: owners' folders, newest
files, and what to create, publish or archive.

Listings are flat DataFrames (``id``, ``mimeType``, ``modifiedTime``,
``properties.user_id``, ``parents``); a folder's children are found with one
explode of ``parents`` and an equi-join, never a loop over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDER_MIME = "application/vnd.folder"


def parse_instant(c: Column) -> Column:
    """ISO-8601 text with offset or 'Z' to an instant (timestamp)."""
    return c.try_cast("timestamp")


def distinct_listing(listing: DataFrame) -> DataFrame:
    """Repeated listing rows count once."""
    return listing.distinct()


def owner_folders(listing: DataFrame, owner_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """(owner id, folder_id): the smallest id among folder entries tagged
    with the owner's id as decimal text, compared exactly."""
    folders = (listing.where(F.col("mimeType") == FOLDER_MIME)
               .where(F.col("properties.user_id").isNotNull())
               .groupBy(F.col("properties.user_id").alias("__uid"))
               .agg(F.min("id").alias("folder_id")))
    o = owner_ids.withColumn("__uid", F.col(id_col).cast("string"))
    return o.join(folders, "__uid").drop("__uid")


def children(listing: DataFrame) -> DataFrame:
    """(parent, child entry columns): one row per entry and parent."""
    return listing.select(F.explode("parents").alias("parent"), "*")


def newest_child(listing: DataFrame) -> DataFrame:
    """Per parent id: the child with the greatest modifiedTime as an
    instant, ties by smallest id; unreadable times come last.  An aggregate of ``min(struct)`` with a
    map-side partial step, so a folder with very many files is reduced in
    every task before the shuffle."""
    c = children(listing).withColumn("__m", parse_instant(F.col("modifiedTime")))
    best = c.groupBy("parent").agg(
        F.min(F.struct(F.col("__m").isNull().alias("late"), (-F.unix_micros("__m")).alias("k"), F.col("id").alias("id"),
                       F.col("__m").alias("m"))).alias("__b"))
    return best.select(F.col("parent").alias("folder_id"), F.col("__b.id").alias("file_id"),
                       F.col("__b.m").alias("modified"))


def folders_under(listing: DataFrame, owner_ids: DataFrame, root: str, id_col: str = "id") -> DataFrame:
    """(owner id, folder_id): the smallest folder tagged with the owner's id
    whose parents contain ``root``."""
    under = listing.where(F.array_contains(F.col("parents"), root))
    return owner_folders(under, owner_ids, id_col)
