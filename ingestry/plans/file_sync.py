"""Carrying out the staff photo sync.

The store's listing and the table of published photos are versioned tables.  A
run first writes down its actions, then publishes photos, and at last the new
listing, which ends the run.  Every step gives the same result when repeated, and
a run that finds actions without the listing they lead to finishes these
instead of planning anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.operators import merge as M
from ingestry.operators import reconcile as RC
from ingestry.plans.employees import PHOTO_URL_PREFIX, current_employees
from ingestry.plans.files import ACTIVE_ROOT, ARCHIVE_ROOT, publish_rows, sync_actions
from ingestry.sinks.objects import publish_objects
from ingestry.sinks.versioned import VersionedTable


class PhotoSync:
    """The photo store under `root`: its listing, what is published, the actions
    of each run, and the photos in `bucket`."""

    def __init__(self, spark: SparkSession, root: str, bucket: str, url_prefix: str = PHOTO_URL_PREFIX):
        self.listing, self.published, self.actions, self.missing = (
            VersionedTable(spark, f"{root}/{name}") for name in ("listing", "published_files", "actions", "missing_photos"))
        self.bucket, self.url_prefix = bucket, url_prefix

    def start_from(self, listing: DataFrame, published: DataFrame) -> None:
        """The store as it was listed, repeated rows once, unless it is known."""
        if not self.published.exists():
            self.published.publish(published, {"actions": 0})
        if not self.listing.exists():
            self.listing.publish(RC.distinct_listing(listing), {"actions": 0})

    def run(self, employees: DataFrame, contents: DataFrame) -> None:
        """One sync.  `contents` has the bytes of files (id, content).  Photos
        without any are reported in `missing` and stay unpublished."""
        current = current_employees(employees)
        listing = self.listing.read()
        if (self.actions.latest() or 0) == self.listing.meta()["actions"]:  # else the last run was stopped
            owners = RC.owner_folders(listing, current.select("id", "status", "full_name"))
            planned = sync_actions(current, listing, owners, self.published.read())
            names = current.select(F.col("id").alias("employee_id"), "full_name")
            self.actions.publish(planned.join(names, "employee_id"))
        number, actions = self.actions.latest(), self.actions.read()

        if self.published.meta()["actions"] < number:
            wanted = actions.where("action = 'publish'")
            found = wanted.join(contents.select(F.col("id").alias("file_id"), "content"), "file_id", "left")
            self.missing.publish(found.where("content IS NULL").select("employee_id", "file_id"))
            # The manifest makes Spark write the objects; only written photos count.
            written = publish_objects(found.where("content IS NOT NULL"), self.bucket, self.url_prefix).select("employee_id").distinct()
            rows = publish_rows(wanted.join(written, "employee_id", "left_semi"), self.url_prefix)
            self.published.publish(M.upsert_by_key(self.published.read(), rows, "employee_id"), {"actions": number})
        self.listing.publish(listing_after(listing, actions), {"actions": number})


def listing_after(listing: DataFrame, actions: DataFrame) -> DataFrame:
    """The listing once folders are created and moved.  A new folder has no id
    until the store lists it."""
    moved = actions.where("action = 'archive'").select(F.col("folder_id").alias("id"), F.lit(True).alias("__moved")).distinct()
    kept = listing.join(moved, "id", "left").withColumn(
        "parents", F.when(F.col("__moved"), F.array(F.lit(ARCHIVE_ROOT))).otherwise(F.col("parents"))).select(*listing.columns)
    tag = listing.schema["properties"].dataType
    created = actions.where("action = 'create_folder'").select(
        F.col("full_name").alias("name"), F.lit(RC.FOLDER_MIME).alias("mimeType"),
        F.struct(F.col("employee_id").cast("string").alias("user_id")).cast(tag).alias("properties"),
        F.array(F.lit(ACTIVE_ROOT)).alias("parents"), F.lit(False).alias("trashed"))
    return kept.unionByName(created, allowMissingColumns=True)


def listed_entries(listing: DataFrame) -> DataFrame:
    """The listing as plain columns."""
    return listing.select(F.col("id").alias("file_id"), "name", F.col("mimeType").alias("mime_type"),
                          F.col("properties.user_id").alias("user_id"), "parents", "trashed")
