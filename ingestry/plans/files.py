"""Staff photo sync: compare employees with the file store listing, work
out folders to create, photos to publish and folders to archive, and keep
the published-files table current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.operators import merge as M
from ingestry.operators import reconcile as RC
from ingestry.plans.employees import CURRENT_SQL, PHOTO_URL_PREFIX, current_employees, employees
from ingestry.session import work_dir
from ingestry.sinks.versioned import VersionedTable
from ingestry.sources.tables import read_table

# The two fixed roots of the staff photo store: active staff and archive.
ACTIVE_ROOT = "0AhQzActiveStaffRootFolderA1"
ARCHIVE_ROOT = "0AhQzFormerStaffRootFolderB2"


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_files")


def published(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_files")


def file_listing_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The listing without trashed entries: owner tag as a column, first
    parent only."""
    d = listing(spark, folder).where(~F.col("trashed"))
    return d.select("id", "name", "mimeType", "createdTime", "modifiedTime",
                    F.col("properties.user_id").alias("properties_user_id"),
                    F.get("parents", 0).alias("parent"), "size")


FILE_LISTING_FLATTEN_SQL = """
SELECT id, name, mimeType, createdTime, modifiedTime, properties.user_id properties_user_id,
  parents[1] parent, size FROM drive_files WHERE NOT trashed
"""


def newest_file_per_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently modified entry in every folder of the listing."""
    d = RC.distinct_listing(listing(spark, folder))
    folders = d.where(F.col("mimeType") == RC.FOLDER_MIME).select(F.col("id").alias("folder_id"))
    return RC.newest_child(d).join(folders, "folder_id", "left_semi")


LISTING_SQL = """
df AS (SELECT DISTINCT * FROM drive_files),
fo AS (SELECT properties.user_id uid, min(id) folder_id FROM df
       WHERE mimeType = 'application/vnd.folder' AND properties.user_id IS NOT NULL GROUP BY 1),
ch AS (SELECT unnest(parents) parent, id, name, mimeType, modifiedTime,
         CAST(modifiedTime AS TIMESTAMPTZ) m FROM df),
nw AS (SELECT parent folder_id, id file_id, m modified FROM ch
       QUALIFY row_number() OVER (PARTITION BY parent ORDER BY m DESC, id) = 1)
"""

NEWEST_FILE_PER_FOLDER_SQL = f"""
WITH {LISTING_SQL}
SELECT * FROM nw WHERE folder_id IN (SELECT id FROM df WHERE mimeType = 'application/vnd.folder')
"""


def employee_folders(spark: SparkSession, folder: str):
    """(current employees, listing, their folders)."""
    cur = current_employees(employees(spark, folder))
    d = RC.distinct_listing(listing(spark, folder))
    ef = RC.owner_folders(d, cur.select("id", "status", "full_name"))
    return cur, d, ef


def owner_files(spark: SparkSession, folder: str) -> DataFrame:
    """The entries inside each employee's photo folder."""
    ids = employees(spark, folder).select("id").distinct()
    d = RC.distinct_listing(listing(spark, folder))
    ef = RC.owner_folders(d, ids)
    kids = (RC.children(d).groupBy(F.col("parent").alias("folder_id"), F.col("id").alias("file_id"))
            .agg(F.min(F.struct("name", "mimeType", "modifiedTime")).alias("__e")))
    j = ef.withColumnRenamed("id", "employee_id").join(kids, "folder_id")
    return j.select("employee_id", "folder_id", "file_id",
                    "__e.name", "__e.mimeType", "__e.modifiedTime")


OWNER_FILES_SQL = f"""
WITH {LISTING_SQL},
ids AS (SELECT DISTINCT id FROM hr_employees),
ef AS (SELECT ids.id employee_id, fo.folder_id FROM ids JOIN fo ON fo.uid = CAST(ids.id AS VARCHAR)),
k AS (SELECT parent, id, min(struct_pack(name := name, mimeType := mimeType, modifiedTime := modifiedTime)) e
      FROM ch GROUP BY parent, id)
SELECT employee_id, folder_id, k.id file_id, e.name, e.mimeType, e.modifiedTime
FROM ef JOIN k ON k.parent = ef.folder_id
"""


def missing_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Active employees without a photo folder tagged with their id."""
    cur, _, ef = employee_folders(spark, folder)
    active = cur.where(F.col("status") == "Active")
    return (active.join(ef.select("id"), "id", "left_anti")
            .select(F.col("id").alias("employee_id"), "full_name"))


MISSING_FOLDERS_SQL = f"""
WITH {CURRENT_SQL}, {LISTING_SQL}
SELECT id employee_id, full_name FROM cur
WHERE status = 'Active' AND CAST(id AS VARCHAR) NOT IN (SELECT uid FROM fo)
"""


def changed_file_rows(cur: DataFrame, d: DataFrame, ef: DataFrame, pub: DataFrame) -> DataFrame:
    active = ef.where(F.col("status") == "Active")
    newest = RC.newest_child(d)
    j = active.join(newest, "folder_id")
    p = pub.select(F.col("employee_id").alias("id"), "updated_on")
    j = j.join(p, "id", "left")
    stale = F.col("updated_on").isNull() | (F.col("updated_on") < F.col("modified"))
    return j.where(stale).select(F.col("id").alias("employee_id"), "file_id",
                                 F.col("modified").alias("file_modified"), "folder_id")


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Active employees whose newest folder file was never published or
    changed after its last publication."""
    cur, d, ef = employee_folders(spark, folder)
    return changed_file_rows(cur, d, ef, published(spark, folder)).drop("folder_id")


CHANGED_FILES_SQL = f"""
WITH {CURRENT_SQL}, {LISTING_SQL}
SELECT c.id employee_id, nw.file_id, nw.modified file_modified
FROM cur c JOIN fo ON fo.uid = CAST(c.id AS VARCHAR)
JOIN nw ON nw.folder_id = fo.folder_id
LEFT JOIN published_files p ON p.employee_id = c.id
WHERE c.status = 'Active' AND (p.updated_on IS NULL OR p.updated_on < nw.modified)
"""


def archive_rows(cur: DataFrame, d: DataFrame) -> DataFrame:
    gone = cur.where(F.col("status") == "Terminated").select("id")
    return (RC.folders_under(d, gone, ACTIVE_ROOT)
            .select(F.col("id").alias("employee_id"), "folder_id",
                    F.lit(ARCHIVE_ROOT).alias("target_parent")))


def folders_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Folders of terminated employees still under the active root, with
    the archive root they move to."""
    cur, d, _ = employee_folders(spark, folder)
    return archive_rows(cur, d)


FOLDERS_TO_ARCHIVE_SQL = f"""
WITH {CURRENT_SQL}, {LISTING_SQL}
SELECT c.id employee_id, min(d.id) folder_id, '{ARCHIVE_ROOT}' target_parent
FROM cur c JOIN df d ON d.properties.user_id = CAST(c.id AS VARCHAR)
WHERE c.status = 'Terminated' AND d.mimeType = 'application/vnd.folder'
  AND list_contains(d.parents, '{ACTIVE_ROOT}')
GROUP BY c.id
"""


def sync_actions(cur: DataFrame, d: DataFrame, ef: DataFrame, pub: DataFrame) -> DataFrame:
    create = (cur.where(F.col("status") == "Active").join(ef.select("id"), "id", "left_anti")
              .select(F.lit("create_folder").alias("action"), F.col("id").alias("employee_id"),
                      F.lit(None).cast("string").alias("folder_id"),
                      F.lit(None).cast("string").alias("file_id"),
                      F.lit(None).cast("timestamp").alias("file_modified")))
    publish = changed_file_rows(cur, d, ef, pub).select(
        F.lit("publish").alias("action"), "employee_id", "folder_id", "file_id", "file_modified")
    archive = archive_rows(cur, d).select(
        F.lit("archive").alias("action"), "employee_id", "folder_id",
        F.lit(None).cast("string").alias("file_id"),
        F.lit(None).cast("timestamp").alias("file_modified"))
    return create.unionByName(publish).unionByName(archive)


def file_sync_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Folders to create, photos to publish and folders to archive, one
    action row each."""
    cur, d, ef = employee_folders(spark, folder)
    return sync_actions(cur, d, ef, published(spark, folder))


FILE_SYNC_ACTIONS_SQL = f"""
WITH {CURRENT_SQL}, {LISTING_SQL},
ef AS (SELECT c.id, c.status, fo.folder_id FROM cur c JOIN fo ON fo.uid = CAST(c.id AS VARCHAR))
SELECT 'create_folder' action, id employee_id, NULL::VARCHAR folder_id, NULL::VARCHAR file_id,
  NULL::TIMESTAMPTZ file_modified
FROM cur WHERE status = 'Active' AND id NOT IN (SELECT id FROM ef)
UNION ALL
SELECT 'publish', ef.id, ef.folder_id, nw.file_id, nw.modified
FROM ef JOIN nw ON nw.folder_id = ef.folder_id LEFT JOIN published_files p ON p.employee_id = ef.id
WHERE ef.status = 'Active' AND (p.updated_on IS NULL OR p.updated_on < nw.modified)
UNION ALL
SELECT 'archive', c.id, min(d.id), NULL, NULL
FROM cur c JOIN df d ON d.properties.user_id = CAST(c.id AS VARCHAR)
WHERE c.status = 'Terminated' AND d.mimeType = 'application/vnd.folder'
  AND list_contains(d.parents, '{ACTIVE_ROOT}')
GROUP BY c.id
"""


def publish_rows(actions: DataFrame, prefix: str = PHOTO_URL_PREFIX) -> DataFrame:
    """published_files rows for the publish actions."""
    return (actions.where(F.col("action") == "publish")
            .select("employee_id", F.col("file_id").alias("drive_id"),
                    F.concat(F.lit(prefix), F.col("employee_id").cast("string"),
                             F.lit(".jpg")).alias("avatar_url"),
                    F.col("file_modified").alias("updated_on")))


def published_files_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """published_files with each newly published employee's row replaced;
    the table is published whole as a new version."""
    cur, d, ef = employee_folders(spark, folder)
    pub = published(spark, folder)
    rows = publish_rows(sync_actions(cur, d, ef, pub))
    table = VersionedTable(spark, work_dir(spark, "published_files"))
    table.publish(M.upsert_by_key(pub, rows, "employee_id"))
    return table.read()


PUBLISHED_FILES_REFRESH_SQL = f"""
WITH {CURRENT_SQL}, {LISTING_SQL},
b AS (SELECT c.id employee_id, nw.file_id drive_id,
        '{PHOTO_URL_PREFIX}' || c.id || '.jpg' avatar_url, nw.modified updated_on
      FROM cur c JOIN fo ON fo.uid = CAST(c.id AS VARCHAR)
      JOIN nw ON nw.folder_id = fo.folder_id
      LEFT JOIN published_files p ON p.employee_id = c.id
      WHERE c.status = 'Active' AND (p.updated_on IS NULL OR p.updated_on < nw.modified))
SELECT * FROM published_files WHERE employee_id NOT IN (SELECT employee_id FROM b)
UNION ALL SELECT * FROM b
"""


def update_on_conflict(spark: SparkSession, folder: str) -> DataFrame:
    """published_files updated in place from the changed files: matched
    rows take the new file and time and keep their URL; new employees are
    inserted."""
    cur, d, ef = employee_folders(spark, folder)
    batch = changed_file_rows(cur, d, ef, published(spark, folder)).select(
        "employee_id", F.col("file_id").alias("drive_id"), F.col("file_modified").alias("updated_on"))
    return M.update_on_conflict(published(spark, folder), batch, "employee_id")


UPDATE_ON_CONFLICT_SQL = f"""
WITH {CURRENT_SQL}, {LISTING_SQL},
b AS (SELECT c.id employee_id, nw.file_id, nw.modified file_modified
      FROM cur c JOIN fo ON fo.uid = CAST(c.id AS VARCHAR)
      JOIN nw ON nw.folder_id = fo.folder_id
      LEFT JOIN published_files p ON p.employee_id = c.id
      WHERE c.status = 'Active' AND (p.updated_on IS NULL OR p.updated_on < nw.modified))
SELECT coalesce(p.employee_id, b.employee_id) employee_id,
  CASE WHEN b.employee_id IS NOT NULL THEN b.file_id ELSE p.drive_id END drive_id,
  p.avatar_url,
  CASE WHEN b.employee_id IS NOT NULL THEN b.file_modified ELSE p.updated_on END updated_on
FROM published_files p FULL OUTER JOIN b ON p.employee_id = b.employee_id
"""


def publish_changed_photos(spark: SparkSession, folder: str, blob_root: str, bucket: str,
                           url_prefix: str = PHOTO_URL_PREFIX) -> DataFrame:
    """Read the bytes of each changed staff photo from the blob store at
    ``blob_root`` (objects named by file id) and write them to ``bucket``
    as ``<employee_id>.jpg``; returns the manifest of written objects."""
    from ingestry.sinks.objects import publish_objects
    from ingestry.sources.binary import wanted_objects

    cur, d, ef = employee_folders(spark, folder)
    changed = changed_file_rows(cur, d, ef, published(spark, folder)).select("employee_id", "file_id")
    objects = wanted_objects(spark, blob_root, changed, "file_id")
    return publish_objects(objects, bucket, url_prefix)
