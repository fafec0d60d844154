"""File store reconciliation queries against DuckDB statements."""

from __future__ import annotations

import pytest

from ingestry.plans import files as FS
from tests.oracle import assert_same

CASES = [
    (FS.file_listing_flatten, FS.FILE_LISTING_FLATTEN_SQL),
    (FS.newest_file_per_folder, FS.NEWEST_FILE_PER_FOLDER_SQL),
    (FS.owner_files, FS.OWNER_FILES_SQL),
    (FS.missing_folders, FS.MISSING_FOLDERS_SQL),
    (FS.changed_files, FS.CHANGED_FILES_SQL),
    (FS.folders_to_archive, FS.FOLDERS_TO_ARCHIVE_SQL),
    (FS.file_sync_actions, FS.FILE_SYNC_ACTIONS_SQL),
    (FS.published_files_refresh, FS.PUBLISHED_FILES_REFRESH_SQL),
    (FS.update_on_conflict, FS.UPDATE_ON_CONFLICT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), sql, folder)
