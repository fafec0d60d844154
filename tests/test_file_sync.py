"""A photo sync does what its actions say, once, and finishes after a stop."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ingestry.plans.employees import current_employees, employees
from ingestry.plans.file_sync import PhotoSync, listed_entries
from ingestry.plans.files import ACTIVE_ROOT, ARCHIVE_ROOT, file_sync_actions, listing, published


def rows(df):
    return Counter((r.file_id, r.name, r.mime_type, r.user_id, tuple(r.parents) if r.parents is not None else None, r.trashed) for r in df.collect())


def test_sync_after_a_stop_and_again(spark, odd_dir, tmp_path, monkeypatch):
    staff, files = employees(spark, odd_dir), listing(spark, odd_dir)
    actions = file_sync_actions(spark, odd_dir).collect()
    names = {r.id: r.full_name for r in current_employees(staff).collect()}
    moved = {a.folder_id for a in actions if a.action == "archive"}
    distinct = files.distinct().collect()
    want = Counter((r.id, r.name, r.mimeType, r.properties and r.properties.user_id,
                    (ARCHIVE_ROOT,) if r.id in moved else r.parents and tuple(r.parents), r.trashed) for r in distinct)
    want += Counter((None, names[a.employee_id], "application/vnd.folder", str(a.employee_id), (ACTIVE_ROOT,), False)
                    for a in actions if a.action == "create_folder")

    photos = sorted((a.employee_id, a.file_id) for a in actions if a.action == "publish")
    assert moved and len(photos) > 1 and None in {row[0] for row in want}
    lost = photos[0][1]  # this photo has no content
    contents = files.select("id", F.encode("id", "UTF-8").alias("content")).distinct().where(F.col("id") != lost)
    sync = PhotoSync(spark, str(tmp_path / "store"), str(tmp_path / "bucket"))
    sync.start_from(files, published(spark, odd_dir))

    def stopped(*_, **__):
        raise OSError("made up: the run stops here")

    with monkeypatch.context() as m:
        m.setattr(sync.listing, "publish", stopped)
        with pytest.raises(OSError):
            sync.run(staff, contents)
    sync.run(staff, contents)
    assert sync.actions.latest() == 1
    assert rows(listed_entries(sync.listing.read())) == want
    assert {r.file_id for r in sync.missing.read().collect()} == {lost}
    there = [(e, f) for e, f in photos if f != lost]
    assert sorted(x for x in os.listdir(tmp_path / "bucket") if x.endswith(".jpg")) == sorted(f"{e}.jpg" for e, _ in there)
    assert all((tmp_path / "bucket" / f"{e}.jpg").read_bytes() == f.encode() for e, f in there)
    stored = {r.employee_id: r.drive_id for r in sync.published.read().collect()}
    assert all(stored[e] == f for e, f in there)

    sync.run(staff, contents)
    again = {r.action for r in sync.actions.read().collect()}
    assert "create_folder" not in again and rows(listed_entries(sync.listing.read())).total() == want.total()
