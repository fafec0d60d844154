"""Streams survive stops and restarts: pulls and pages land as files in two
waves, the query is stopped in between, and the result equals the batch
computation.  A micro-batch replayed after a crash is not applied twice."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq
from ingestry.plans.common import pulls, store
from ingestry.plans.loads import batch_rows, jobs_report_load, spec_table
from ingestry.plans.reports import report_payload_cells
from ingestry.streaming.cells import report_cells_stream, run_cells_stream
from ingestry.streaming.ledger import apply_pulls
from ingestry.streaming.pulls import job_ledger, jobs_stream_load, run_pull_stream


def land(table_path, key, keys, out_dir, start):
    """Write the rows of each key value as its own file, in key order, with
    increasing modification times (the order files are picked up)."""
    t = pq.read_table(table_path)
    for i, k in enumerate(keys):
        part = t.filter(pc.equal(t[key], k))
        path = os.path.join(out_dir, f"part-{start + i:06d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def ordered_pulls(folder):
    t = pq.read_table(os.path.join(folder, "job_pulls.parquet"),
                      columns=["pull_id", "pulled_at"]).to_pandas()
    return list(t.drop_duplicates("pull_id").sort_values(["pulled_at", "pull_id"]).pull_id)


def test_pull_stream_restart_equals_batch_load(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="pull-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    order = ordered_pulls(odd_dir)
    half = len(order) // 2
    src = os.path.join(odd_dir, "job_pulls.parquet")
    args = (pulls(spark, odd_dir).schema, store(spark, odd_dir), spec_table(spark, odd_dir),
            os.path.join(work, "table"), os.path.join(work, "ckpt"))
    land(src, "pull_id", order[:half], landing, 0)
    run_pull_stream(spark, landing, *args).awaitTermination()
    land(src, "pull_id", order[half:], landing, half)
    run_pull_stream(spark, landing, *args).awaitTermination()
    got = job_ledger(spark, *args[1:4]).current()
    want = jobs_report_load(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def equal(got, want):
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_stream_over_a_folder_of_part_files_equals_batch_load(spark, small_dir, tmp_path):
    """Part files as Spark writes them, which split pulls and pages."""
    for name in ("job_pulls", "report_pages"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("job_store", "load_specs"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    assert equal(jobs_stream_load(spark, str(tmp_path)), jobs_report_load(spark, small_dir))
    for folder in (str(tmp_path), small_dir):  # part files, and one file
        assert equal(report_cells_stream(spark, folder), report_payload_cells(spark, small_dir))


def test_a_batch_is_taken_up_after_its_last_applied_pull(spark, small_dir, tmp_path):
    p = pulls(spark, small_dir)
    specs, target = spec_table(spark, small_dir), store(spark, small_dir)
    first, second = ordered_pulls(small_dir)[:2]
    ledger = job_ledger(spark, target, specs, str(tmp_path / "table"))
    run = apply_pulls(ledger, ["pulled_at"], lambda rows: batch_rows(rows, specs, target.schema, keep=["spec_name"]))
    run(p.where(p.pull_id == int(first)), 0)
    once = ledger.table.latest()
    run(p.where(p.pull_id == int(first)), 0)
    assert ledger.table.latest() == once
    run(p.where(p.pull_id.isin(int(first), int(second))), 0)
    assert ledger.table.latest() == once + 1
    assert ledger.table.meta()["done"] == [first, second]


def test_cells_stream_restart_equals_batch_decode(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="cells-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    src = os.path.join(odd_dir, "report_pages.parquet")
    ids = sorted(pq.read_table(src, columns=["page_id"]).column(0).to_pylist())
    schema = spark.read.parquet(src).schema
    out, ck = os.path.join(work, "cells"), os.path.join(work, "ckpt")
    land(src, "page_id", ids[::2], landing, 0)
    run_cells_stream(spark, landing, schema, out, ck, max_files_per_trigger=7).awaitTermination()
    land(src, "page_id", ids[1::2], landing, len(ids))
    run_cells_stream(spark, landing, schema, out, ck, max_files_per_trigger=7).awaitTermination()
    got = spark.read.parquet(out)
    want = report_payload_cells(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_job_pulls_of_one_batch_are_one_version(spark, small_dir, tmp_path):
    p, specs, target = pulls(spark, small_dir), spec_table(spark, small_dir), store(spark, small_dir)
    two = [int(x) for x in ordered_pulls(small_dir)[:2]]
    tables = []
    for name, batches in (("together", [two]), ("alone", [two[:1], two[1:]])):
        ledger = job_ledger(spark, target, specs, str(tmp_path / name))
        run = apply_pulls(ledger, ["pulled_at"], lambda rows: batch_rows(rows, specs, target.schema, keep=["spec_name"]))
        for number, ids in enumerate(batches):
            run(p.where(p.pull_id.isin(ids)), number)
        assert len(ledger.table.versions()) == 1 + len(batches)
        tables.append(ledger)
    for arrivals in (1, 2):
        assert equal(tables[0].after(arrivals), tables[1].after(arrivals))
