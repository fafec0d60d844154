"""Hand-made merge cases with known outcomes, and the set-based replay
against single merges applied one after another on random small tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ingestry.functions import columns as C
from ingestry.functions import dates as D
from ingestry.functions import text as T
from ingestry.operators import merge as M
from ingestry.plans.loads import save_snapshot
from ingestry.sinks.versioned import VersionedTable

DAY = dt.date(2024, 1, 1)


def d(n):
    return None if n is None else dt.datetime(2024, 1, n)


# Rows a-h of the merge table: (row, id, day, tenant).
TARGET = [("a", 1, 10, "A"), ("b", 2, 11, "A"), ("c", 3, 13, "A"), ("d", 4, 1, "A"),
          ("e", 1, 10, "B"), ("f", 5, 11, None), ("g", 6, None, "A"), ("h", None, 11, "A")]
BATCH = [("new1", 1, 10, "A"), ("new4", 4, 12, "A")]
SCHEMA = "row string, id long, d timestamp_ntz, tenant_id string"


def frames(spark):
    t = spark.createDataFrame([(r, i, d(x), tn) for r, i, x, tn in TARGET], SCHEMA)
    b = spark.createDataFrame([(r, i, d(x), tn) for r, i, x, tn in BATCH], SCHEMA)
    return t, b


def rows(df):
    return sorted(r["row"] for r in df.collect())


def test_key_upsert_for_one_tenant(spark):
    t, b = frames(spark)
    out = M.upsert_by_key(t, b, "id", tenant="A")
    assert rows(out) == ["b", "c", "e", "f", "g", "h", "new1", "new4"]


def test_range_replace_for_one_tenant(spark):
    t, b = frames(spark)
    out = M.replace_date_range(t, b, "d", tenant="A")
    assert rows(out) == ["c", "d", "e", "g", "new1", "new4"]


def test_range_and_keys_for_one_tenant(spark):
    t, b = frames(spark)
    out = M.replace_range_and_keys(t, b, "id", "d", tenant="A")
    assert rows(out) == ["c", "e", "g", "new1", "new4"]


def test_tuple_match_against_value_sets(spark):
    s = "a long, b long"
    t = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)], s)
    b = spark.createDataFrame([(1, 1), (2, 2)], s)
    assert M.upsert_by_composite_key(t, b, ["a", "b"]).count() == 5
    assert sorted(M.replace_by_value_sets(t, b, ["a", "b"]).collect()) == sorted(
        spark.createDataFrame([(3, 1), (1, 1), (2, 2)], s).collect())


def test_whole_row_replace_against_update_in_place(spark):
    t = spark.createDataFrame([(1, "x", "y")], "id long, a string, b string")
    b = spark.createDataFrame([(1, None)], "id long, a string")
    shared = C.conform_to_schema(b, t.schema)
    assert [tuple(r) for r in M.upsert_by_key(t, shared, "id").collect()] == [(1, None, None)]
    assert [tuple(r) for r in M.update_on_conflict(t, b, "id").collect()] == [(1, None, "y")]


def test_strict_conform_rejects_missing_columns(spark):
    t = spark.createDataFrame([(1, "x", "y")], "id long, a string, b string")
    b = spark.createDataFrame([(1, None)], "id long, a string")
    with pytest.raises(ValueError):
        C.conform_to_schema(b, t.schema, mode="strict")


def test_conform_casts_by_name(spark):
    t = spark.createDataFrame([(1, 2.5)], "n long, v double")
    b = spark.createDataFrame([("1.0", "7"), ("2.6", None)], "n string, v string")
    got = [tuple(r) for r in C.conform_to_schema(b.select("v", "n"), t.schema).collect()]
    assert got == [(1, 7.0), (3, None)]


def test_daily_snapshot_keeps_one_copy_per_eastern_day(spark):
    src = spark.createDataFrame([(1, "A")], "id long, tenant_id string")
    daily = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    save_snapshot(src, daily, "2024-03-15 02:00:00", "w")
    save_snapshot(src, daily, "2024-03-15 03:00:00", "w")
    got = spark.read.parquet(daily).collect()
    assert len(got) == 1 and got[0]["_snapshot_report_date"] == dt.date(2024, 3, 14)
    appended = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    save_snapshot(src, appended, "2024-03-15 02:00:00", "w", daily=False)
    save_snapshot(src, appended, "2024-03-15 03:00:00", "w", daily=False)
    assert spark.read.parquet(appended).count() == 2


def test_bootstrap_creates_missing_table_and_resets(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="boot-"), "t")
    table = VersionedTable(spark, root)
    first = spark.createDataFrame([(1,), (None,)], "id long")
    assert table.bootstrap_or_reset(first)
    assert table.read().count() == 2
    assert not table.bootstrap_or_reset(spark.createDataFrame([(5,)], "id long"))
    assert table.bootstrap_or_reset(spark.createDataFrame([(5,)], "id long"), reset=True)
    assert [r[0] for r in table.read().collect()] == [5]
    with pytest.raises(FileNotFoundError):
        table.read(version=1)


def test_daily_snapshot_without_rows_replaces_the_day(spark, tmp_path):
    src = spark.createDataFrame([(1,)], "id long")
    path = str(tmp_path / "t")
    save_snapshot(src.limit(0), path, "2024-03-14 12:00:00", "w")
    assert spark.read.parquet(path).count() == 0
    save_snapshot(src, path, "2024-03-15 12:00:00", "w")
    save_snapshot(src, path, "2024-03-16 12:00:00", "w")
    save_snapshot(src.limit(0), path, "2024-03-16 14:00:00", "w")
    assert [r["_snapshot_report_date"] for r in spark.read.parquet(path).collect()] == [dt.date(2024, 3, 15)]


def test_upsert_twice_equals_once(spark):
    t, b = frames(spark)
    b = b.where(F.col("id").isNotNull()).distinct()
    once = M.upsert_by_key(t, b, "id", tenant="A")
    twice = M.upsert_by_key(once, b, "id", tenant="A")
    assert Counter(once.collect()) == Counter(twice.collect())


def test_date_range_chunks(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2024, 1, 1)),
                                (dt.date(2024, 1, 1), dt.date(2024, 1, 21))], "s date, e date")
    got = df.select(F.inline(D.split_date_range(F.col("s"), F.col("e")))).collect()
    first = [r for r in got if r["chunk_from"].year == 2023]
    assert len(first) == 10
    assert (first[0]["chunk_from"], first[0]["chunk_to"]) == (dt.date(2023, 1, 1), dt.date(2023, 2, 6))
    assert (first[-1]["chunk_from"], first[-1]["chunk_to"]) == (dt.date(2023, 11, 30), dt.date(2024, 1, 1))
    short = [r for r in got if r["chunk_from"].year == 2024]
    assert len(short) == 7 and all((r["chunk_to"] - r["chunk_from"]).days == 2 for r in short)
    days = set()
    for r in short:
        for k in range((r["chunk_to"] - r["chunk_from"]).days + 1):
            day = r["chunk_from"] + dt.timedelta(days=k)
            assert day not in days
            days.add(day)
    assert len(days) == 21


def test_named_periods(spark):
    got = {r["name"]: (r["start"], r["end"]) for r in spark.range(1).select(
        F.inline(D.named_periods(F.lit("2024-03-14").cast("date")))).collect()}
    assert got["WTD"][0] == dt.date(2024, 3, 11)
    assert got["LWK"] == (dt.date(2024, 3, 4), dt.date(2024, 3, 10))
    assert got["MTD"][0] == dt.date(2024, 3, 1)
    assert got["MTH"] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert got["YTD"][0] == dt.date(2024, 1, 1)
    assert got["L30"][0] == dt.date(2024, 2, 13)
    assert got["L90"][0] == dt.date(2023, 12, 15)


def test_name_rules(spark):
    assert [C.prefixed_name(n) for n in ("total", "total_costs", "total_hours")] == [
        "jobs_total", "jobs_total_costs", "total_hours"]
    assert T.snake_name(" Hours (Total) ") == "hours_total"
    df = spark.createDataFrame([("a\tb\r\nc d",), (" x\u0000 ",)], "s string")
    assert [r[0] for r in T.strip_control_chars_df(df).collect()] == ["abc d", " x "]


def _random_case(rng):
    tenants = ["A", "B", None]
    target = [(f"t{i}", rng.choice([1, 2, 3, 4, None]), rng.choice([None] + list(range(1, 9))),
               rng.choice(tenants)) for i in range(rng.randint(3, 12))]
    batches = []
    for m in range(3):
        kind = rng.choice(["upsert_by_key", "replace_date_range", "replace_range_and_keys"])
        tenant = rng.choice(["A", "B"])
        rows = [(f"b{m}_{i}", rng.choice([1, 2, 3, 4, None]),
                 rng.choice([None] + list(range(1, 9))), tenant) for i in range(rng.randint(1, 4))]
        batches.append((kind, tenant, rows))
    return target, batches
