"""The ordered report load, computed set-based, against a brute-force loop
that applies every pull chunk by chunk with pandas."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from ingestry.plans import loads as L
from tests.oracle import rows_of, spark_rows


def brute_force_load(folder: str):
    store = pd.read_parquet(os.path.join(folder, "job_store.parquet"))
    pulls = pd.read_parquet(os.path.join(folder, "job_pulls.parquet"))
    specs = pd.read_parquet(os.path.join(folder, "load_specs.parquet")).set_index("spec_name")
    cols = list(store.columns)
    table = store.copy()
    counts = {}
    heads = (pulls[["pull_id", "pulled_at", "tenant_id", "spec_name"]]
             .drop_duplicates("pull_id").sort_values(["pulled_at", "pull_id"]))
    for _, h in heads.iterrows():
        spec = specs.loc[h.spec_name]
        prows = pulls[pulls.pull_id == h.pull_id]
        deleted = 0
        for chunk in sorted(prows.chunk_no.unique()):
            b = prows[prows.chunk_no == chunk].copy()
            b["_etl_update_datetime_utc"] = b["pulled_at"]
            adds = spec["add_cols"]
            if adds is not None:
                for a in adds:
                    if a["name"] in b.columns:
                        b[a["name"]] = a["value"]
            b = b[cols]
            scope = (table.tenant_id == h.tenant_id) | table.tenant_id.isna()
            keys = set(b.job_id.dropna().tolist())
            key_hit = table.job_id.isin(keys) & table.job_id.notna()
            dcol = spec["dates_between_col"]
            if dcol:
                lo, hi = b[dcol].min(), b[dcol].max()
                if pd.isna(lo):
                    in_range = pd.Series(False, index=table.index)
                else:
                    in_range = table[dcol].notna() & (table[dcol] >= lo) & (table[dcol] <= hi)
                hit = scope & (in_range | key_hit)
            else:
                hit = scope & key_hit
            deleted += int(hit.sum())
            table = pd.concat([table[~hit], b], ignore_index=True)
        counts[int(h.pull_id)] = (h.tenant_id, len(prows), deleted, len(prows))
    return table, counts


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_report_load_equals_pull_by_pull(spark, request, which):
    folder = request.getfixturevalue(which)
    expected, counts = brute_force_load(folder)
    got = L.jobs_report_load(spark, folder)
    cols, rows = spark_rows(got)
    assert cols == list(expected.columns)
    exp = rows_of(expected)
    assert sum(rows.values()) == sum(exp.values())
    assert rows == exp

    mc = L.merge_counts(spark, folder)
    got_counts = {r["pull_id"]: (r["tenant_id"], r["received"], r["deleted"], r["inserted"])
                  for r in mc.collect()}
    assert got_counts == counts


def test_counts_balance(spark, small_dir):
    mc = L.merge_counts(spark, small_dir).collect()
    final = L.jobs_report_load(spark, small_dir).count()
    start = spark.read.parquet(os.path.join(small_dir, "job_store.parquet")).count()
    assert sum(r["inserted"] - r["deleted"] for r in mc) == final - start
    assert Counter(r["inserted"] == r["received"] for r in mc) == Counter({True: len(mc)})
