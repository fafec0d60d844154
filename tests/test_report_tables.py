"""Report tables loaded from payload pages, against a brute-force pandas
load: decode, type by the same rules, apply pulls in order."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ingestry.functions.text import normalize_label
from ingestry.plans import reports as RP
from ingestry.sinks.versioned import VersionedTable

CTRL = re.compile("[\x00\t\n\r]")
FULL = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$")
DATE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")


def _ts(v):
    if v is None:
        return None
    for rx, s in ((FULL, v[:19]), (DATE, v)):
        m = rx.match(s)
        if m:
            try:
                return dt.datetime(*[int(x) for x in m.groups()])
            except ValueError:
                return None
    return None


def decode(pages):
    out = []
    for p in pages.itertuples():
        names = [normalize_label(f["label"]) for f in p.fields]
        for row in (p.data if p.data is not None else []):
            rec = {"pull_id": p.pull_id, "tenant_id": p.tenant_id}
            for i, n in enumerate(names):
                if n in rec and n != "tenant_id":
                    continue
                v = row[i] if row is not None and i < len(row) else None
                rec[n] = CTRL.sub("", v) if v is not None else None
            out.append(rec)
    return out


def merge_columns(folder):
    """(id column, date column, value columns, constants) of each report."""
    specs = {s["table_name"]: s for s in pd.read_parquet(os.path.join(folder, "load_specs.parquet")).to_dict("records")}
    own = {"estimates": ("estimate_id", "creation_date", [], []), "invoice_items": (None, "scheduled_date", [], []), "audit_trail": (None, "date", [], [])}
    listed = lambda x: [] if x is None or x is pd.NA else list(x)
    for name, s in specs.items():
        own[name] = (s["id_col"] or None, s["dates_between_col"] or None, listed(s["value_cols"]), listed(s["add_cols"]))
    return own


def brute_load(pages, merge):
    """Applies the batches of one report one after another, each to its tenant's
    own rows.  Returns the rows that stay and (received, deleted) per tenant."""
    key, date, values, constants = merge
    pages = pages.assign(first=pages.groupby(["pull_id", "tenant_id"]).received_at.transform("min"))
    tables, counts = {}, {tenant: [0, 0] for tenant in pages.tenant_id}
    for (first, _, tenant), own in pages.sort_values("page_id").groupby(["first", "pull_id", "tenant_id"]):
        batch = decode(own)
        end = (first - pd.Timedelta(days=1)).date()
        for row in batch:
            row.update({a["name"]: a["value"] for a in constants})
            if constants:
                row.update(data_end_date=str(end), data_start_date=str(end.replace(day=1)))
        dates = [x for row in batch if date and (x := _ts(row.get(date)))]
        seen = {c: {row.get(c) for row in batch} - {None, ""} for c in [*values, *([key] if key else [])]}

        def goes(row):
            at = _ts(row.get(date)) if date else None
            return bool(dates and at and min(dates) <= at <= max(dates) or key and row.get(key) in seen[key]
                        or values and all(row.get(c) in seen[c] for c in values))

        before = tables.get(tenant, [])
        kept = [row for row in before if not goes(row)]
        counts[tenant][0] += len(batch)
        counts[tenant][1] += len(before) - len(kept)
        tables[tenant] = kept + batch
    return [row for rows in tables.values() for row in rows], counts


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_counts_of_all_reports_equal_pull_by_pull(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = pd.read_parquet(os.path.join(folder, "report_pages.parquet"))
    merges = merge_columns(folder)
    want = {(name, tenant): (received, deleted, received - deleted) for name, own in pages.groupby("report_name")
            for tenant, (received, deleted) in brute_load(own, merges[name])[1].items()}
    assert len({name for name, _ in want}) == 8
    got = {(r.report_name, r.tenant_id): (r.received, r.deleted, r.stored) for r in RP.report_pages_load(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("report,texts", [("calls", ["customer_name"]), ("technician_performance", ["data_timeframe", "data_start_date", "data_end_date"])])
def test_report_table_equals_pull_by_pull(spark, odd_dir, tmp_path, report, texts):
    pages = pd.read_parquet(os.path.join(odd_dir, "report_pages.parquet"))
    specs = {r["table_name"]: r.asDict() for r in spark.read.parquet(f"{odd_dir}/load_specs.parquet").collect()}
    RP.load_report(spark, RP.pages(spark, odd_dir).where(F.col("report_name") == report), report, RP.report_spec(report, specs), str(tmp_path))
    rows, _ = brute_load(pages[pages.report_name == report], merge_columns(odd_dir)[report])
    want = Counter(tuple(r.get(c) for c in ["tenant_id", *texts]) for r in rows)
    got = VersionedTable(spark, f"{tmp_path}/{report}").read()
    assert Counter(tuple(r) for r in got.select("tenant_id", *texts).collect()) == want


def test_report_without_merge_columns_is_an_error():
    with pytest.raises(ValueError, match="no merge columns"):
        RP.report_spec("calls", {"calls": {"id_col": "", "dates_between_col": None, "value_cols": []}})
