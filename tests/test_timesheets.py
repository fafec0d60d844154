"""Time entry and CSV export queries: DuckDB statements where SQL can say
it, and a brute-force parse with Python's csv module otherwise."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest

from ingestry.plans import timesheets as TS
from tests.oracle import assert_same, spark_rows

CASES = [
    (TS.time_entries_explode, TS.TIME_ENTRIES_EXPLODE_SQL),
    (TS.hours_by_cost_center, TS.HOURS_BY_COST_CENTER_SQL),
    (TS.timesheet_hours_by_period, TS.TIMESHEET_HOURS_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), sql, folder)


def _lines(folder):
    df = pd.read_parquet(os.path.join(folder, "time_summary_lines.parquet"))
    return df.sort_values(["report_id", "line_no"])


def _fields(line, skip_blanks=True):
    """Split one CSV record: commas outside double quotes, quotes removed
    ("" inside quotes is one quote); line breaks are field content."""
    out, cur, quoted, i, start = [], [], False, 0, True
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == ",":
            out.append("".join(cur))
            cur, start = [], True
        elif ch == " " and start and skip_blanks:
            pass
        elif ch == '"' and start:
            quoted, start = True, False
        else:
            cur.append(ch)
            start = False
        i += 1
    out.append("".join(cur))
    return out


def _snake(name):
    return name.strip(" ").lower().replace(" ", "_").replace("(", "").replace(")", "")


def _typed(v, typ):
    if v is None or v in ("", "NA"):
        return None
    v2 = v.strip(" ")
    try:
        if typ == "bigint":
            return int(v2) if v2.lstrip("+-").isdigit() else None
        if typ == "double":
            return float(v2)
        if typ == "date":
            return dt.datetime.strptime(v2, "%Y-%m-%d") if len(v2) == 10 else None
    except ValueError:
        return None
    return v


def brute_parse(folder):
    out = []
    for rid, g in _lines(folder).groupby("report_id"):
        g = g.drop_duplicates(["line_no"])
        header, names = None, None
        for ln, line in zip(g.line_no, g.line):
            if header is None:
                if line.strip() == "":
                    continue
                header = ln
                names = [_snake(n) for n in _fields(line)]
                continue
            if line.strip() == "":
                continue
            vals = _fields(line)
            row = {"report_id": int(rid), "line_no": int(ln)}
            for name, typ in TS.SUMMARY_COLUMNS.items():
                v = vals[names.index(name)] if name in names and names.index(name) < len(vals) else None
                row[name] = _typed(v, typ)
            out.append(row)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_csv_parse_matches_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = pd.read_parquet(os.path.join(folder, "time_summary_lines.parquet"))
    expected = brute_parse(folder)
    # repeated (report_id, line_no) rows are copies: each copy is a row
    mult = Counter(zip(lines.report_id, lines.line_no))
    exp = Counter()
    for r in expected:
        exp[tuple(r.values())] += mult[(r["report_id"], r["line_no"])]
    cols, got = spark_rows(TS.csv_report_parse(spark, folder))
    assert cols == ["report_id", "line_no"] + list(TS.SUMMARY_COLUMNS)
    assert got == Counter({tuple(_n(v) for v in k): n for k, n in exp.items()})


def _n(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def test_column_name_styles(spark, odd_dir):
    got = {(r["report_id"], r["position"]): r for r in TS.column_name_clean(spark, odd_dir).collect()}
    for rid, g in _lines(odd_dir).groupby("report_id"):
        first = next(line for line in g.line if line.strip() != "")
        for i, raw in enumerate(_fields(first, skip_blanks=False), start=1):
            r = got[(rid, i)]
            assert r["trimmed"] == raw.strip(" ")
            assert r["lowered"] == raw.lower()
            assert r["dotted"] == raw.strip(" ").replace(".", "_")
            assert r["snake"] == _snake(raw)
    assert any(r["snake"] == "hours_total" for r in got.values())


def test_time_summary_load_replaces_ranges(spark, odd_dir):
    parsed = pd.DataFrame(brute_parse(odd_dir))
    lines = pd.read_parquet(os.path.join(odd_dir, "time_summary_lines.parquet"))
    mult = Counter(zip(lines.report_id, lines.line_no))
    parsed = parsed.loc[parsed.index.repeat([mult[(a, b)] for a, b in zip(parsed.report_id, parsed.line_no)])]
    table = parsed.iloc[0:0]
    for rid in sorted(parsed.report_id.unique()):
        b = parsed[parsed.report_id == rid]
        lo, hi = b["date"].min(), b["date"].max()
        if pd.notna(lo):
            keep = ~(table["date"].notna() & (table["date"] >= lo) & (table["date"] <= hi))
            table = table[keep]
        table = pd.concat([table, b])
    cols = list(TS.SUMMARY_COLUMNS)
    exp = Counter(tuple(_n(None if pd.isna(v) else v) for v in row)
                  for row in table[cols].astype(object).itertuples(index=False, name=None))
    got_cols, got = spark_rows(TS.time_summary_load(spark, odd_dir))
    assert got_cols == cols
    got = Counter({tuple(_n(v) for v in k): n for k, n in got.items()})
    assert got == exp
