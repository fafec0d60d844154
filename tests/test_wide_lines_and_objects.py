"""CSV lines with very many commas, and reading chosen objects; all made up."""

from __future__ import annotations

import pytest

from ingestry.sources.binary import wanted_objects
from ingestry.sources.csv_lines import parse_report_lines


def test_commas_of_a_note_do_not_widen_the_plan(spark):
    commas = "," * 30_000
    lines = [(1, 1, " "), (1, 2, "Id, Note"), (1, 3, f'1,"a{commas}b"'), (1, 4, f"2,c{commas}"), (1, 5, "3"),
             (2, 1, "Note,Other,Id"), (2, 2, "d,,4")]
    lines = spark.createDataFrame(lines, "report_id long, line_no int, line string")
    found = parse_report_lines(lines, {"id": "bigint", "note": "string"})
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 3, 1, f"a{commas}b"), (1, 4, 2, "c"), (1, 5, 3, None), (2, 2, 4, "d")]
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_only_wanted_objects_are_opened(spark, tmp_path):
    root = tmp_path / "the store"
    for i in range(20):
        folder = root / f"part {i % 3}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"id-{i}").write_bytes(bytes([i]) * (i + 1))
    times = {path: path.stat().st_atime_ns for path in root.rglob("id-*")}
    wanted = spark.createDataFrame([(f"id-{i}", i) for i in (0, 1, 3, 3)], "object string, content_of long")
    found = wanted_objects(spark, str(root), wanted, "object")
    assert sorted((r.object, r.content_of, r.length, bytes(r.content)) for r in found.collect()) == [
        ("id-0", 0, 1, b"\0"), ("id-1", 1, 2, b"\1" * 2), ("id-3", 3, 4, b"\3" * 4), ("id-3", 3, 4, b"\3" * 4)]
    opened = {path.name for path, before in times.items() if path.stat().st_atime_ns != before}
    assert opened <= {"id-0", "id-1", "id-3"}
    assert wanted_objects(spark, str(root), wanted.limit(0), "object").count() == 0
    with pytest.raises(Exception, match="no object is named"):
        wanted_objects(spark, str(root), spark.createDataFrame([("id-99",)], "object string"), "object").collect()
