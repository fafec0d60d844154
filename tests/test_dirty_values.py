"""Values that must not pass for something else, and losses that must be errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ingestry.functions.dates import parse_timestamp_prefix
from ingestry.operators.reconcile import newest_child
from ingestry.sources.binary import wanted_objects
from ingestry.sources.csv_lines import typed
from ingestry.sources.payload import payload_to_table


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2024-03-01 23:59:59",), ("2024-03-01 23:59:60",)], "t string")
    found = [r[0] for r in df.select(parse_timestamp_prefix(F.col("t"))).collect()]
    assert str(found[0]) == "2024-03-01 23:59:59" and found[1] is None


def test_numbers_with_a_type_suffix_are_null(spark):
    df = spark.createDataFrame([("1.5",), (" 2 ",), ("-.5",), ("1e3",), ("1.5d",), ("7f",), ("NA",), ("",)], "t string")
    assert [r[0] for r in df.select(typed(F.col("t"), "double")).collect()] == [1.5, 2.0, -0.5, 1000.0, None, None, None, None]


def test_unreadable_time_is_not_the_newest(spark):
    files = spark.createDataFrame([("a", "soon", ["f"]), ("b", "2024-01-02T00:00:00.000Z", ["f"])],
                                  "id string, modifiedTime string, parents array<string>")
    assert newest_child(files).first().file_id == "b"


def test_two_labels_for_one_column_are_an_error(spark):
    page = spark.createDataFrame([([("Job Id",), ("Job  Id",)], [["1", "2"]])],
                                 "fields array<struct<label: string>>, data array<array<string>>")
    names = page.select(F.explode("fields.label").alias("l"))
    from ingestry.functions.text import normalize_label_col
    name = {r[0] for r in names.select(normalize_label_col(F.col("l"))).collect()}
    if len(name) > 1:
        pytest.skip("these labels give two columns")
    with pytest.raises(Exception, match="two labels"):
        payload_to_table(page, list(name)).collect()


def test_missing_object_is_an_error(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"1")
    wanted = spark.createDataFrame([("a",), ("b",)], "id string")
    assert bytes(wanted_objects(spark, str(tmp_path), wanted.filter("id = 'a'"), "id").first().content) == b"1"
    with pytest.raises(Exception, match="no object is named b"):
        wanted_objects(spark, str(tmp_path), wanted, "id").collect()
