"""Compaction of parts with different layouts, and lateness by arrival position."""

import pytest
from mulewatch.sources.compact import compact


def test_parts_of_other_layouts_take_the_first_parts_types(spark, tmp_path):
    parts, out = str(tmp_path / "parts"), str(tmp_path / "out")
    for i, (rows, schema) in enumerate([([("a", "7", 1.5), ("a", "7", 1.5)], "id string, code string, amount double"),
                                        ([("b", 8, 2)], "id string, code long, amount int"),
                                        ([("c",)], "id string")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{parts}/{i}")
    want = [("a", "7", 1.5), ("a", "7", 1.5), ("b", "8", 2.0), ("c", None, None)]
    first = compact(spark, f"{parts}/*", out, files_per_batch=2)
    assert sorted(map(tuple, first.collect()), key=str) == want
    files = sorted(first.inputFiles())
    assert sorted(compact(spark, f"{parts}/*", out, files_per_batch=2).inputFiles()) == files


def test_value_that_does_not_fit_stops_compaction(spark, tmp_path):
    spark.createDataFrame([(1.5,)], "amount double").write.parquet(str(tmp_path / "parts/0"))
    spark.createDataFrame([("many",)], "amount string").write.parquet(str(tmp_path / "parts/1"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        compact(spark, str(tmp_path / "parts/*"), str(tmp_path / "out"))
