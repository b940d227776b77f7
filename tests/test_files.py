"""Written files."""

from __future__ import annotations

from civiq.session import scratch_path
from civiq.sources import files


def test_csv_files_stay_small(spark):
    rows = spark.range(250_000).selectExpr("id", "'a\\nb' text").coalesce(1)
    path = files.write_csv(rows, scratch_path(spark, "test-csv"))
    back = files.read_csv_typed(spark, path, rows.schema)
    assert len(back.inputFiles()) == 3
    assert back.selectExpr("count(distinct id)", "count(*)", "min(text)", "max(text)").first()[:] == (250_000, 250_000, "a\nb", "a\nb")
