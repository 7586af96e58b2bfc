"""The report on delivered files against the readers' own tables."""

from __future__ import annotations

from tabmine.plans import landing_jobs


def test_files_without_an_accepted_line_stay(spark, tmp_path):
    rows = [("landing/txn/a.csv", 1, "junk"), ("landing/txn/a.csv", 2, ""), ("landing/cars/b.csv", 1, "Price,Age,KM,FuelType"), ("other/c", 1, "x")]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(f"{tmp_path}/raw_lines.parquet")
    got = {tuple(r) for r in landing_jobs.landing_file_report(spark, str(tmp_path)).collect()}
    assert got == {("landing/txn/a.csv", "txn", 2, 0, 2, 1), ("landing/cars/b.csv", "cars", 1, 0, 0, None)}
