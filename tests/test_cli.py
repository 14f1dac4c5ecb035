"""The command line lists jobs and runs one into a folder."""

import os

import pytest

from cartwright.__main__ import batch_jobs, main


def test_list_and_run(spark, sf0001, scratch_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "category_sales_report" in listed and "backfill_category_report" in listed
    assert set(listed) == set(batch_jobs())
    out = os.path.join(scratch_dir, "report")
    assert main(["run", "category_sales_report", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["salesCount", "productCategory"]
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", sf0001, "--out", out + "2"])
