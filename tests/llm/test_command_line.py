"""Tests for the text job CLI."""

import pytest

from farehouse.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)


def test_job_writes_one_row_per_document(spark, data_dir, duck, tmp_path):
    main(["license-notices", "--data", data_dir, "--output", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(
        duck.table("documents")
    )
