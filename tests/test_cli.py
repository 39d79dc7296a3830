"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from martwright.cli import build_parser, main
from martwright.jobs import JOBS
from martwright.model import D_CUSTOMER
from martwright.sources.tables import Tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("martwright.cli.build_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_load_job_accepts_directories_and_load_time(spark, sample_dir, output_dir):
    dir_args = ["--input-dir", sample_dir, "--output-dir", output_dir]
    main(["merge_customer_dimension", *dir_args, "--load-time", "2025-02-03T04:05"])
    customers_df = Tables(spark, output_dir)[D_CUSTOMER]
    assert (
        customers_df.selectExpr("string(max(load_dttm))").first()[0]
        == "2025-02-03 04:05:00"
    )


def test_report_prints_to_stdout_or_writes_to_result_dir(
    spark, sample_dir, output_dir, capsys
):
    report_args = [
        "top_craftsmen_by_type",
        "--warehouse-dir",
        sample_dir,
        "--places",
        "1",
    ]
    main(report_args)
    assert "money_share" in capsys.readouterr().out
    main([*report_args, "--result-dir", output_dir])
    assert spark.read.parquet(output_dir).selectExpr("max(place)").first()[0] == 1


def test_report_cleans_up_scratch_directory(spark, sample_dir, output_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    main(
        [
            "top_craftsmen_by_type",
            "--warehouse-dir",
            sample_dir,
            "--result-dir",
            output_dir,
        ]
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
