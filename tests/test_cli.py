"""The command line runs any job by name and writes its result."""

from __future__ import annotations

from shelfmark.__main__ import jobs, main
from shelfmark.plans import reports


def test_every_job_is_listed():
    names = set(jobs())
    assert {"catalogue_search", "loan_history", "validate_library", "remove_members", "stream_record_returns"} <= names
    assert "read_table" not in names and "build_session" not in names


def test_runs_a_report_and_writes_it(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    assert main(["loan_history", root, "--out", f"{scratch}/history"]) == 0
    written = spark.read.parquet(f"{scratch}/history")
    assert written.count() == reports.loan_history(spark, root).count()


def test_passes_the_snapshot_folder_to_jobs_that_change_data(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    assert main(["update_member_details", root, "--snapshot", f"{scratch}/snap", "--show", "1"]) == 0
    assert spark.read.parquet(f"{scratch}/snap/members.parquet").count() > 0


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "catalogue_search" in capsys.readouterr().out
