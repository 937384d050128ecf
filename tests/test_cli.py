"""The command line runs a job and stores its result."""

from __future__ import annotations

import pytest

from impactlens import cli


def test_cli_lists_jobs_and_writes_result(spark, data_dir, tmp_path):
    jobs = cli.available_jobs()
    assert {"release_comparison", "release_impact", "stream_monthly_activity", "extract_subset"} <= set(jobs)
    out = str(tmp_path / "comparison")
    cli.main(["release_comparison", f"{data_dir}/sf0.01", out])
    with pytest.raises(Exception):
        cli.main(["release_comparison", f"{data_dir}/sf0.01", out])
    cli.main(["release_comparison", f"{data_dir}/sf0.01", out, "--replace"])
    stored = spark.read.parquet(out)
    assert stored.columns == ["subreddit", "release_total_comments", "previous_total_comments"]
    assert stored.count() == jobs["release_comparison"](spark, f"{data_dir}/sf0.01").count()
