"""Test the command-line interface."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import touchledger
from tests.support import collect_sorted
from touchledger.cli import parse_arguments, run
from touchledger.jobs import JOBS
from touchledger.sources.store import Store


def run_cli(spark, *args: object) -> int:
    return run(spark, parse_arguments([str(arg) for arg in args]))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, odd_dir, tmp_path):
    assert (
        run_cli(
            spark,
            "half_life_sweep",
            odd_dir,
            "--half-lives",
            2,
            5,
            "--output",
            tmp_path / "sweep",
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "sweep"))
    assert set(collect_sorted(output_df, "half_life_days")) == {(2,), (5,)}


def test_failed_check_exits_nonzero_only_in_strict_mode(spark, odd_dir):
    stale_check_args = (
        "check_source_freshness",
        odd_dir,
        "--as-of",
        "2030-01-01 00:00:00",
    )
    assert (
        run_cli(spark, *stale_check_args),
        run_cli(spark, *stale_check_args, "--strict"),
    ) == (0, 1)


def test_stream_respects_files_per_batch_option(spark, odd_dir, tmp_path):
    run_cli(
        spark,
        "stream_feed_lateness",
        odd_dir,
        "--store-dir",
        tmp_path,
        "--files-per-batch",
        2,
    )
    assert Store(spark, str(tmp_path)).commits == 2


def test_loads_csv_files_from_disk(spark, tmp_path, capsys):
    (tmp_path / "ad_spend").mkdir()
    (tmp_path / "ad_spend" / "bill.csv").write_text(
        "header\n2025-01-27,email,spring,12.5,100\n"
    )
    run_cli(spark, "load_ad_spend_csv", tmp_path, "--csv")
    assert "12.5" in capsys.readouterr().out


def test_job_runs_when_python_workers_cannot_import_package(odd_dir, tmp_path):
    script = f"import sys; sys.path.insert(0, {str(Path(touchledger.__file__).parents[1])!r})"
    script += "; from touchledger.cli import main; sys.exit(main())"
    result = subprocess.run(
        [sys.executable, "-c", script, "stitch_user_ids", odd_dir],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert "person_id" in result.stdout
