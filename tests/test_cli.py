"""Tests for the command-line interface."""

import pytest

from separatrix.cli import discover_jobs, main


def test_options_are_passed_to_the_job(spark, small_tables, tmp_path):
    save_path = str(tmp_path / "result")
    options = [
        "--sizes",
        "40",
        "80",
        "--replicates",
        "2",
        "--output-dir",
        str(tmp_path / "out"),
    ]
    main(["risk_curves_by_cohort", small_tables.dir, *options, "--save", save_path])
    assert {row.n for row in spark.read.parquet(save_path).collect()} == {40, 80}
    assert (tmp_path / "out" / "cohort_curves").is_dir()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
