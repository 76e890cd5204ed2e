"""The command-line runner shows a job's result."""

from __future__ import annotations

from airstrata.__main__ import main


def test_runner_shows_a_job(spark, sf0001, capsys):
    main(["analysis.region_pm10", sf0001, "--rows", "3"])
    out = capsys.readouterr().out
    assert "sido_name" in out and "avg_pm10" in out
