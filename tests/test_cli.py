"""The command-line runner lists the batch jobs and finds each by name."""

from __future__ import annotations

from stationflow.__main__ import main


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "--data", "x", "--out", "y"]) == 2
    assert "unknown job" in capsys.readouterr().err
