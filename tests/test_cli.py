"""The command line lists every job and writes a job's result."""

from __future__ import annotations

import os

import pytest

from clearfee import __main__ as cli

from conftest import data_dir


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "bins")
    assert cli.main(["client_bin_table", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "root", "out"])
