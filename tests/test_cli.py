"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from carelens.__main__ import available_jobs, main
from carelens.sources.tables import read_table

from .conftest import release


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert {"best_hospitals", "composite_score", "measure_variability"} <= set(listed)
    assert set(listed) == set(available_jobs())


def test_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-", dir="/tmp"), "best")
    main(["best_states", release("sf0.001"), "--out", out])
    rows = read_table(spark, out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
