"""Streaming jobs: the final tables equal the batch jobs, across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.plans import jobs
from carelens.schemas import FACT_TABLES
from carelens.sources.tables import read_table
from carelens.streaming import jobs as sjobs

from .conftest import release


def _land(spark, root, landing, lo, hi):
    """Append the fact rows received in [lo, hi) as one file per source."""
    for table in FACT_TABLES:
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        t = F.col("received_at")
        if lo:
            rows = rows.where(t >= F.lit(lo).cast("timestamp"))
        if hi:
            rows = rows.where(t < F.lit(hi).cast("timestamp"))
        rows.repartition(1).write.mode("append").parquet(f"{landing}/{table}")


def _same(a, b):
    a = a.select(*b.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


CASES = [
    (sjobs.stream_curate_procedures, jobs.curated_facts),
    (sjobs.stream_measure_bounds, jobs.measure_bounds),
    (sjobs.stream_composite_score, jobs.composite_score),
    (sjobs.stream_latest_fact_merge, jobs.latest_fact_merge),
    (sjobs.stream_provider_fact_counts, jobs.provider_measure_counts),
]


@pytest.mark.parametrize("job,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_after_restart(spark, job, batch):
    root = release("odd")
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing, out = f"{work}/landing", f"{work}/out"
    folders = (f"{landing}/effective_care", f"{landing}/readmissions", out)
    _land(spark, root, landing, None, "2024-11-05")
    _land(spark, root, landing, "2024-11-05", "2024-11-07")
    job(spark, *folders, max_files=1)
    _land(spark, root, landing, "2024-11-07", None)
    result = job(spark, *folders, max_files=1)
    _same(result, batch(spark, root))


def test_arrivals_per_day_counts_every_row(spark):
    root = release("odd")
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = f"{work}/landing"
    _land(spark, root, landing, None, None)
    out = sjobs.stream_arrivals_per_day(spark, f"{landing}/effective_care",
                                        f"{landing}/readmissions", f"{work}/out")
    expected = {}
    for table in FACT_TABLES:
        for r in (spark.read.parquet(f"{root}/{table}.parquet")
                  .groupBy(F.date_trunc("day", "received_at").alias("d")).count().collect()):
            expected[(table, r.d)] = r["count"]
    assert {(r.source, r.day_start): r.rows for r in out.collect()} == expected


def test_replayed_batch_changes_nothing(spark):
    root = release("sf0.001")
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = f"{work}/landing"
    _land(spark, root, landing, None, None)
    folders = (f"{landing}/effective_care", f"{landing}/readmissions", f"{work}/out")
    first = sjobs.stream_latest_fact_merge(spark, *folders)
    rows = sorted(map(str, first.collect()))
    # Forget the last committed batch, as after a crash before the commit
    # was recorded: the batch runs again over the same rows.
    commits = os.path.join(work, "out", "_checkpoints", "latest", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    parked = tempfile.mkdtemp(prefix="run-parked-", dir="/tmp")
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(parked, name))
    again = sjobs.stream_latest_fact_merge(spark, *folders)
    assert sorted(map(str, again.collect())) == rows


def test_finished_days_are_published_and_corrected_by_late_rows(spark):
    # Made-up arrivals: the second landing has a late row of the first day.
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    folders = (f"{work}/effective_care", f"{work}/readmissions", f"{work}/out")

    def land(*times):
        for table, folder in zip(FACT_TABLES, folders):
            rows = spark.createDataFrame([(t,) for t in times], "t string").select(
                F.col("t").cast("timestamp").alias("received_at"), F.lit("1").alias("provider_id"))
            rows.write.mode("append").parquet(folder)
        sjobs.stream_arrivals_per_day(spark, *folders)
        closed = read_table(spark, f"{work}/out/closed_days").where("source = 'readmissions'")
        return {str(r.day_start)[:10]: r.rows for r in closed.collect()}

    assert land("2024-01-01 10:00:00") == {}
    assert land("2024-01-02 10:00:00") == {"2024-01-01": 1}
    assert land("2024-01-01 23:00:00") == {"2024-01-01": 2}
