"""Sinks, CSV landing, catalog registration and rerunnable builds."""

from __future__ import annotations

import itertools
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.operators.merge import merge_into_table, read_latest
from carelens.plans import jobs
from carelens.plans.facts import merge_facts_into, stored_facts
from carelens.plans.runs import CURATED_TABLES, read_curated, register_landed
from carelens.schemas import RAW_COLUMNS
from carelens.sources.sinks import TableExistsError, write_table
from carelens.sources.tables import read_table

from .conftest import release


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_write_refuses_existing_table_and_refresh_replaces(spark):
    path = os.path.join(_fresh("sink"), "t")
    write_table(spark.range(3), path)
    with pytest.raises(TableExistsError):
        write_table(spark.range(5), path)
    write_table(spark.range(5), path, mode="overwrite")
    assert read_table(spark, path).count() == 5
    assert sorted(os.listdir(os.path.dirname(path))) == ["t"]


def test_refresh_can_read_the_table_it_replaces(spark):
    path = os.path.join(_fresh("sink"), "t")
    write_table(spark.range(4), path)
    write_table(read_table(spark, path).selectExpr("id * 2 AS id"), path, mode="overwrite")
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 2, 4, 6]


def _write_measure_csv(folder: str) -> str:
    # Made-up measure list rows covering quoting, escapes, NULLs and non-ASCII text.
    lines = [
        ",".join(f'"{c}"' for c in RAW_COLUMNS["measure_dates"]),
        '"Median minutes, in \\"door\\" time","OP_18b","1Q2023","01/01/2023","4Q2023",'
        '"12/31/2023"',
        '"Back\\\\slash and trailing space ","IMM_2",,"07/01/2023",,"06/30/2024"',
        '"Ünïcödé name","EDV","1Q2023","01/01/2023","4Q2023","12/31/2023"',
        '"short row","X"',
    ]
    path = os.path.join(folder, "measure_dates.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


def test_build_curated_keeps_null_and_empty_measure_ids(spark):
    # Made-up facts: one without a measure id, one with an empty one.
    root = _fresh("ids")
    facts = spark.createDataFrame([("1", None, "5"), ("1", "", "6"), ("1", "EDV", "7")],
                                  "provider_id string, measure_id string, score string")
    for name, columns in RAW_COLUMNS.items():
        rows = facts if name == "effective_care" else facts.limit(0)
        types = {c: "timestamp" if c == "received_at" else "string" for c in columns}
        rows.select(*[F.col(c) if c in facts.columns else F.lit(None).cast(t).alias(c)
                      for c, t in types.items()]).write.parquet(f"{root}/{name}.parquet")
    jobs.build_curated(spark, root, f"{root}/curated").collect()
    stored = read_curated(spark, f"{root}/curated", "procedures").collect()
    assert {(r.measure_id, int(r.score)) for r in stored} == {(None, 5), ("", 6), ("EDV", 7)}


def test_build_curated_rerun_and_restart_give_one_clean_run(spark):
    root = release("sf0.001")
    out = os.path.join(_fresh("build"), "curated")
    first = sorted(map(tuple, jobs.build_curated(spark, root, out).collect()))
    # A stopped run leaves a version without a success marker; make one up.
    stopped = os.path.join(out, "procedures", "version-000000002")
    os.makedirs(stopped)
    open(os.path.join(stopped, "part-of-stopped-run.parquet"), "w").close()
    assert read_curated(spark, out, "procedures").count() == dict(first)["procedures"]
    second = sorted(map(tuple, jobs.build_curated(spark, root, out).collect()))
    assert first == second
    assert {name for name, _ in first} == set(CURATED_TABLES)
    assert "part-of-stopped-run.parquet" not in os.listdir(stopped)
    expected = jobs.curated_facts(spark, root).count()
    assert dict(first)["procedures"] == expected
    stored = read_curated(spark, out, "procedures")
    assert stored.exceptAll(jobs.curated_facts(spark, root)).count() == 0
    assert jobs.curated_facts(spark, root).exceptAll(stored).count() == 0


def test_stored_scorecard_needs_a_refresh_to_be_replaced(spark):
    root = release("sf0.001")
    out = _fresh("scorecard")
    first = jobs.hospital_scores(spark, root, out_dir=out).count()
    with pytest.raises(TableExistsError):
        jobs.hospital_scores(spark, root, out_dir=out)
    assert jobs.hospital_scores(spark, root, out_dir=out, refresh=True).count() == first
    assert sorted(os.listdir(out)) == ["hospital_scores"]


def test_reports_run_from_stored_curated_tables(spark):
    root, out = release("odd"), _fresh("stored")
    jobs.build_curated(spark, root, out).collect()
    for job in (jobs.best_hospitals, jobs.best_states, jobs.measure_variability, jobs.top_survey_scores,
                jobs.measure_bounds, jobs.orphan_provider_facts, jobs.unlisted_measures):
        stored, parsed = job(spark, out), job(spark, root)
        assert sorted(map(str, stored.collect())) == sorted(map(str, parsed.collect())), job.__name__
        assert "try_to_number" not in stored._jdf.queryExecution().toString()
        assert "effective_care" not in stored._jdf.queryExecution().toString()


KEYS = "source string, provider_id string, measure_id string, measure_start_date string, measure_end_date string"


def test_keyed_facts_keep_exact_keys_across_batches_and_stops(spark):
    # Made-up keys that look alike once guessed at: NULL, empty text, dates, numbers.
    starts = [None, "", "2023-01-01", "01/01/2023", "007", "7"]
    table = os.path.join(_fresh("keyed"), "facts")

    def batch(values, day, score):
        rows = [("readmissions", "1", "M", start, None, f"2024-01-0{day}", score) for start in values]
        return (spark.createDataFrame(rows, f"{KEYS}, received_at string, raw_score string")
                     .withColumn("received_at", F.col("received_at").cast("timestamp")))

    merge_facts_into(batch(starts[:3], 2, "10"), table)
    merge_facts_into(batch(starts[2:], 3, "20"), table)
    assert len(os.listdir(table)) == 2
    newest = sorted(os.listdir(table))[-1]
    # As after a stop before the last merge was complete.
    os.rename(os.path.join(table, newest, "_SUCCESS"), os.path.join(_fresh("parked"), "_SUCCESS"))
    found = {r.measure_start_date: r.raw_score for r in stored_facts(spark, table).collect()}
    assert found == dict.fromkeys(starts[:3], "10")
    merge_facts_into(batch(starts[2:], 3, "20"), table)
    merge_facts_into(batch(starts, 1, "30"), table)
    rows = stored_facts(spark, table).collect()
    assert len(rows) == len(starts)
    assert {r.measure_start_date: r.raw_score for r in rows} == {
        None: "10", "": "10", "2023-01-01": "20", "01/01/2023": "20", "007": "20", "7": "20"}


def test_a_small_merge_writes_only_its_own_rows(spark):
    table = os.path.join(_fresh("small-merge"), "rows")
    merge_into_table(spark.range(50_000).selectExpr("id", "0L AS at", "'old' AS value"), table, ["id"], ["at"])
    ten = spark.range(49_995, 50_005).selectExpr("id", "1L AS at", "'new' AS value")
    merge_into_table(ten, table, ["id"], ["at"])
    assert spark.read.parquet(os.path.join(table, "version-000000002")).count() == 10
    found = read_latest(spark, table, ten.schema, ["id"], ["at"])
    assert dict(found.groupBy("value").count().collect()) == {"old": 49_995, "new": 10}


def test_merges_give_one_table_in_any_order_and_across_compactions(spark):
    # Made-up batches: repeated keys within and between batches, ties, and nulls.
    rng = random.Random(3)
    rows = [[(rng.choice(["a", "b", "", None]), rng.randrange(6), rng.choice(["x", "y", None])) for _ in range(5)]
            for _ in range(10)]
    least = {}
    for key, at, value in itertools.chain(*rows):
        least[key] = max(least.get(key, (-1, False, "")), (at, value is not None, value or ""))
    for order in (rows, rows[::-1] + rows[:2]):
        table = os.path.join(_fresh("any-order"), "rows")
        for batch in order:
            merge_into_table(spark.createDataFrame(batch, "k string, at int, value string"), table, ["k"], ["at", "value"])
        assert any("layer=whole" in os.listdir(os.path.join(table, v)) for v in os.listdir(table))
        found = read_latest(spark, table, "k string, at int, value string", ["k"], ["at", "value"]).collect()
        assert {r.k: (r["at"], r.value is not None, r.value or "") for r in found} == least
        assert len(found) == len(least)


def test_the_last_write_of_a_key_counts_without_an_order(spark):
    table = os.path.join(_fresh("last-write"), "rows")
    for n in range(12):
        merge_into_table(spark.createDataFrame([("every", 100 - n), (f"only {n}", n)], "k string, n int"), table, ["k"])
    found = {r.k: r.n for r in read_latest(spark, table, "k string, n int", ["k"]).collect()}
    assert found == {"every": 89} | {f"only {n}": n for n in range(12)}
