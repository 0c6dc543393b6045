"""Physical plan checks: pushdown, broadcast of bounded sides, no Python rows."""

from __future__ import annotations

import pytest

from carelens.plans import jobs
from carelens.plans.runs import read_curated

from .conftest import release


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_composite_plan(spark):
    plan = _plan(jobs.composite_score(spark, release("sf0.001")))
    assert "EvalPython" not in plan
    assert "PushedFilters: [In(measure_id" in plan or "In(measure_id" in plan
    assert "BroadcastHashJoin" in plan
    # Two passes over the two fact extracts: bounds and scores.
    assert plan.count("FileScan parquet") == 4
    # Columns are pruned to the three the scorecard reads.
    assert "ReadSchema: struct<provider_id:string,measure_id:string,score:string>" in plan


def test_leaderboards_use_take_ordered(spark):
    root = release("sf0.001")
    assert "TakeOrderedAndProject" in _plan(jobs.best_hospitals(spark, root))
    assert "TakeOrderedAndProject" in _plan(jobs.top_survey_scores(spark, root))


def test_per_state_top_k_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_hospitals_per_state(spark, release("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_measure_lookup_is_broadcast(spark):
    plan = _plan(jobs.facts_with_measure_name(spark, release("sf0.001")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", ["composite_score", "state_scores", "measure_variability",
                                 "survey_scores", "late_arrival_report", "latest_fact_merge",
                                 "measure_pair_correlation", "readmission_outliers"])
def test_no_python_in_row_paths(spark, job):
    assert "EvalPython" not in _plan(getattr(jobs, job)(spark, release("sf0.001")))


def test_fact_rows_are_not_shuffled_to_meet_hospitals(spark):
    plan = _plan(jobs.facts_with_hospital(spark, release("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _rows_scanned(df) -> int:
    """Rows that the Parquet reader handed on, after skipping row groups."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stored_facts_skip_the_row_groups_of_other_measures(spark, scratch_dir):
    out = f"{scratch_dir}/clustered"
    jobs.build_curated(spark, release("sf0.01"), out).collect()
    facts = read_curated(spark, out, "procedures")
    one = facts.where("measure_id = 'READM_30_HF'")
    assert 0 < one.count() <= _rows_scanned(one) < facts.count() / 3
