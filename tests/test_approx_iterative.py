"""Approximate, iterative and upsert jobs against brute-force answers.

The exact answers are computed in plain Python from the same rows, and the
approximate results are checked against the error each job promises.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

from carelens.operators.merge import merge_latest
from carelens.operators.trimming import trimmed_bounds
from carelens.plans import facts as fr
from carelens.plans import jobs

from .conftest import release


def _facts(spark, root):
    return [(r.provider_id, r.measure_id, int(r.score))
            for r in jobs.curated_facts(spark, root).collect()]


def _position_range(sorted_values, value):
    lo = sorted_values.index(value) + 1
    hi = len(sorted_values) - sorted_values[::-1].index(value)
    return lo, hi


def test_approx_score_quantiles_within_rank_error(spark):
    root = release("sf0.01")
    by_measure = {}
    for _, measure, score in _facts(spark, root):
        by_measure.setdefault(measure, []).append(score)
    rows = jobs.approx_score_quantiles(spark, root).collect()
    assert {r.measure_id for r in rows} == set(by_measure)
    for r in rows:
        values = sorted(by_measure[r.measure_id])
        n = len(values)
        assert r.facts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            assert got == int(got) and int(got) in values
            lo, hi = _position_range(values, int(got))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_measure_coverage_within_five_percent(spark):
    root = release("sf0.01")
    exact = {}
    for provider, measure, _ in _facts(spark, root):
        exact.setdefault(measure, set()).add(provider)
    rows = jobs.approx_measure_coverage(spark, root).collect()
    assert {r.measure_id for r in rows} == set(exact)
    for r in rows:
        true = len(exact[r.measure_id])
        assert abs(r.providers_estimate - true) <= 0.05 * true


def test_approx_final_score_deciles(spark):
    root = release("sf0.01")
    scores = sorted(r.final_score for r in jobs.scorecard(spark, root).collect())
    n = len(scores)
    rows = sorted(jobs.approx_final_score_deciles(spark, root).collect())
    assert [r.decile for r in rows] == list(range(1, 10))
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
    for r in rows:
        lo, hi = _position_range(scores, r.value)
        target = math.ceil(r.decile * n / 10)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_heavy_reporters_bounds(spark):
    root = release("sf0.01")
    counts = Counter()
    for name in ("effective_care", "readmissions"):
        counts.update(r.provider_id for r in
                      spark.read.parquet(f"{root}/{name}.parquet").select("provider_id").collect())
    n = sum(counts.values())
    got = {r.provider_id: r.rows_estimate
           for r in jobs.approx_heavy_reporters(spark, root).collect()}
    for provider, c in counts.items():
        if c > 0.01 * n:
            assert provider in got
        if c <= 0.005 * n:
            assert provider not in got
    for provider, estimate in got.items():
        assert abs(estimate - counts[provider]) <= 0.001 * n


def test_heavy_hitters_on_many_partitions(spark):
    # Made-up keys: one hot key with a third of the rows, many cold keys.
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "provider_id string").repartition(7)
    from carelens.operators.approx import heavy_hitters
    got = {r.provider_id: r.rows_estimate for r in
           heavy_hitters(df, "provider_id", 0.01, 0.001).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 9


def test_heavy_hitters_among_more_keys_than_counters(spark):
    # Made-up keys: seven hot ones, a null key and 280,000 that occur once.
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 15 = 0 THEN string(id % 7) WHEN id % 50 = 1 THEN NULL ELSE string(id + 10) END AS k").repartition(9)
    from carelens.operators.approx import heavy_hitters
    found = heavy_hitters(df, "k", 0.009, 0.001)
    exact = dict(df.groupBy("k").count().where("count > 1").collect())
    got = dict(found.collect())
    assert set(got) == set(exact) and all(abs(got[k] - n) <= 300 for k, n in exact.items())
    assert "approx_top_k" in found._jdf.queryExecution().executedPlan().toString()


def _brute_trim(values, width=3.0):
    kept = list(values)
    while True:
        n = len(kept)
        m = sum(kept) / n
        sd = math.sqrt(sum((x - m) ** 2 for x in kept) / n)
        keep = [x for x in kept if not abs(x - m) > width * sd]
        if len(keep) == len(kept):
            return kept
        kept = keep


def test_trimmed_measure_bounds_matches_brute_force(spark):
    root = release("sf0.01")
    by_measure = {}
    for _, measure, score in _facts(spark, root):
        by_measure.setdefault(measure, []).append(score)
    rows = {r.measure_id: r for r in jobs.trimmed_measure_bounds(spark, root).collect()}
    assert set(rows) == set(by_measure)
    for measure, values in by_measure.items():
        kept = _brute_trim(values)
        r = rows[measure]
        assert (r.kept, r.removed) == (len(kept), len(values) - len(kept)), measure
        assert (int(r.min_score), int(r.max_score)) == (min(kept), max(kept))
        mean = Decimal(sum(kept)) / Decimal(len(kept))
        assert abs(r.mean - float(mean)) < 1e-5


def test_trimming_a_single_extreme_value(spark):
    # Made-up scores: twenty ordinary values and one far outlier.
    rows = [("m", Decimal(v)) for v in [10, 11, 12, 10, 11, 12, 10, 11, 12, 10,
                                        11, 12, 10, 11, 12, 10, 11, 12, 10, 11, 5000]]
    df = spark.createDataFrame(rows, "measure_id string, score decimal(10,0)")
    r = trimmed_bounds(df, "measure_id").collect()[0]
    assert (r.kept, r.removed, int(r.max_score)) == (20, 1, 12)


def test_latest_fact_merge_is_order_and_batch_independent(spark):
    # Made-up keyed rows: two versions of one key (a later correction), a
    # tie on arrival time decided by the greater score text, NULL lowest.
    ts1, ts2 = "2024-11-01 00:00:00", "2024-12-01 00:00:00"
    rows = [
        ("effective_care", "p1", "OP_18b", "01/01/2023", "12/31/2023", ts1, "100"),
        ("effective_care", "p1", "OP_18b", "01/01/2023", "12/31/2023", ts2, "90"),
        ("readmissions", "p2", "MORT_30_HF", None, None, ts1, None),
        ("readmissions", "p2", "MORT_30_HF", None, None, ts1, "12.4"),
        ("readmissions", "p2", "MORT_30_HF", None, None, ts1, "Not Available"),
    ]
    schema = ("source string, provider_id string, measure_id string, "
              "measure_start_date string, measure_end_date string, "
              "received_at string, raw_score string")
    df = spark.createDataFrame(rows, schema).selectExpr(
        "source", "provider_id", "measure_id", "measure_start_date", "measure_end_date",
        "CAST(received_at AS TIMESTAMP) AS received_at", "raw_score")
    all_at_once = fr.merge_facts(None, df)
    step = None
    for batch in (df.where("raw_score = '90'"), df.where("raw_score <> '90' OR raw_score IS NULL"),
                  df):
        step = fr.merge_facts(step, batch)
    a = sorted(map(tuple, fr.latest_fact_view(all_at_once).collect()), key=str)
    b = sorted(map(tuple, fr.latest_fact_view(step).collect()), key=str)
    assert a == b
    scores = {r.provider_id: (r.score, str(r.received_at)) for r in
              fr.latest_fact_view(all_at_once).collect()}
    assert scores["p1"][0] == Decimal(90)
    assert scores["p2"][0] is None  # 'Not Available' beats '12.4' as text and does not parse


def test_merge_latest_replay_changes_nothing(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("j", 1, None)],
                               "key string, t int, v string")
    once = merge_latest(None, df, ["key"], ["t", "v"])
    twice = merge_latest(once, df, ["key"], ["t", "v"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_values_exactly_three_deviations_away_stay(spark):
    # Made-up measures of nine equal scores and one other: the other lies 3 deviations away.
    rows = [("a", 0)] * 9 + [("a", 7)] + [("b", 1)] * 9 + [("b", 3)]
    df = spark.createDataFrame(rows, "measure_id string, score int")
    got = {r.measure_id: (r.kept, r.removed, r.min_score, r.max_score)
           for r in trimmed_bounds(df, "measure_id").collect()}
    assert got == {"a": (10, 0, 0, 7), "b": (10, 0, 1, 3)}
