"""Properties that must hold whatever the data: ranges, symmetry, exact
rounding and independence from row order and partitioning."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelens.functions.exact import ratio_units_sql
from carelens.operators.scaling import group_bounds, scaled_units_sql
from carelens.plans import jobs
from carelens.plans import scorecard as sc

from .conftest import release


def test_scaled_scores_lie_in_range(spark):
    scaled = jobs.scaled_quality_facts(spark, release("sf0.01"))
    ids = list(sc.HOSPITAL_PRESET.scaled)
    lo, hi = scaled.where(F.col("measure_id").isin(ids)).agg(
        F.min("score"), F.max("score")).first()
    assert Decimal(0) <= lo and hi <= Decimal(100)


def test_higher_and_lower_scaling_sum_to_one_hundred(spark):
    facts = jobs.curated_facts(spark, release("sf0.01"))
    bounds = group_bounds(facts, "measure_id").select(
        "measure_id", F.col("min_score").alias("lo"), F.col("max_score").alias("hi"))
    both = facts.join(bounds, "measure_id").where("hi > lo").select(
        F.expr(scaled_units_sql("score", "lo", "hi", True)).alias("up"),
        F.expr(scaled_units_sql("score", "lo", "hi", False)).alias("down"))
    # Units of 0.001: each side is rounded once, so the sum is 100 within 0.001.
    worst = both.agg(F.max(F.abs(F.col("up") + F.col("down") - 100000))).first()[0]
    assert worst <= 1


def test_variability_lies_in_zero_to_half(spark):
    for r in jobs.measure_variability_all(spark, release("sf0.01")).collect():
        assert r.variability is None or 0 <= r.variability <= 0.5


def test_scores_do_not_depend_on_partitioning_or_order(spark):
    facts = jobs.curated_facts(spark, release("sf0.01"))
    baseline = sorted(map(tuple, sc.composite_score(facts).collect()))
    for variant in (facts.repartition(1), facts.repartition(7, "measure_id"),
                    facts.orderBy(F.rand(3)).repartition(5)):
        assert sorted(map(tuple, sc.composite_score(variant).collect())) == baseline


def test_sorted_scorecard_is_in_order(spark):
    rows = jobs.sorted_scorecard(spark, release("sf0.01")).collect()
    keys = [(-r.final_score, r.provider_id, r.name or "") for r in rows]
    assert keys == sorted(keys)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)),
                min_size=1, max_size=40))
def test_ratio_rounding_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r.u for r in df.select(
        F.expr(ratio_units_sql("num", "den", 0, 5)).alias("u")).collect()]
    expected = [int((Decimal(n) / Decimal(d)).quantize(Decimal("0.00001"),
                                                      rounding=ROUND_HALF_UP) * 100000)
                for n, d in pairs]
    assert got == expected


def test_ranks_are_exact_when_a_hot_group_spans_partitions(spark):
    from carelens.operators.ranking import global_rank, rank_within_groups
    # Made-up rows: group "hot" holds a third of them, with repeated values.
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", float((i * 37) % 101), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, v double, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: (r.rank, r.group_rows) for r in
           rank_within_groups(df, ["grp"], order, partitions=7).collect()}
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((-v, i))
    for g, items in by_group.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            assert got[i] == (pos, len(items))
    overall = {r.id: r.rank for r in global_rank(df, order, partitions=5).collect()}
    expected = {i: pos for pos, (_, i) in enumerate(sorted((-v, i) for _, v, i in rows), start=1)}
    assert overall == expected
