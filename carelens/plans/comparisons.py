"""Comparisons behind the ranking: what each measure decides, and how peers do."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import exact_mean_sql, ratio_units_sql, units_to_double_sql
from carelens.functions.text import strip_space_sql
from carelens.operators.merge import latest_per_key
from carelens.operators.ranking import rank_within_groups, running_totals
from carelens.plans import scorecard as sc
from carelens.plans.scorecard import HOSPITAL_PRESET, ScoringSpec
from carelens.session import reliable_checkpoint


def leave_one_out_scores(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """Final scores of all providers: with every measure, and without each in turn.

    The facts are aggregated once per provider and measure; each of the scores is
    then a subtraction. ``left_out`` is null for the score with every measure.
    ``score`` counts units of 0.00001.
    """
    parts = sc.measure_sums(facts, spec)
    # The map holds at most one entry per quality measure of the spec.
    totals = parts.groupBy("provider_id").agg(
        F.expr("CAST(sum(q) AS DECIMAL(38,0))").alias("q"), F.sum("q_n").alias("q_n"),
        F.expr("CAST(sum(p) AS DECIMAL(38,0))").alias("p"), F.sum("p_n").alias("p_n"),
        F.expr("map_from_entries(collect_list(CASE WHEN q_n > 0 THEN "
               "struct(measure_id, struct(q, q_n)) END))").alias("parts"))
    options = ", ".join(["CAST(NULL AS STRING)"] + [f"'{m}'" for m in spec.quality])
    rest = (totals.where("p_n > 0").withColumn("left_out", F.explode(F.expr(f"array({options})")))
                  .withColumn("part", F.expr("parts[coalesce(left_out, '')]"))
                  .withColumn("q", F.expr("q - coalesce(part.q, 0)"))
                  .where("q_n > coalesce(part.q_n, 0)"))
    divisor = f"CASE WHEN left_out IS NULL THEN {spec.divisor} ELSE {spec.divisor - 1} END"
    quality = ratio_units_sql("q", f"({divisor})", spec.places, 5)
    return rest.select("left_out", "provider_id",
                       F.expr(f"({quality}) - ({ratio_units_sql('p', 'p_n', 0, 5)})").alias("score"))


def measure_influence(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET, top: int = 10) -> DataFrame:
    """Per quality measure: how far the ranking moves when it is left out.

    All rankings come from one distributed sort. A measure without facts has a row
    too; a provider that reports nothing else drops out of the ranking without it.
    """
    ranked = rank_within_groups(leave_one_out_scores(facts, spec), ["left_out"],
                                [F.col("score").desc(), F.col("provider_id").asc()])
    full = ranked.where("left_out IS NULL").select("provider_id", F.col("rank").alias("old_rank"))
    moved = (ranked.where("left_out IS NOT NULL").join(full, "provider_id")
                   .withColumn("shift", F.abs(F.col("rank") - F.col("old_rank")))
                   .groupBy(F.col("left_out").alias("measure_id"))
                   .agg(F.count(F.lit(1)).alias("providers"),
                        F.expr(exact_mean_sql("shift")).alias("mean_shift"),
                        F.count(F.expr(f"CASE WHEN rank <= {top} AND old_rank <= {top} THEN 1 END"))
                         .alias("top_ten_kept")))
    every = facts.sparkSession.createDataFrame([(m,) for m in spec.quality], "measure_id string")
    return every.join(moved, "measure_id", "left").select(
        "measure_id", F.coalesce("providers", F.lit(0)).alias("providers"), "mean_shift",
        F.coalesce("top_ten_kept", F.lit(0)).alias("top_ten_kept"))


def provider_vs_peers(facts: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each hospital's mean score per measure beside those of its state and the nation.

    ``state_below`` and ``national_below`` are the shares of hospitals with a strictly
    lower score. They come from counts per distinct score, summed up in score order
    over range partitions, so no task sees a whole measure. A null state is a state
    of its own; repeated hospital rows change nothing.
    """
    units = ratio_units_sql("sum(score)", "count(score)", 0, 5)
    scores = facts.groupBy("provider_id", "measure_id").agg(F.expr(units).alias("units"))
    rows = reliable_checkpoint(
        scores.where("units IS NOT NULL")
              .join(hospitals.select("provider_id", "state").distinct(), "provider_id"))
    in_state = rows.groupBy("measure_id", "state", "units").agg(F.count(F.lit(1)).alias("n"))
    in_state = in_state.withColumn("national", F.lit(False))
    nation = (in_state.groupBy("measure_id", "units").agg(F.sum("n").alias("n"))
                      .withColumn("state", F.lit(None).cast("string")).withColumn("national", F.lit(True)))
    groups = ["national", "measure_id", "state"]
    counts = running_totals(in_state.unionByName(nation), groups, "units", "n")
    means = counts.groupBy(*groups).agg(
        F.expr("CAST(sum(CAST(units AS DECIMAL(38,0)) * n) AS DOUBLE) / sum(n) / 100000.0D").alias("mean"))
    below = F.expr("CAST(before AS DOUBLE) / group_total")

    def peers(national: bool, name: str) -> DataFrame:
        kind = F.col("national") == national
        same = [F.col(f"m.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("measure_id", "state")]
        return (counts.where(kind).alias("c").join(means.where(kind).alias("m"), same)
                      .select(F.col("c.measure_id").alias("_measure"), F.col("c.state").alias("_state"),
                              F.col("units").alias("_units"), F.col("mean").alias(f"{name}_mean"),
                              below.alias(f"{name}_below")))

    same = F.expr("measure_id <=> _measure AND units = _units")
    return (rows.join(peers(False, "state"), same & F.expr("state <=> _state")).drop("_measure", "_state", "_units")
                .join(peers(True, "national"), same).drop("_measure", "_state", "_units")
                .select("provider_id", "state", "measure_id",
                        F.expr(units_to_double_sql("units", 5)).alias("score"),
                        "state_mean", "national_mean", "state_below", "national_below"))


def repeat_influence(facts: DataFrame, keyed: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """The ranking as published beside one in which each measure of a provider counts once.

    ``keyed`` holds the latest row of every reporting window. The mean of a provider's
    windows, to 5 places, is its only fact for a measure, so repeated, re-sent and
    monthly rows weigh no more than others. One row per provider in either ranking.
    """
    mean = ratio_units_sql("sum(score)", "count(score)", 0, 5)
    # At most one row per provider and measure; read for bounds, scores and counts.
    single = reliable_checkpoint(keyed.where("score IS NOT NULL").groupBy("provider_id", "measure_id")
                                      .agg(F.expr(mean).alias("score")))
    scores = (sc.composite_score(facts, spec).withColumn("corrected", F.lit(False))
                .unionByName(sc.composite_score(single, replace(spec, score_places=5))
                               .withColumn("corrected", F.lit(True)))
                .select("corrected", "provider_id", "final_score"))
    ranked = rank_within_groups(scores, ["corrected"], [F.col("final_score").desc(), F.col("provider_id").asc()])

    def side(name: str, corrected: bool) -> list:
        return [F.when(F.col("corrected") == corrected, F.col(c)).alias(f"{name}_{kind}")
                for kind, c in (("score", "final_score"), ("rank", "rank"))]

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return (rows.where(sc.measure_in_sql(spec.quality + spec.penalties))
                    .groupBy("provider_id").agg(F.count("score").alias(name)))

    results = ["published_score", "published_rank", "corrected_score", "corrected_rank"]
    parts = (ranked.select("provider_id", *side("published", False), *side("corrected", True))
                   .unionByName(counted(facts, "facts"), allowMissingColumns=True)
                   .unionByName(counted(single, "measures"), allowMissingColumns=True))
    return (parts.groupBy("provider_id")
                 .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("facts", "measures")],
                      *[F.max(c).alias(c) for c in results])
                 .where("published_rank IS NOT NULL OR corrected_rank IS NOT NULL"))


REPORT_KEYS = ["provider_id", "measure_id", "measure_start_date", "measure_end_date"]


def excess_outcomes(raw: DataFrame) -> DataFrame:
    """Deaths and returns beyond those that the national rate gives for as many patients.

    Per provider, measure and reporting window the latest row counts, then the greatest
    score text, then the greatest denominator text. It is used if its denominator is a
    whole number of 1 to 10 digits above 0 and its score a plain number up to 100.
    Sums are exact; a value within a billionth of a rounding tie counts as the tie.
    """
    reports = latest_per_key(raw, REPORT_KEYS, ["received_at", "score", "denominator"])
    score, patients = strip_space_sql("score"), strip_space_sql("denominator")
    usable = reports.select(
        "provider_id", "measure_id",
        F.expr(f"CASE WHEN {patients} RLIKE '^[0-9]{{1,10}}$' THEN CAST({patients} AS BIGINT) END").alias("n"),
        F.expr(f"CASE WHEN {score} RLIKE '^[0-9]+([.][0-9]+)?$' THEN try_cast({score} AS DECIMAL(38,18)) END")
         .alias("rate")).where("n > 0 AND rate <= 100")
    # Scores times patients: up to 22 whole digits and 16 places.
    product = "CAST(CAST(rate AS DECIMAL(19,16)) * CAST(n AS DECIMAL(10,0)) AS DECIMAL(38,16))"
    sums = usable.groupBy("provider_id", "measure_id").agg(
        F.sum("n").alias("patients"), F.expr(f"sum({product})").alias("total"))
    nation = sums.groupBy(F.col("measure_id").alias("_measure")).agg(
        F.expr("CAST(sum(total) AS DOUBLE) / sum(patients)").alias("national_rate"))
    excess = "(CAST(total AS DOUBLE) - patients * national_rate) / 100"
    return (sums.join(nation, F.col("measure_id") == F.col("_measure"))
                .select("provider_id", "measure_id", "patients",
                        F.expr("CAST(total AS DOUBLE) / patients").alias("rate"), "national_rate",
                        F.expr(f"round(round({excess}, 9), 3)").alias("excess")))
