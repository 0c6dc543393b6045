"""Records of single providers: their address, and their report card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import ratio_units_sql, units_to_decimal_sql, units_to_double_sql
from carelens.operators.profiling import column_cells
from carelens.operators.ranking import rank_within_groups
from carelens.plans import scorecard as sc
from carelens.plans import surveys as sv
from carelens.plans.scorecard import HOSPITAL_PRESET, ScoringSpec
from carelens.schemas import IDENTITY_COLUMNS

CARD_MEASURES = "ARRAY<STRUCT<measure_id: STRING, description: STRING, points: DECIMAL(20,5)>>"


def provider_directory(hospitals: DataFrame, care: DataFrame, readmissions: DataFrame,
                       surveys: DataFrame) -> DataFrame:
    """One address record per provider that any extract names.

    Each attribute is settled on its own: the value of most rows wins, then the least
    text. Values of the hospital list come before all others. ``conflicts`` counts the
    attributes for which the extracts hold different values.
    """
    def described(raw: DataFrame, listed: bool, provider: str = "provider_id") -> DataFrame:
        known = [F.expr(f"nullif({c}, '')").alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
                 for c in IDENTITY_COLUMNS]
        return raw.select(F.col(provider).alias("provider_id"), F.lit(listed).alias("listed"), *known)

    rows = (described(hospitals, True).unionByName(described(care, False))
            .unionByName(described(readmissions, False))
            .unionByName(described(surveys, False, "provider_number")))
    values = (column_cells(rows, IDENTITY_COLUMNS, ["provider_id", "listed"])
              .groupBy("provider_id", "column_name", "value")
              .agg(F.count(F.expr("CASE WHEN listed THEN 1 END")).alias("in_list"),
                   F.count(F.expr("CASE WHEN NOT listed THEN 1 END")).alias("elsewhere")))
    # The least of these is the winner; rows elsewhere only count for values that the list lacks.
    place = "struct(-in_list, CASE WHEN in_list = 0 THEN -elsewhere ELSE 0 END, value AS value)"
    own = "column_name = '{0}' AND value IS NOT NULL"
    settled = [F.expr(f"min(CASE WHEN {own.format(c)} THEN {place} END).value").alias(c) for c in IDENTITY_COLUMNS]
    conflicts = " + ".join(f"CAST(count(CASE WHEN {own.format(c)} THEN 1 END) > 1 AS BIGINT)"
                           for c in IDENTITY_COLUMNS)
    return values.groupBy("provider_id").agg(*settled, F.expr("max(in_list) > 0").alias("listed"),
                                             F.expr(conflicts).alias("conflicts"))


def _card_scores(facts: DataFrame, measures: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Per provider: its final score, if it has one, and the points of each of its measures."""
    used = sc.measure_in_sql(spec.quality + spec.penalties)
    # At most one row per measure of the spec.
    names = F.broadcast(measures.where(used).groupBy("measure_id").agg(F.min("name").alias("description")))
    totals = (sc.measure_sums(facts, spec).where("q_n > 0 OR p_n > 0").join(names, "measure_id", "left")
              .groupBy("provider_id")
              .agg(F.expr("CAST(sum(q) AS DECIMAL(38,0))").alias("q"), F.sum("q_n").alias("q_n"),
                   F.expr("CAST(sum(p) AS DECIMAL(38,0))").alias("p"), F.sum("p_n").alias("p_n"),
                   F.expr("array_sort(collect_list(struct(measure_id, description, q, p)))").alias("parts")))
    quality, penalty = (ratio_units_sql("{0}q", str(spec.divisor), spec.places, 5),
                        ratio_units_sql("{0}p", "p_n", 0, 5))
    points = f"CASE WHEN m.q IS NOT NULL THEN {quality.format('m.')} ELSE -({penalty.format('m.')}) END"
    score = units_to_double_sql(f"(({quality.format('')}) - ({penalty.format('')}))", 5)
    return totals.select(
        "provider_id", F.expr(f"CASE WHEN q_n > 0 AND p_n > 0 THEN {score} END").alias("final_score"),
        F.expr(f"CAST(transform(parts, m -> struct(m.measure_id, m.description, "
               f"{units_to_decimal_sql(points, 20, 5)})) AS {CARD_MEASURES})").alias("measures"))


def hospital_report_cards(facts: DataFrame, hospitals: DataFrame, surveys: DataFrame,
                          measures: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """One record per listed hospital: attributes, score, rank, survey result, and points.

    The points of the measures add up to the final score but for rounding. Of several
    rows of a hospital, the one with the greatest rating counts, then name, then state.
    """
    listed = (hospitals.groupBy("provider_id").agg(F.max(F.struct("rating", "name", "state")).alias("row"))
                       .select("provider_id", "row.name", "row.state", "row.rating"))
    cards = (listed.join(_card_scores(facts, measures, spec), "provider_id", "left")
                   .join(sv.provider_survey_means(surveys).withColumnRenamed("score", "survey_score"),
                         "provider_id", "left")
                   .withColumn("scored", F.col("final_score").isNotNull()))
    ranked = rank_within_groups(cards, ["scored"], [F.col("final_score").desc(), F.col("provider_id").asc()])
    return ranked.select("provider_id", "name", "state", "rating", "final_score",
                         F.expr("CASE WHEN scored THEN rank END").alias("rank"), "survey_score",
                         F.expr(f"coalesce(measures, CAST(array() AS {CARD_MEASURES}))").alias("measures"))
