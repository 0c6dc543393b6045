"""The hospital scorecard: scaled quality, penalties, composite scores, rollups.

Plan shape of ``composite_score`` (two scans of the facts in all):

1. The scaled measures' bounds: one grouped min/max over the facts filtered
   to the spec's scaled measures. The filter reaches the Parquet scan, and
   the result has at most one row per scaled measure of the spec, a size
   fixed by the spec, so it is broadcast.
2. The facts filtered to the spec's quality and penalty measures, joined to
   the broadcast bounds (no shuffle), treated with one ``when`` chain, and
   aggregated once per provider with conditional aggregates. Partial
   aggregation happens before the shuffle, so a provider holding a large
   share of the rows does not skew the exchange.

All means and rounded ratios use exact integer arithmetic
(``carelens.functions.exact``), so the results do not depend on row order,
partitioning or floating-point summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import (exact_mean_of_rounded_sql, exact_mean_sql,
                                      ratio_units_sql, units_of_sql, units_to_decimal_sql,
                                      units_to_double_sql)
from carelens.operators.aggregates import mean_and_spread, range_scaled_stddev
from carelens.operators.ranking import (global_rank, leaderboard, rank_within_groups,
                                        top_k_per_group)
from carelens.operators.scaling import group_bounds, scaled_units_sql


@dataclass(frozen=True)
class ScoringSpec:
    """Which measures a scorecard uses and how it treats each family.

    ``places`` are those of a scaled quality score. The scores of the facts are
    whole numbers that count units of ``10**-score_places``.
    """

    higher: tuple[str, ...]
    lower: tuple[str, ...]
    rates: tuple[str, ...]
    readmission: tuple[str, ...]
    mortality: tuple[str, ...]
    places: int = 3
    score_places: int = 0

    def __post_init__(self):
        every = self.quality + self.penalties
        if len(set(every)) != len(every):
            raise ValueError("measure families of a scoring spec must be disjoint")

    @property
    def scaled(self) -> tuple[str, ...]:
        return self.higher + self.lower

    @property
    def quality(self) -> tuple[str, ...]:
        return self.higher + self.lower + self.rates

    @property
    def penalties(self) -> tuple[str, ...]:
        return self.readmission + self.mortality

    @property
    def divisor(self) -> int:
        """Quality means divide by the configured count, not the reported one."""
        return len(self.quality)


# The hospital preset. Quality measures where a higher score is better;
# where a lower score is better; already percentages, used unchanged.
# Penalties: the readmission measure and the six mortality measures.
HOSPITAL_PRESET = ScoringSpec(
    higher=("EDV",),
    lower=("VTE_6", "ED_1b", "ED_2b", "OP_18b", "OP_20", "OP_21", "OP_5"),
    rates=("OP_23", "OP_29", "OP_30", "OP_4", "VTE_5", "STK_4"),
    readmission=("READM_30_HF",),
    mortality=("MORT_30_AMI", "MORT_30_CABG", "MORT_30_COPD", "MORT_30_HF",
               "MORT_30_PN", "MORT_30_STK"),
)

SCORE_COLUMNS = ["quality_score", "penalty", "stddev", "final_score"]
SCORECARD_COLUMNS = ["provider_id", "name", "state", "rating"] + SCORE_COLUMNS


def _spec_bounds(facts: DataFrame, spec: ScoringSpec, group: list[str] | None = None
                 ) -> DataFrame:
    scaled = facts.where(F.col("measure_id").isin(list(spec.scaled)))
    if not group:
        bounds = group_bounds(scaled, "measure_id").select(
            "measure_id", F.col("min_score").alias("_lo"), F.col("max_score").alias("_hi"))
        # At most len(spec.scaled) rows: safe to broadcast at any data size.
        return F.broadcast(bounds)
    # One row per group and scaled measure; adaptive execution decides the join.
    return (scaled.groupBy(*group, "measure_id")
                  .agg(F.min("score").alias("_lo"), F.max("score").alias("_hi")))


def measure_in_sql(ids) -> str:
    ids = list(ids)
    return "measure_id IN (" + ", ".join(repr(i) for i in ids) + ")" if ids else "FALSE"


def _treated_units_sql(spec: ScoringSpec) -> str:
    """Units (10**-places) of the treated quality score; NULL for other rows."""
    p, whole = spec.places, spec.score_places == 0
    rate = units_of_sql("score", p) if whole else ratio_units_sql("score", str(10 ** spec.score_places), 0, p)
    return (f"CASE WHEN {measure_in_sql(spec.rates)} THEN {rate} "
            f"WHEN {measure_in_sql(spec.higher)} THEN {scaled_units_sql('score', '_lo', '_hi', True, p, whole)} "
            f"WHEN {measure_in_sql(spec.lower)} THEN {scaled_units_sql('score', '_lo', '_hi', False, p, whole)} "
            f"END")


def scaled_quality_facts(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """Quality facts on the common 0-100 better-is-higher scale, repeats kept.

    Bounds come from all facts of a measure, including providers without a
    hospital row. A scaled measure whose scores are all equal has no rows.
    """
    quality = facts.where(F.col("measure_id").isin(list(spec.quality)))
    rows = quality.join(_spec_bounds(facts, spec), "measure_id", "left")
    score = units_to_decimal_sql(_treated_units_sql(spec), 13, spec.places)
    return (rows.select("provider_id", "measure_id", F.expr(score).alias("score"))
                .where(F.col("score").isNotNull()))


def _per_provider(rows: DataFrame, spec: ScoringSpec, weight: str | None,
                  group: list[str] | None = None) -> DataFrame:
    """Per-provider exact sums of treated quality units and penalty scores.

    ``rows`` carries ``provider_id``, ``_q`` (quality units or NULL) and
    ``_p`` (penalty score or NULL); ``weight`` names a row-count column when
    rows stand for several identical facts.
    """
    w = weight or "1"
    return rows.groupBy(*(group or []), "provider_id").agg(
        F.expr(f"CAST(sum(CASE WHEN _q IS NOT NULL THEN {w} END) AS DECIMAL(38,0))")
         .alias("_q_n"),
        F.expr(f"CAST(sum(_q * {w}) AS DECIMAL(38,0))").alias("_q_units"),
        F.expr(f"CAST(sum(CAST(_q AS DECIMAL(38,0)) * _q * {w}) AS DECIMAL(38,0))")
         .alias("_q_squares"),
        F.expr(f"CAST(sum(_p * {w}) AS DECIMAL(38,0))").alias("_p_total"),
        F.expr(f"CAST(sum(CASE WHEN _p IS NOT NULL THEN {w} END) AS DECIMAL(38,0))")
         .alias("_p_n"),
    ).where("_q_n > 0 AND _p_n > 0")


def _finish_composite(per_provider: DataFrame, spec: ScoringSpec,
                      group: list[str] | None = None) -> DataFrame:
    """Rounded quality mean, penalty, population deviation and final score.

    The deviation is computed from exact integer sums,
    ``sqrt(n * S2 - S1^2) / n``, so it does not depend on summation order.
    """
    quality = ratio_units_sql("_q_units", str(spec.divisor), spec.places, 5)
    pen = ratio_units_sql("_p_total", f"_p_n * {10 ** spec.score_places}", 0, 5)
    scale = float(10 ** spec.places)
    spread = (f"round(sqrt(CAST(_q_n * _q_squares - _q_units * _q_units AS DOUBLE)) "
              f"/ (CAST(_q_n AS DOUBLE) * {scale!r}D), 5)")
    group = group or []
    return (per_provider
            .select(*group, "provider_id", F.expr(quality).alias("_q5"),
                    F.expr(pen).alias("_p5"), F.expr(spread).alias("stddev"))
            .select(*group, "provider_id",
                    F.expr(units_to_double_sql("_q5", 5)).alias("quality_score"),
                    F.expr(units_to_double_sql("_p5", 5)).alias("penalty"),
                    "stddev",
                    F.expr(units_to_double_sql("_q5 - _p5", 5)).alias("final_score")))


def _treated_rows(rows: DataFrame, bounds: DataFrame, spec: ScoringSpec,
                  keep=(), group: list[str] | None = None) -> DataFrame:
    group = group or []
    return (rows.join(bounds, [*group, "measure_id"], "left")
                .select(*group, "provider_id", *keep,
                        F.expr(_treated_units_sql(spec)).alias("_q"),
                        F.expr(f"CASE WHEN {measure_in_sql(spec.penalties)} THEN score END").alias("_p")))


def treated_facts(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET,
                  group: list[str] | None = None) -> DataFrame:
    """Quality and penalty facts by provider and measure, with ``_q`` (scaled quality
    in units of ``10**-places``, else null) and ``_p`` (penalty score, else null)."""
    used = facts.where(F.col("measure_id").isin(list(spec.quality + spec.penalties)))
    return _treated_rows(used, _spec_bounds(facts, spec, group), spec, keep=["measure_id"], group=group)


def measure_sums(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """Sums and row counts per provider and measure: scaled quality ``q, q_n`` in units
    of ``10**-places``, penalty scores ``p, p_n``."""
    return (treated_facts(facts, spec)
            .groupBy("provider_id", "measure_id")
            .agg(F.expr("sum(_q)").alias("q"), F.count("_q").alias("q_n"),
                 F.expr("sum(_p)").alias("p"), F.count("_p").alias("p_n")))


def composite_score(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET,
                    group: list[str] | None = None) -> DataFrame:
    """Per provider: quality mean over the configured count, pooled penalty, spread.

    Only providers with at least one quality row and one penalty row appear.
    ``group`` names extra key columns (such as a release) that are scored apart,
    each with scaling bounds of its own.
    """
    rows = treated_facts(facts, spec, group)
    return _finish_composite(_per_provider(rows, spec, None, group), spec, group)


def spec_bounds_from_counts(counts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET,
                            group: list[str] | None = None) -> DataFrame:
    """Bounds (``measure_id, _lo, _hi``) of the spec's scaled measures in a histogram,
    apart for each value of the ``group`` columns."""
    return (counts.where(F.col("measure_id").isin(list(spec.scaled)))
                  .groupBy(*(group or []), "measure_id")
                  .agg(F.min("score").alias("_lo"), F.max("score").alias("_hi")))


def composite_from_counts(counts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET,
                          weight: str = "rows", group: list[str] | None = None,
                          bounds: DataFrame | None = None) -> DataFrame:
    """``composite_score`` from a histogram (provider_id, measure_id, score, rows).

    The histogram is the compact state of a scorecard kept current as facts
    arrive: it has one row per distinct score of a provider and measure, and
    rescoring it gives exactly the scores of the facts it counts. ``group``
    names extra key columns (such as a resampling replicate) scored apart.
    ``bounds`` (from ``spec_bounds_from_counts`` over the whole histogram)
    lets a caller rescore a subset of providers against the full bounds.
    """
    used = counts.where(F.col("measure_id").isin(list(spec.quality + spec.penalties)))
    if bounds is None:
        bounds = _spec_bounds(counts, spec, group)
    else:
        # At most one row per scaled measure of the spec and group.
        bounds = F.broadcast(bounds)
    rows = _treated_rows(used, bounds, spec, keep=[weight], group=group)
    return _finish_composite(_per_provider(rows, spec, weight, group), spec, group)


def hospital_scores(composite: DataFrame, hospitals: DataFrame) -> DataFrame:
    """The scorecard: composite scores with each matching hospital row's attributes."""
    return composite.join(hospitals, "provider_id", "inner").select(*SCORECARD_COLUMNS)


def hospital_order():
    """Scorecard order: best final score first, then provider, name, rating."""
    return [F.col("final_score").desc_nulls_last(), F.col("provider_id").asc_nulls_first(),
            F.col("name").asc_nulls_first(), F.col("rating").asc_nulls_first(),
            F.col("state").asc_nulls_first()]


def best_hospitals(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring scorecard rows, ranked 1..k; rating as an integer."""
    board = leaderboard(scores, hospital_order(), k)
    return board.select("rank", "provider_id", "name", "state",
                        F.col("rating").cast("int").alias("rating"), *SCORE_COLUMNS)


def hospital_rank_all(scores: DataFrame) -> DataFrame:
    """Every scorecard row with its national position 1..n."""
    ranked = global_rank(scores, hospital_order())
    return ranked.select("rank", "provider_id", "name", "state", "final_score")


def top_hospitals_per_state(scores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-scoring rows of every state (NULL is a state of its own)."""
    top = top_k_per_group(scores, ["state"], hospital_order(), k, rank_col="state_rank")
    return top.select("state", "state_rank", "provider_id", "name", "final_score")


def state_scores(scores: DataFrame, by: str = "state") -> DataFrame:
    """Exact mean and population deviation of the final score per group."""
    return mean_and_spread(scores, [by], "final_score").select(by, "stddev", "score")


def best_states(states: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest mean score, ranked."""
    order = [F.col("score").desc_nulls_last(), F.col("state").asc_nulls_first()]
    return leaderboard(states, order, k).select("rank", "state", "stddev", "score")


def scores_by_type_and_ownership(composite: DataFrame, hospitals_raw: DataFrame) -> DataFrame:
    """The state rollup applied to hospital type and ownership."""
    joined = composite.join(
        hospitals_raw.select("provider_id", "hospital_type", "hospital_ownership"),
        "provider_id", "inner")
    return (mean_and_spread(joined, ["hospital_type", "hospital_ownership"], "final_score",
                            count_name="hospitals")
            .select("hospital_type", "hospital_ownership", "hospitals", "score", "stddev"))


def state_score_median(scores: DataFrame) -> DataFrame:
    """Exact median final score per state (mean of the middle two when even).

    Positions come from ``rank_within_groups``, so a state with a large share
    of hospitals is spread over many tasks instead of collected into one.
    """
    ranked = rank_within_groups(scores.select("state", "final_score"), ["state"],
                                [F.col("final_score").asc()], rank_col="_pos")
    n = F.col("group_rows")
    middle = ranked.where((F.col("_pos") == F.floor((n + 1) / 2)) |
                          (F.col("_pos") == F.floor(n / 2) + 1))
    return (middle.groupBy("state")
                  .agg(F.first("group_rows").alias("hospitals"),
                       F.expr(exact_mean_of_rounded_sql("final_score", 5)).alias("median")))


def measure_variability_all(facts: DataFrame) -> DataFrame:
    """Rows and range-scaled deviation of every measure, unscaled scores."""
    return range_scaled_stddev(facts, "measure_id")


def measure_variability(facts: DataFrame, measures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` measures whose scores vary most relative to their range, described."""
    described = measure_variability_all(facts).join(
        measures.select("measure_id", F.col("name").alias("description")), "measure_id")
    order = [F.col("variability").desc_nulls_last(), F.col("measure_id").asc_nulls_first(),
             F.col("description").asc_nulls_first()]
    return described.orderBy(*order).limit(k).select(
        "measure_id", "count", "variability", "description")


def measure_coverage(facts: DataFrame, more_than: int = 100) -> DataFrame:
    """Measures reported by more than ``more_than`` distinct providers."""
    return (facts.groupBy("measure_id")
                 .agg(F.count_distinct("provider_id").alias("providers"))
                 .where(F.col("providers") > more_than))


def missing_measures(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """Configured quality measures each provider did not report."""
    quality = f"CASE WHEN {measure_in_sql(spec.quality)} THEN measure_id END"
    return facts.groupBy("provider_id").agg(
        F.expr(f"CAST({spec.divisor} - count(DISTINCT {quality}) AS BIGINT)").alias("missing"))


def penalty_by_family(facts: DataFrame, spec: ScoringSpec = HOSPITAL_PRESET) -> DataFrame:
    """Mortality and readmission penalties per provider, shown apart."""
    mort = f"CASE WHEN {measure_in_sql(spec.mortality)} THEN score END"
    read = f"CASE WHEN {measure_in_sql(spec.readmission)} THEN score END"
    return (facts.where(F.col("measure_id").isin(list(spec.penalties)))
                 .groupBy("provider_id")
                 .agg(F.expr(exact_mean_sql(mort)).alias("mortality"),
                      F.expr(exact_mean_sql(read)).alias("readmission"),
                      F.count(F.lit(1)).alias("facts")))


def scaled_score_histogram(scaled: DataFrame, bands: int = 10) -> DataFrame:
    """Rows per measure and band of width 100 / bands, ends clamped."""
    width = 100 // bands if 100 % bands == 0 else 100 / bands
    bucket = F.expr(f"CAST(least(greatest(floor(score / {width}), 0), {bands - 1}) AS INT)")
    return (scaled.groupBy("measure_id", bucket.alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("facts")))


def state_penalty_rollup(penalties: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per state: hospital rows with penalty facts and the exact mean of their
    mortality and readmission penalties, shown apart (NULLs skipped)."""
    joined = penalties.join(hospitals.select("provider_id", "state"), "provider_id")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.expr(exact_mean_of_rounded_sql("mortality", 5)).alias("mortality"),
        F.expr(exact_mean_of_rounded_sql("readmission", 5)).alias("readmission"))
