"""Several releases side by side: the history of hospitals, and what moved the ranking.

The release tables have the columns of the extracts plus ``release``, a text that
sorts in time order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.text import parse_rating_sql
from carelens.operators.history import next_periods, validity_periods
from carelens.operators.merge import merge_into_table, read_latest
from carelens.operators.ranking import rank_within_groups
from carelens.plans import curation as cur
from carelens.plans import scorecard as sc
from carelens.sources.sinks import current_version, refresh_table
from carelens.sources.tables import read_table

ATTRIBUTES = ["name", "state", "ownership", "rating"]

#: What makes two fact rows the same fact, and the layout of a stored copy of a release.
FACT = ["source", "provider_id", "measure_id", "score"]
COPY_SCHEMA = ", ".join(f"{c} string" for c in [*FACT, "release"]) + ", copies bigint"

#: Fact rows that one task counts.
ROWS_PER_TASK = 250_000


def release_order(*tables: DataFrame) -> DataFrame:
    """Every release of the tables: its position from 1 and its neighbours in time."""
    found = reduce(DataFrame.union, [t.select("release") for t in tables]).distinct()
    # One row per release: a handful, whatever the size of the tables.
    in_time = Window.orderBy("release")
    return found.where(F.col("release").isNotNull()).select(
        "release", F.row_number().over(in_time).alias("position"),
        F.lag("release").over(in_time).alias("previous_release"),
        F.lead("release").over(in_time).alias("next_release"))


def listed_hospitals(raw: DataFrame) -> DataFrame:
    """One row per release and provider that it lists, with curated attributes.

    Of several rows of a provider, the one with the greatest rating counts, then the
    greatest name, state and ownership; null is lowest.
    """
    typed = raw.select("release", "provider_id", F.struct(
        F.expr(parse_rating_sql("hospital_overall_rating")).alias("rating"),
        F.col("hospital_name").alias("name"), "state",
        F.col("hospital_ownership").alias("ownership")).alias("row"))
    best = typed.groupBy("release", "provider_id").agg(F.max("row").alias("row"))
    return best.select("release", "provider_id", *[f"row.{a}" for a in ATTRIBUTES])


def hospital_periods(raw: DataFrame) -> DataFrame:
    """The periods of validity of every hospital over all releases of ``raw`` at once."""
    return validity_periods(listed_hospitals(raw), release_order(raw), "provider_id", ATTRIBUTES)


def known_releases(spark: SparkSession, path: str) -> list[str]:
    """The releases that the history stored at ``path`` covers, in time order."""
    table = f"{path}/releases"
    if not current_version(spark, table):
        return []
    return sorted(r.release for r in read_table(spark, table).collect())


def add_releases(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """Bring the hospital history stored at ``path`` up to date; return its periods.

    Releases that the history covers already are skipped. A new history takes all
    releases in one pass; later ones are added in time order. The list of covered
    releases is written last, and adding the newest release once more changes
    nothing, so a stopped run can simply be repeated. A release older than the
    newest one covered raises ``ValueError``.
    """
    known = known_releases(spark, path)
    present = sorted(r.release for r in release_order(raw).select("release").collect())
    new = [r for r in present if r not in known]
    if known and new and new[0] < known[-1]:
        raise ValueError(f"release {new[0]} is older than {known[-1]}, which the history covers already")
    if not known:
        refresh_table(hospital_periods(raw), f"{path}/periods")
        _store_releases(spark, path, present)
        return read_table(spark, f"{path}/periods")
    for release in new:
        rows = listed_hospitals(raw.where(F.col("release") == release)).drop("release")
        periods = next_periods(read_table(spark, f"{path}/periods"), rows, release, "provider_id", ATTRIBUTES)
        refresh_table(periods, f"{path}/periods")
        known = [*known, release]
        _store_releases(spark, path, known)
    return read_table(spark, f"{path}/periods")


def _store_releases(spark: SparkSession, path: str, releases: list[str]) -> None:
    rows = spark.createDataFrame([(r,) for r in releases], "release string")
    refresh_table(rows.coalesce(1), f"{path}/releases")


def ranked_releases(care: DataFrame, readmissions: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every release scored on its own: ``release, provider_id, rank, score``.

    Providers that the release's hospital table doesn't list are left out.
    """
    facts = (cur.curate_fact_source(care, "effective_care", keep=["release"], keep_unparsed=True)
             .unionByName(cur.curate_fact_source(readmissions, "readmissions", keep=["release"],
                                                 keep_unparsed=True)))
    scores = (sc.composite_score(facts, group=["release"])
              .select("release", "provider_id", F.col("final_score").alias("score"))
              .join(hospitals.select("release", "provider_id"), ["release", "provider_id"], "left_semi"))
    order = [F.col("score").desc(), F.col("provider_id").asc()]
    return rank_within_groups(scores, ["release"], order).drop("group_rows")


def scorecard_release_diff(care: DataFrame, readmissions: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Providers whose rank or final score changed from one release to the next.

    A release counts if any of the three tables has it, so a release without facts
    shows every provider of its neighbours as ranked in one of them only.
    """
    # At most one row per release on this side of each join.
    releases = F.broadcast(release_order(care, readmissions, hospitals))
    ranked = ranked_releases(care, readmissions, hospitals)
    later = (ranked.join(releases.where("previous_release IS NOT NULL"), "release")
                   .select("release", "provider_id", F.col("rank").alias("new_rank"),
                           F.col("score").alias("new_score")))
    earlier = (ranked.join(releases.where("next_release IS NOT NULL"), "release")
                     .select(F.col("next_release").alias("release"), "provider_id",
                             F.col("rank").alias("old_rank"), F.col("score").alias("old_score")))
    changed = "NOT (old_rank <=> new_rank AND old_score <=> new_score)"
    return (earlier.join(later, ["release", "provider_id"], "full").where(changed)
                   .join(releases, "release")
                   .select("release", "previous_release", "provider_id",
                           "old_rank", "new_rank", "old_score", "new_score"))


def counted_facts(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """The rows of every release and fact (``copies``), with the release's neighbours in time."""
    # These texts shrink so much in a shuffle that tasks sized by their bytes would count
    # very many facts at once. With a fact's releases in one task, comparing them needs no
    # further shuffle.
    tasks = 1 + (care.count() + readmissions.count()) // ROWS_PER_TASK
    # One row per release on the broadcast side.
    return (cur.raw_facts(care, readmissions, "release", *FACT[1:]).repartition(tasks, *FACT)
               .groupBy("release", *FACT).agg(F.count(F.lit(1)).alias("copies"))
               .join(F.broadcast(release_order(care, readmissions)), "release"))


def fact_release_changes(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Facts that a release has more or fewer rows of than the release before it.

    Text is compared exactly and nulls are equal. A corrected score gives two rows, one
    for the old text and one for the new. A release that one table lacks is empty there.
    """
    # Every count is the new one of its own release and the old one of the next.
    sides = counted_facts(care, readmissions).select(*FACT, F.expr("""inline(array(
        struct(CASE WHEN previous_release IS NOT NULL THEN release END AS release,
               0L AS old_copies, copies AS new_copies),
        struct(next_release AS release, copies AS old_copies, 0L AS new_copies)))"""))
    changed = (sides.where("release IS NOT NULL").groupBy("release", *FACT)
                    .agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
                    .where("old_copies <> new_copies"))
    releases = release_order(care, readmissions).select("release", "previous_release")
    return (changed.join(F.broadcast(releases), "release")
                   .select("release", "previous_release", *FACT, "old_copies", "new_copies"))


def store_first_release(care: DataFrame, readmissions: DataFrame, path: str) -> None:
    """Store the earliest release as the copy at ``path``; a copy that is ahead stays as it is."""
    first = counted_facts(care, readmissions).where("previous_release IS NULL")
    merge_into_table(first.select(*FACT, "release", "copies"), path, FACT, ["release"])


def apply_fact_changes(changes: DataFrame, path: str) -> None:
    """Bring the copy at ``path`` up to the newest release of ``changes``.

    Each fact takes the count of its latest change, so applying changes again, or in
    several parts, gives the same copy. Only the changes are written.
    """
    merge_into_table(changes.select(*FACT, "release", F.col("new_copies").alias("copies")), path, FACT, ["release"])


def stored_copy(spark: SparkSession, path: str) -> DataFrame:
    """The facts of the copy at ``path`` with their row counts; withdrawn facts are left out."""
    return read_latest(spark, path, COPY_SCHEMA, FACT, ["release"]).where("copies > 0").select(*FACT, "copies")
