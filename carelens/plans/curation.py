"""Curation: raw extracts to the four curated tables.

Each transform is one projection (plus a filter) over a raw extract, so it
is a map-only plan: no shuffle, and the columns it drops are never read
from the Parquet scan. Rows are never deduplicated; repeats in the raw
extracts stay repeats in the curated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.text import VOLUME_BAND_CODES, parse_rating_sql, parse_score_sql
from carelens.operators.filters import filter_not_null, project_rename

FACT_COLUMNS = ["provider_id", "measure_id", "score"]

# Score rules per fact source: the care extract rewrites volume-band labels
# to codes before parsing, the readmission extract parses as is.
SOURCE_LABELS = {"effective_care": VOLUME_BAND_CODES, "readmissions": None}


def curated_score_sql(source: str, raw_score: str = "score", labels=None) -> str:
    """The curated score of a fact source, as Spark SQL text.

    ``labels`` replaces the care extract's volume-band map, for example with
    a fourth level: ``(("Very High", "4"), ("Low", "1"), ("Medium", "2"),
    ("High", "3"))``.
    """
    if labels is None:
        labels = SOURCE_LABELS[source]
    return parse_score_sql(raw_score, labels)


def curated_score(source: str, raw_score: str = "score", labels=None):
    """The curated score expression for a fact source."""
    return F.expr(curated_score_sql(source, raw_score, labels))


def curate_hospitals(raw: DataFrame) -> DataFrame:
    """Provider dimension: id, name, state and a numeric rating; drops no rows."""
    return raw.select(
        "provider_id",
        F.col("hospital_name").alias("name"),
        "state",
        F.expr(parse_rating_sql("hospital_overall_rating")).alias("rating"),
    )


def curate_measures(raw: DataFrame) -> DataFrame:
    """Measure lookup from id to description, one row per listed window."""
    return project_rename(raw, {"measure_id": "measure_id", "measure_name": "name"})


def curate_fact_source(raw: DataFrame, source: str, keep=(),
                       keep_unparsed: bool = False, labels=None) -> DataFrame:
    """Typed facts of one source; rows whose score does not parse are dropped.

    With ``keep_unparsed`` those rows stay with a NULL score. Consumers whose
    aggregates skip NULLs anyway (the scorecard) use this form: the NULL
    filter would otherwise be pushed below the projection and parse every
    score twice.
    """
    typed = raw.select("provider_id", "measure_id",
                       curated_score(source, labels=labels).alias("score"), *keep)
    return typed if keep_unparsed else filter_not_null(typed, "score")


def curate_effective_care(raw: DataFrame, labels=None) -> DataFrame:
    """Process-of-care facts: volume bands become codes 1-3 (or ``labels``),
    scores whole numbers."""
    return curate_fact_source(raw, "effective_care", labels=labels)


def curate_readmissions(raw: DataFrame) -> DataFrame:
    """Death and return-rate facts; no label rewriting."""
    return curate_fact_source(raw, "readmissions")


def curate_procedures(care: DataFrame, readmissions: DataFrame,
                      keep_unparsed: bool = False) -> DataFrame:
    """The long fact table: all curated care rows followed by all readmission rows."""
    return (curate_fact_source(care, "effective_care", keep_unparsed=keep_unparsed)
            .unionByName(curate_fact_source(readmissions, "readmissions",
                                            keep_unparsed=keep_unparsed)))


def curate_surveys(raw: DataFrame) -> DataFrame:
    """Both survey score components as numbers; rows missing either are dropped."""
    return (raw.select(
                F.col("provider_number").alias("provider_id"),
                F.expr(parse_score_sql("hcahps_base_score")).alias("base_score"),
                F.expr(parse_score_sql("hcahps_consistency_score")).alias("consistency_score"))
            .transform(lambda df: filter_not_null(df, "base_score", "consistency_score")))


def facts_with_state(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Curated facts that keep the state text of their own raw row."""
    return (curate_fact_source(care, "effective_care", keep=["state"])
            .unionByName(curate_fact_source(readmissions, "readmissions", keep=["state"])))


def quarantine(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Raw fact rows that curation rejects, with their original score text.

    Per source, these rows plus the curated rows are exactly the raw rows.
    """
    def rejected(raw: DataFrame, source: str) -> DataFrame:
        return (raw.where(f"({curated_score_sql(source)}) IS NULL")
                   .select(F.lit(source).alias("source"), "provider_id", "measure_id",
                           F.col("score").alias("raw_score"), "received_at"))
    return rejected(care, "effective_care").unionByName(rejected(readmissions, "readmissions"))


def raw_facts(care: DataFrame, readmissions: DataFrame, *columns: str) -> DataFrame:
    """Raw rows of both fact sources with a ``source`` column, repeats kept."""
    cols = list(columns)
    return (care.select(F.lit("effective_care").alias("source"), *cols)
                .unionByName(readmissions.select(F.lit("readmissions").alias("source"), *cols)))
