"""Whole runs: raw extracts to curated tables, the stored scorecard and reports.

Every table is written with ``refresh_table``, so a rerun replaces each table as
a whole, readers never see a partly written one, and running again after a stop
gives exactly the tables of one clean run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans import curation as cur
from carelens.plans import scorecard as sc
from carelens.plans import surveys as sv
from carelens.schemas import RAW_TABLES
from carelens.session import reliable_checkpoint
from carelens.sources.csv import multiset_difference, read_raw, register_raw_table, typed_view
from carelens.sources.sinks import current_version, refresh_table
from carelens.sources.tables import Extracts, read_table

CURATED_TABLES = ("hospitals", "measures", "procedures", "surveys")

# Declared schemas of the curated tables, used when reading them back.
CURATED_SCHEMAS = {
    "hospitals": "provider_id string, name string, state string, rating decimal(1,0)",
    "measures": "measure_id string, name string",
    "procedures": "provider_id string, measure_id string, score decimal(10,0)",
    "surveys": "provider_id string, base_score decimal(10,0), consistency_score decimal(10,0)",
}

# The curated fact table is sorted by these columns across and inside its files.
# Parquet keeps the least and greatest value of each row group, so a reader that
# filters on measures skips the row groups of all others. The column itself stays
# in the files, which keeps null and empty ids apart, and a measure with a large
# share of the rows is spread over many tasks by provider.
CLUSTERED_BY = {"procedures": ["measure_id", "provider_id"]}


def _laid_out(plan: DataFrame, name: str) -> DataFrame:
    if name not in CLUSTERED_BY:
        return plan
    n = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = CLUSTERED_BY[name]
    return plan.repartitionByRange(n, *columns).sortWithinPartitions(*columns)


def read_curated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A curated table stored by ``build_curated``, with its declared columns."""
    path = f"{root.rstrip('/')}/{name}"
    return spark.read.schema(CURATED_SCHEMAS[name]).parquet(current_version(spark, path) or path)


def _counts(spark: SparkSession, paths: dict[str, str], name: str = "table_name") -> DataFrame:
    """One row per stored table: its name and the rows read back from it."""
    parts = [read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
                                    .select(F.lit(table).alias(name), "row_count")
             for table, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def curated_plans(extracts: Extracts) -> dict[str, DataFrame]:
    """The four curated tables of a release, as lazy plans."""
    return {
        "hospitals": cur.curate_hospitals(extracts.hospital_general),
        "measures": cur.curate_measures(extracts.measure_dates),
        "procedures": cur.curate_procedures(extracts.effective_care, extracts.readmissions),
        "surveys": cur.curate_surveys(extracts.survey_responses),
    }


def build_curated(spark: SparkSession, extracts: Extracts, out_root: str) -> DataFrame:
    """Write the four curated tables under ``out_root``; report rows read back."""
    root = out_root.rstrip("/")
    paths = {}
    for name, plan in curated_plans(extracts).items():
        paths[name] = refresh_table(_laid_out(plan, name), f"{root}/{name}")
    return _counts(spark, paths)


def report_plans(curated: dict[str, DataFrame], scores: DataFrame) -> dict[str, DataFrame]:
    """The six published reports, from curated tables and the scorecard alone."""
    surveys = sv.survey_scores(curated["surveys"], curated["hospitals"])
    return {
        "best_hospitals": sc.best_hospitals(scores),
        "best_states": sc.best_states(sc.state_scores(scores)),
        "measure_variability": sc.measure_variability(curated["procedures"],
                                                      curated["measures"]),
        "top_survey_scores": sv.top_survey_scores(surveys),
        "rating_survey_corr": sv.rating_survey_corr(surveys),
        "quality_survey_corr": sv.quality_survey_corr(scores, surveys),
    }


def scorecard_end_to_end(spark: SparkSession, extracts: Extracts, out_root: str) -> DataFrame:
    """One scheduled run: curated tables (and the quarantine of rejected fact
    rows beside them), the stored scorecard, the four reports.

    Every output is written under ``out_root``; the result lists each written
    table with its row count.
    """
    root = out_root.rstrip("/")
    build_curated(spark, extracts, f"{root}/curated").collect()
    quarantine = refresh_table(cur.quarantine(extracts.effective_care, extracts.readmissions),
                               f"{root}/curated/quarantine")
    curated = {name: read_curated(spark, f"{root}/curated", name) for name in CURATED_TABLES}
    scores_path = refresh_table(
        sc.hospital_scores(sc.composite_score(curated["procedures"]), curated["hospitals"]),
        f"{root}/hospital_scores")
    scores = read_table(spark, scores_path)
    paths = {name: f"{root}/curated/{name}" for name in CURATED_TABLES}
    paths["quarantine"] = quarantine
    paths["hospital_scores"] = scores_path
    for name, report in report_plans(curated, scores).items():
        paths[name] = refresh_table(report, f"{root}/reports/{name}")
    return _counts(spark, paths)


# How each report goes into the common table of answers: its order (None if it has one
# row), and the SQL of the item and of the value that it states.
ANSWERS = {
    "best_hospitals": ("rank", "provider_id", "final_score"),
    "best_states": ("rank", "state", "score"),
    "measure_variability": ("variability DESC NULLS LAST, measure_id NULLS FIRST, description NULLS FIRST",
                            "measure_id", "variability"),
    "top_survey_scores": ("score DESC NULLS LAST, provider_id NULLS FIRST, name NULLS FIRST, "
                          "rating NULLS FIRST, state NULLS FIRST", "provider_id", "score"),
    "rating_survey_corr": (None, "NULL", "correlation"),
    "quality_survey_corr": (None, "NULL", "correlation"),
}


def answers_from_curated(spark: SparkSession, root: str) -> DataFrame:
    """The published reports in one table, read only from the curated tables in ``root``.

    Columns ``report, position, item, value``. No raw text is parsed and the stored
    tables stay as they are.
    """
    curated = {name: read_curated(spark, root, name) for name in CURATED_TABLES}
    # Three reports need the scorecard; the checkpoint keeps it from being computed thrice.
    scores = reliable_checkpoint(
        sc.hospital_scores(sc.composite_score(curated["procedures"]), curated["hospitals"]))
    parts = []
    for name, report in report_plans(curated, scores).items():
        order, item, value = ANSWERS[name]
        # Reports have ten rows at most, so one task numbers them.
        position = f"row_number() OVER (ORDER BY {order})" if order else "1"
        parts.append(report.selectExpr(f"'{name}' AS report", f"CAST({position} AS BIGINT) AS position",
                                       f"CAST({item} AS STRING) AS item", f"CAST({value} AS DOUBLE) AS value"))
    return reduce(DataFrame.unionByName, parts)


def landing_report(spark: SparkSession, sources: dict[str, DataFrame],
                   landed: dict[str, str]) -> DataFrame:
    """Per table: rows read back from its landed folder and multiset mismatches
    against the source rows (landing times compared as instants)."""
    parts = []
    for table, folder in landed.items():
        back = typed_view(read_raw(spark, folder, table))
        source = sources[table].select(*back.columns)
        # One aggregate over landed rows tagged 1 and mismatching rows tagged 2.
        tagged = (back.select(F.lit(1).alias("_kind"))
                      .unionByName(multiset_difference(source, back)
                                   .select(F.lit(2).alias("_kind"))))
        parts.append(tagged.agg(
            F.count(F.when(F.col("_kind") == 1, True)).alias("row_count"),
            F.count(F.when(F.col("_kind") == 2, True)).alias("mismatched_rows"))
            .select(F.lit(table).alias("table_name"), "row_count", "mismatched_rows"))
    return reduce(DataFrame.unionByName, parts)


def catalog_name(table: str, prefix: str = "raw_") -> str:
    """Catalog name of a registered raw extract (``raw_effective_care``)."""
    return f"{prefix}{table}"


def register_landed(spark: SparkSession, landed: dict[str, str], prefix: str = "raw_"
                    ) -> DataFrame:
    """Declare a catalog table over each landed folder and count through the name."""
    for table, folder in landed.items():
        register_raw_table(spark, catalog_name(table, prefix), table, folder)
    parts = [spark.table(catalog_name(table, prefix)).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(table).alias("table_name"), "row_count")
             for table in landed]
    return reduce(DataFrame.unionByName, parts)


def raw_sources(extracts: Extracts, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: extracts.read(t) for t in tables}
