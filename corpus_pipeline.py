"""From raw documents to packed training sequences.

Five stages in a row; each reads what the one before it kept:

1. language ID drops documents without a recognisable language,
2. exact deduplication keeps one of each group of equal texts,
3. near-duplicate detection keeps one of each class of similar texts,
4. mixing repeats or thins sources to their target weights,
5. packing places the documents' tokens into sequences of one length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.exact_dedup import DigestIndex, drop_copies
from carelens.llm.language_id import UNDETERMINED, language_of, train_profiles
from carelens.llm.mixing import mix_sources
from carelens.llm.near_dedup import drop_near_duplicates
from carelens.llm.packing import pack_documents, tokenizer_file
from carelens.llm.storage import Workspace

#: A document less like every language than this is rejected,
LEAST_LANGUAGE_SCORE = 0.1
#: if it has so many letters. The score of shorter ones is often low by chance.
LEAST_LETTERS = 60


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and longer texts unlike all languages that ``docs`` are labelled with."""
    found = language_of(F.col("text"), train_profiles(docs))
    judged = docs.withColumn("_pipeline_language", found)
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    return judged.where((F.col("_pipeline_language.lang") != UNDETERMINED)
                        & ((F.col("_pipeline_language.score") >= LEAST_LANGUAGE_SCORE)
                           | (letters < LEAST_LETTERS))).drop("_pipeline_language")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with equal texts."""
    with DigestIndex(spark, Workspace(spark, "digest-index").path("index")) as index:
        return drop_copies(docs, index)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin large ones; copies keep their doc_id."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan the training sequences: one row per piece of a document."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_copy),
    ("MinHash near-dedup", keep_one_of_each_class),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
