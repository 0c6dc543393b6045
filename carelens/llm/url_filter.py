"""URL filtering by rules and a classifier for the URLs that no rule fits.

A rule names a host and all its subdomains, with the start of a path if need
be; the longest rule that fits decides. For the rest, a logistic regression on
hashed character n-grams of host and path learns from a small labelled table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FEATURES = 1 << 16
#: Labelled URLs the classifier is trained on, at most.
TRAINING_URLS = 20_000


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = f"substring(`{url}`, instr(`{url}`, '://') + 3)"
    found = f"coalesce(instr(`{url}`, '://') > 0, false)"
    host = f"regexp_extract({rest}, '^[^/?#]*', 0)"
    lowered = F.translate(F.expr(host), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.expr(f"regexp_extract({rest}, '(?s)^[^/?#]*([^?#]*)', 1)")
    return F.when(F.expr(found), lowered).otherwise(""), F.when(F.expr(found), path).otherwise("")


def longest_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest of ``rules`` that fits, or null."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, start = rule.partition("/")
        fits = ((F.col(host) == site) | F.endswith(F.col(host), F.lit("." + site))) & F.startswith(
            F.col(path), F.lit("/" + start))
        choice = F.when(fits, F.lit(rule)).otherwise(choice)
    return choice


def character_ngrams(host: str = "host", path: str = "path") -> Column:
    """All runs of 3 and 4 characters of host and path, each marked with its part."""
    def grams(part: str, mark: str, n: int) -> str:
        text = f"concat('^', `{part}`, '$')"
        return (f"transform(sequence(1, greatest(1, length({text}) - {n - 1})), "
                f"i -> concat('{mark}', substring({text}, i, {n})))")
    parts = [grams(p, m, n) for p, m in ((host, "h"), (path, "p")) for n in (3, 4)]
    return F.expr(f"concat({', '.join(parts)})")


def train_classifier(labelled: DataFrame, max_urls: int = TRAINING_URLS) -> PipelineModel | None:
    """Fit on up to ``max_urls`` distinct rows of (host, path, verdict), chosen by hash.

    None if there are no labelled rows with both verdicts; then every other URL
    is allowed.
    """
    sample = (labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
                      .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_urls))
    sample = Workspace(labelled.sparkSession, "url-filter").save(sample, "labelled")
    if sample.select("label").distinct().count() < 2:
        return None
    features = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_probability",
                               rawPredictionCol="_raw", predictionCol="_blocked", maxIter=40, regParam=1e-3,
                               standardization=False)
    rows = features.transform(sample.withColumn("_grams", character_ngrams())).select("label", "_features")
    return PipelineModel([features, model.fit(rows)])


def judge_urls(urls: DataFrame, rules: dict[str, str], classifier: PipelineModel | None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``urls``: its id, host, path, the rule that fits and the verdict."""
    host, path = host_and_path(url_col)
    parts = urls.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", longest_rule(rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    if classifier is None:
        return ruled.withColumn("verdict", F.coalesce(verdict, F.lit("allow")))
    scored = classifier.transform(ruled.withColumn("_grams", character_ngrams()))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return scored.select(id_col, "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of a folder; URLs that a rule decides teach the classifier."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    ruled = judge_urls(pages, RULES, None).where("rule IS NOT NULL")
    return judge_urls(pages, RULES, train_classifier(ruled))
