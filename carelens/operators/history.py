"""Attributes of keyed rows over successive releases, as periods of validity.

A period is an unbroken run of releases that list a key with the same
attributes. ``validity_periods`` finds all periods of a set of releases in one
pass; ``next_periods`` extends known periods by one more release. Both give the
same periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(rows: DataFrame, releases: DataFrame, key: str, attributes: list[str]
                     ) -> DataFrame:
    """Periods of every key: ``valid_from``, ``valid_to`` (exclusive), attributes.

    ``rows`` has one row per ``release`` and key. ``releases`` has one row per
    release with its ``position`` from 1 and the ``next_release``, null for the
    newest, whose periods therefore stay open.
    """
    by_key = Window.partitionBy(key).orderBy("position")
    # The window holds one key's releases, never more rows than there are releases.
    runs = (rows.join(releases, "release")
                .withColumn("_before", F.lag(F.struct("position", *attributes)).over(by_key))
                .withColumn("_goes_on", F.expr(" AND ".join(
                    ["_before.position = position - 1"] + [f"{a} <=> _before.{a}" for a in attributes])))
                .withColumn("_run", F.sum(F.expr("CASE WHEN _goes_on THEN 0 ELSE 1 END")).over(by_key)))
    return (runs.groupBy(key, "_run", *attributes)
                .agg(F.min("release").alias("valid_from"),
                     F.max_by("next_release", "position").alias("valid_to"))
                .select(key, "valid_from", "valid_to", *attributes))


def next_periods(periods: DataFrame, rows: DataFrame, release: str, key: str,
                 attributes: list[str]) -> DataFrame:
    """``periods`` after one more release, which ``rows`` lists by key.

    An open period goes on if the release lists the key with the same attributes,
    otherwise the release ends it. What no open period covers starts a new one.
    Adding the newest release once more therefore changes nothing.
    """
    ended = periods.where(F.col("valid_to").isNotNull())
    going, listed = periods.where(F.col("valid_to").isNull()).alias("p"), rows.alias("r")
    same = F.expr(" AND ".join(f"p.{c} <=> r.{c}" for c in [key, *attributes]))
    either = [F.coalesce(f"p.{c}", f"r.{c}").alias(c) for c in [key, *attributes]]
    now = (going.withColumn("_open", F.lit(True)).alias("p")
                .join(listed.withColumn("_listed", F.lit(True)).alias("r"), same, "full")
                .select(either[0], F.coalesce("valid_from", F.lit(release)).alias("valid_from"),
                        F.when(F.col("_listed").isNull(), F.lit(release)).alias("valid_to"),
                        *either[1:]))
    return ended.unionByName(now)
