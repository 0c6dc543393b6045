"""Peer clusters, the rating model and bootstrap rank intervals."""

from __future__ import annotations

import os
from carelens.plans import jobs
from carelens.sources.tables import read_table

from .conftest import release


def test_every_scored_hospital_gets_one_stable_cluster(spark):
    root = release("sf0.01")
    first = {(r.provider_id, r.name): r.cluster
             for r in jobs.hospital_peer_clusters(spark, root).collect()}
    again = {(r.provider_id, r.name): r.cluster
             for r in jobs.hospital_peer_clusters(spark, root).collect()}
    assert first == again
    profiled = {r.provider_id for r in jobs.scaled_quality_facts(spark, root)
                .select("provider_id").distinct().collect()}
    hospitals = {r.provider_id for r in jobs.curated_hospitals(spark, root).collect()}
    assert {p for p, _ in first} == profiled & hospitals
    assert set(first.values()) <= set(range(6))


def test_unrated_hospitals_get_a_rating(spark):
    root = release("sf0.01")
    rows = jobs.rating_from_measures_model(spark, root).collect()
    assert rows and all(1 <= r.predicted_rating <= 5 and 0 < r.probability <= 1 for r in rows)


def test_a_stored_scorecard_is_used_and_left_unchanged(spark, scratch_dir):
    root, out = release("sf0.001"), f"{scratch_dir}/stored"
    first = jobs.quality_survey_corr(spark, root, out).collect()
    files = read_table(spark, f"{out}/hospital_scores").inputFiles()
    assert jobs.quality_survey_corr(spark, root, out).collect() == first
    assert read_table(spark, f"{out}/hospital_scores").inputFiles() == files
    assert os.listdir(f"{out}/hospital_scores") == ["version-000000001"]
