"""Spark session settings and the shared work folder.

Jobs that materialise intermediate results (checkpoints, staged tables,
streaming state) keep them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so that a
lost executor's work can be recomputed or re-read by another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every carelens job relies on: adaptive execution to size shuffles
# and split skewed join partitions at run time, UTC for landing timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Compare lists of up to this many measures with each row group's bounds value by
    # value; a longer list is only compared as one range from its least to its greatest.
    "spark.sql.parquet.pushdown.inFilterThreshold": "64",
    # Remove checkpoint files once the datasets that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "carelens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``checkpoint_dir`` is applied only if the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
    root = checkpoint_root(spark, required=False)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A single-machine session
    (``local`` master) without one gets a private temporary folder, since
    there every task runs on the machine that owns it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="carelens-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/carelens/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executor
    that wrote them, so later stages never recompute (or re-randomise) it.
    An eager checkpoint runs one job to evaluate the rows and a second one to
    write them; persisting in between lets the write read the evaluated rows
    instead of computing the input again.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
