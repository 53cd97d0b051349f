"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC so that day and hour strings are the same
# everywhere, adaptive execution so that small statistic tables are broadcast
# at run time (after their real size is known) and skewed join partitions
# are split, and small Arrow batches for the landing-object parser, whose
# rows are whole objects (a batch of 64 objects of a few MB each stays small).
# Files are looked up by a few tasks, each for many; Spark's own setting starts
# a task per file, which takes longer than reading the landing objects.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the SparkContext). Only when neither is set, as in a local test
    session, a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="sensorlake-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one job run."""
    base = work_dir(spark).rstrip("/")
    return posixpath.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
