"""Session helpers: building a session and choosing where jobs write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the record jobs need on any session.  Nested-field aliasing through
# stacked generators mis-binds attributes on the plans these jobs build, so it
# is switched off; it only narrows struct reads and changes no result.
REQUIRED_CONF = {
    "spark.sql.optimizer.expression.nestedPruning.enabled": "false",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "false",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    # task commits move files straight into place; the job commit no longer
    # renames every file of a folder-per-group output one by one
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "recordqa") -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the record jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set on
    the SparkContext).  Only a local-mode session without one gets a fresh
    folder of its own, as in tests.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="recordqa-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job, under the shared folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "recordqa-output", f"{job}-{uuid.uuid4().hex[:12]}")
