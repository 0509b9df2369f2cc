"""Spark session settings the jobs are tuned for.

On a cluster the session normally comes from the platform; ``configure`` only
sets what the jobs rely on (adaptive execution with skew-join splitting) and
leaves any value already set alone.  No job depends on the session time zone:
landing times are wall-clock timestamps and day arithmetic stays wall-clock.  ``local_session``
builds a session for a single machine, used by tests and the command line.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive query execution re-plans joins from
# measured shuffle sizes, coalesces small partitions and splits skewed join
# partitions (one client or one account range can hold a large share of rows).
# The Java machine never compiles methods of over 8,000 bytes; stages of wide rows
# that would need one run as separate operators, whose methods are small.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` where the session has no value of its own."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "clearfee", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a single-machine session with the UI switched off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder that
    checkpoints and the tables jobs write go to.
    Spark's debugging aid that records where every column expression was written
    is off: plans hold tens of thousands of them, and it takes a third of the time to
    build a plan.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("CLEARFEE_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a single-machine
    session without that setting gets a fresh private folder of its own; a
    cluster session without it is an error, since a machine-local folder
    does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        import tempfile
        root = tempfile.mkdtemp(prefix="clearfee-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint root for tables a job writes."""
    base = spark.conf.get("spark.clearfee.lake.dir", None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/clearfee/{name}"
