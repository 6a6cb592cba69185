"""Session helpers: a local session for tests and tools, and shared scratch space.

Scratch data (staged merges, checkpoints) always goes below the folder named
by ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of an executor.  A folder is set here only when the session
has none, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _export_package_path() -> None:
    """Let Python worker processes of a local session import this package."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = os.environ.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = root + (os.pathsep + current if current else "")


def local_session(app_name: str = "tideline", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A ``local[cores]`` session with the settings the library expects (UTC, AQE, no UI)."""
    _export_package_path()
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only when none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
        current = tempfile.mkdtemp(prefix="tideline-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return spark.conf.get(CHECKPOINT_CONF, None) or current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint folder for one run's staged data."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tideline-{purpose}-{uuid.uuid4().hex[:12]}"

