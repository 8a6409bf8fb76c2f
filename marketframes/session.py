"""Spark session settings and shared scratch locations.

Jobs never pick a machine-local folder on their own: anything they must
materialise (lineage cuts, written tables) goes under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh temporary folder, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketframes",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps dates stable; AQE coalesces small shuffles and
    splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Spark's own limit on what it sends to a Python worker at once, and one that suits long texts.
BATCH_BYTES, SPARK_BATCH_BYTES, TEXT_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "2m"


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, unless the session names a limit of its own.

    Executors hold several copies of a batch at once, so its size counts many times.
    """
    if spark.conf.get(BATCH_BYTES) == SPARK_BATCH_BYTES:
        spark.conf.set(BATCH_BYTES, TEXT_BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Returns the folder the context already uses; setting it again would nest a
    new folder in it each time.  Else reads ``spark.checkpoint.dir``.  When that
    is unset on a local-mode session a fresh temporary folder is registered;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="marketframes-ckpt-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/marketframes/{name}-{uuid.uuid4().hex[:12]}"
