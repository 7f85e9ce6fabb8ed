"""Session construction and the shared work folder.

Jobs that write intermediate tables or outputs put them under the folder the
cluster names in ``spark.checkpoint.dir``. The library only reads that
setting; a caller that runs without one (a laptop, a test) must supply a
folder of its own through :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time so that timestamps without zone read the same everywhere,
    adaptive execution for runtime coalescing and skew splitting, and no UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when no folder is configured: a machine-local default would break
    as soon as executors run on other hosts.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"
