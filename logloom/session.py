"""Session and shared-folder helpers.

Jobs that store tables or run streams need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "logloom", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the analyses rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions (one machine may hold a
    third of all lines).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and stream checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local master a
    temporary folder is taken and registered; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    an executor.
    """
    context = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and context is not None:
        base = context.getCheckpointDir()
    if not base:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="logloom-")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except (AttributeError, NotImplementedError):
        return None


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
