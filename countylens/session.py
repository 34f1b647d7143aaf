"""Session settings and durable scratch locations.

Jobs that write tables or checkpoints take their root from the session: an
explicit ``countylens.lake.dir`` setting, else a fresh folder under the shared
``spark.checkpoint.dir`` that the cluster names. Only a local-mode session may
fall back to a private temporary folder, and only when neither is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "countylens.lake.dir"


def build_session(app_name: str = "countylens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set only where it is unset.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a local session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="countylens-ckpt-"))
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder for layered tables: the configured lake, else under the checkpoint folder."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/countylens-lake"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of a writing job."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df):
    """Write ``df`` once to the reliable checkpoint folder and read it from there.

    Used for small, reused intermediates (county features, residuals): later
    passes read the stored rows instead of recomputing the lineage, and a lost
    executor does not force the upstream joins to run again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
