"""Session construction and the shared work folder.

Jobs that must cut lineage or publish intermediate results write below the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local-mode session may fall back
to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "tillroll",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode stays on; wall-clock timestamps are ``TIMESTAMP_NTZ`` so the
    session zone only matters for the ``as_of`` default, which is UTC here.
    Adaptive execution re-plans joins and coalesces partitions at run time. It
    also splits keys that hold a large share of the rows, such as a walk-in phone,
    over several tasks, even where that costs one more shuffle later.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.timestampType", "TIMESTAMP_NTZ")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session runs in local mode, a private temporary
    folder is created and registered; on a cluster an unset value is an error
    because a machine-local folder would not survive an executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tillroll-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``Dataset.checkpoint`` has a target folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
