"""Session helpers: a local session for command-line runs, and the shared work folder.

Jobs that must cut lineage or keep progress (incremental writes, streams) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. It is read
from the session; only when it is unset (a laptop or a test) is a fresh folder made.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "ledgerframe", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session sized for a single machine, with AQE on and the web UI off."""
    parts = shuffle_partitions or (os.cpu_count() or 8)
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LEDGERFRAME_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Where none is set, a local session gets a fresh folder on its own disk; on a
    cluster the other machines could not see one, so that is an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        conf = tempfile.mkdtemp(prefix="ledgerframe-ckpt-")
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
