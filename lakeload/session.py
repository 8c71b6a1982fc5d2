"""Session construction and the shared work folder.

Jobs that write intermediate tables (manifests, expansions, staged members, target tables) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage
so that a lost executor's work can be re-read by another one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "lakeload", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None, local_memory: str = "4g") -> SparkSession:
    """A session with the settings the operators assume: UTC, adaptive execution, no web UI.

    A local session (one JVM for driver and executors) gets ``local_memory`` of heap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Archives travel to Python in Arrow batches; bound a batch by bytes, not only rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    )
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
        if CHECKPOINT_CONF not in (extra or {}):
            builder = builder.config(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="lakeload-"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local session without it gets a fresh folder of its
    own, which is registered as the checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="lakeload-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared work folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when it lives elsewhere."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path or ":" in path.split("/")[0]:
        return None
    return os.path.abspath(path)
