"""Session construction and the shared work folder.

Jobs that must write (round trips, partitioned stores, streaming targets) write below
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage so that a lost executor's work can be recomputed elsewhere. Only a
``local`` master may fall back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is designed around.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce small shuffle outputs only down to 256 KB partitions, so CPU-heavy
    # stages (JSON validation, regular expressions) over small inputs stay parallel;
    # large inputs are still cut at the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "forja",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults.

    With ``master=None`` the master comes from the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example "
            "an object-store or HDFS folder) before running jobs that write")
    folder = tempfile.mkdtemp(prefix="forja-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside a folder of one-Parquet-per-table inputs."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_table_path(tables_dir: str, name: str) -> str:
    """A file-stream source path for the single file ``<name>.parquet``.

    A file stream source over a plain file path treats it as a partition base path,
    which must be a folder; the equivalent one-alternative glob ``{<name>.parquet}``
    matches exactly that file and has no base path.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
