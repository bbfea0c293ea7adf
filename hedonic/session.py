"""Session set-up and the shared work folder.

Jobs that write intermediate tables, fitted models or stream checkpoints put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local session without it gets a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "hedonic",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Let the JVM compile the code that Spark makes for rows of many columns.

    The JVM only interprets methods of more than 8,000 bytes, which is several times slower.
    Beyond this limit Spark splits the code into smaller methods. A limit that the session already has stays.
    """
    if spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, "8000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new temporary folder; a cluster session
    without one is a configuration error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="hedonic-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unique path for one run of ``job`` under the checkpoint root; writers make the folder."""
    root = checkpoint_root(spark)
    return f"{root}/hedonic/{job}/{uuid.uuid4().hex}"
