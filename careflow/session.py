"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every careflow session relies on: UTC timestamps, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions),
# and no web UI.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Sizing for a cluster reading tens of terabytes (applied when no master is
# given, i.e. under spark-submit, unless overridden). Scans take 512 MiB
# splits (about 200 thousand tasks per 100 TiB rather than 800 thousand).
# Jobs read one delivery or shuffle aggregated rows, for which 8192 partitions
# hold some terabytes at 512 MiB each; adaptive execution coalesces smaller
# shuffles. More partitions would multiply the blocks that every scan task
# writes: give build_session a larger number for jobs that shuffle a whole
# history. Skewed join partitions above 1 GiB are split.
CLUSTER_DEFAULTS: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": str(512 << 20),
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(512 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
    "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
}


def build_session(
    master: str | None = None,
    app_name: str = "careflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with careflow's defaults; ``master`` None leaves it to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if not master:
        conf.update(CLUSTER_DEFAULTS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that stage files, keep streaming progress or cut lineage write
    below it, never to a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for working files")
        # A single-machine session has no shared storage to name; its own
        # scratch folder is shared by all of its executors.
        path = tempfile.mkdtemp(prefix="careflow-")
        spark.sparkContext.setCheckpointDir(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/careflow/{label}-{uuid.uuid4().hex[:12]}"
