"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC calendar days, adaptive execution for skewed
# keys and coalesced shuffles, streaming state kept in RocksDB (on local disk
# of the executors, checkpointed to the shared folder) instead of the JVM
# heap, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starmart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings above; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session with none configured gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def sizing_conf(shuffle_bytes: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Settings sized for a job whose biggest shuffle moves about ``shuffle_bytes``.

    The initial number of shuffle partitions gives each reducer about
    ``target_partition_bytes`` (256 MiB by default), never fewer than 200;
    adaptive execution then coalesces small ones and splits skewed ones
    around the same advisory size. Input splits are read at 256 MiB so a
    scan task stays within executor memory while keeping task counts sane.
    For a 100 TB raw table whose pruned shuffle moves some 20 TB, this gives
    about 80,000 partitions.
    """
    partitions = max(200, -(-int(shuffle_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024**2),
    }
