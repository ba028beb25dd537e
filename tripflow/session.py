"""Session settings the trip jobs rely on."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

# Settings every trip job expects. Trip times are wall-clock values, so the
# session zone is pinned to UTC and never shifts them; AQE re-plans shuffles
# from runtime sizes (coalescing small partitions, splitting skewed ones).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_CONF` to a running session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


MB = 1 << 20
# Target size of one scan split and of one shuffle partition after AQE coalescing.
TARGET_PARTITION_BYTES = 256 * MB


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Sizing for a run over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Scan splits and shuffle partitions aim at :data:`TARGET_PARTITION_BYTES`,
    so a task's working set stays well inside executor memory at any table
    size. The initial shuffle partition count aims at about 1 GiB of input per
    partition, held between two and four waves of the cluster's cores so the
    number of shuffle blocks (map tasks x partitions) stays manageable; AQE then
    coalesces the small shuffles of per-month summaries toward the target size
    and splits skewed partitions. Streaming state (one key per feed page, one
    per month and payment type) lives in RocksDB.
    """
    wanted = math.ceil(input_bytes / (1024 * MB))
    partitions = min(max(wanted, 2 * total_cores), 4 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def configure_for(spark: SparkSession, input_bytes: int, total_cores: int) -> SparkSession:
    """Apply :data:`SESSION_CONF` and :func:`cluster_settings` to a running session."""
    configure(spark)
    for key, value in cluster_settings(input_bytes, total_cores).items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tripflow") -> SparkSession:
    """A single-machine session for development and tests.

    On a single machine the local disk is the shared folder, so when no
    ``spark.checkpoint.dir`` is configured a fresh temporary one is used.
    Cluster sessions come with their own shared ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode.

    ``spark.checkpoint.dir`` cannot change once a session runs, so a folder made
    here is set on the Spark context.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-checkpoints-"))
    return context.getCheckpointDir()
