"""Session helpers: a local session for tests and command-line runs, and work folders.

Jobs that write intermediate or output tables place them under the shared folder
the cluster names in ``spark.checkpoint.dir``. That folder is read from the
session; a job never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillroll",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session sized for tests and small runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current.rstrip("/") if current else None


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder for job output under the shared checkpoint folder.

    With ``unique`` each call gets its own sub-folder, so concurrent or repeated
    runs never overwrite each other's tables.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    segs = [root, "tillroll", *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """SQL settings sized for a job that reads ``input_bytes`` on ``cores`` task slots.

    The initial shuffle partition count gives roughly ``target_partition_bytes``
    of input per partition (at least two waves of tasks), and adaptive
    execution is left to merge small partitions and to split skewed ones in
    joins. Apply with ``spark.conf.set`` on the session (or a sibling session)
    that runs the job.
    """
    parts = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 1 << 30)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
