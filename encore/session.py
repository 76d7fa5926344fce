"""Session helpers: recommended configuration and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job of this package benefits from.  Adaptive execution
#: re-plans joins at run time (broadcasting a side only when its measured
#: size is small, splitting skewed partitions) and coalesces small shuffle
#: partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    # MIN/MAX/COUNT over Parquet answered from file footers (the next surrogate key).
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "encore", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep durable intermediate tables and checkpoints there, never on a
    machine-local disk, so that losing an executor loses no state.  Only a
    local-mode session without the setting gets a folder of its own.
    """
    base = None
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is shared by every task.
        base = tempfile.mkdtemp(prefix="encore-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/encore/{label}-{uuid.uuid4().hex[:12]}"
