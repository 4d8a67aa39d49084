"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast of small sides), UTC for day and hour
# arithmetic, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading tens of terabytes: many initial
# shuffle partitions that adaptive execution coalesces to ~256 MB each, larger
# scan splits, a broadcast threshold that Spark checks against measured sizes,
# and skew splitting for hot businesses, reviewers and categories.
CLUSTER_CONF = {
    **DEFAULT_CONF,
    "spark.sql.shuffle.partitions": "32768",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ratingscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs publish intermediate tables, outputs and stream checkpoints below it.
    A machine-local folder would be lost with its executor, so the setting is
    required rather than guessed.  In a classic session whose context started
    without it, the context's checkpoint folder is pointed there too, so
    ``DataFrame.checkpoint`` writes to the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = root.rstrip("/")
    context = getattr(spark, "sparkContext", None) if not _is_remote(spark) else None
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _is_remote(spark: SparkSession) -> bool:
    """True for a Spark Connect session, which has no local SparkContext."""
    return type(spark).__module__.startswith("pyspark.sql.connect")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared root for one run of ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ratingscope-runs/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def path_is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared root and read it back.

    Later steps start from the written rows: they neither repeat the work nor
    carry its plan along, and a lost executor loses nothing.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
