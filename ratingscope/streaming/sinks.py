"""Exactly-once micro-batch output for streaming jobs.

Each micro-batch publishes its rows once under its batch id: the rows go to
a fresh attempt folder and a commit record follows (see
:func:`ratingscope.plans.batch.publish`).  A batch that Spark replays after
a restart finds its commit record and writes nothing again, so outputs
neither lose nor repeat rows, and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.plans.batch import publish
from ratingscope.session import path_is_missing

BATCH_COL = "_batch"


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batches/batch={batch_id:012d}"


def publish_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows, tagged with its id, exactly once."""
    tagged = df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    publish(df.sparkSession, batch_folder(sink, batch_id), lambda path: tagged.write.parquet(path))


def batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function publishing ``transform(batch)`` under the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(transform(batch) if transform else batch, sink, batch_id)
    return write


def _committed(spark: SparkSession, folder: str, prefix: str, above: int = -1) -> dict[int, str]:
    """The attempt that counts for each number in ``folder/prefix=NNN``, for numbers above ``above``.

    Two drivers may both have recorded an attempt, when one took over from another that was still running.  The
    newest counts, as for :func:`ratingscope.plans.batch.finished_attempt`.
    """
    try:
        records = (spark.read.schema("attempt string").option("recursiveFileLookup", "true")
                   .json(f"{folder.rstrip('/')}/*/committed"))
    except AnalysisException as missing:
        if not path_is_missing(missing):
            raise
        return {}
    number = F.regexp_extract("attempt", f"/{prefix}=([0-9]+)/[^/]*$", 1).cast("long")
    newest = records.groupBy(number.alias("number")).agg(F.max("attempt").alias("attempt"))
    return {r.number: r.attempt for r in newest.where(F.col("number") > above).collect()}


def _snapshot(spark: SparkSession, sink: str) -> tuple[str | None, int]:
    """The newest compacted snapshot of a sink and the last batch it covers (-1 when none)."""
    snapshots = _committed(spark, f"{sink.rstrip('/')}/snapshots", "upto")
    upto = max(snapshots, default=-1)
    return snapshots.get(upto), upto


def read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """A sink's rows: its newest snapshot plus every committed micro-batch after it.

    Empty, with ``schema``, when nothing is committed yet.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    snapshot, upto = _snapshot(spark, sink)
    paths = list(_committed(spark, f"{sink.rstrip('/')}/batches", "batch", upto).values())
    if snapshot is not None:
        paths.append(snapshot)
    if not paths:
        return spark.createDataFrame([], full).limit(0)     # so that plans know it is empty and leave out its joins
    return spark.read.schema(full).parquet(*paths)


def compact(spark: SparkSession, sink: str, schema, resolve) -> str | None:
    """Fold a sink's rows up to its last committed batch into one snapshot.

    ``resolve`` reduces the rows to what readers would derive from them,
    keeping the batch column so later batches still take precedence.  Older
    batch folders are left in place (nothing is deleted) but no longer read.
    """
    _, upto = _snapshot(spark, sink)
    batches = _committed(spark, f"{sink.rstrip('/')}/batches", "batch", upto)
    if not batches:
        return None
    last = max(batches)
    rows = read_batches(spark, sink, schema).where(F.col(BATCH_COL) <= last)
    resolved = resolve(rows)
    return publish(spark, f"{sink.rstrip('/')}/snapshots/upto={last:012d}",
                   lambda path: resolved.write.parquet(path))


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode sinks: each key's row from the newest batch that emitted it."""
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), F.col(BATCH_COL))
    return (rows.groupBy(*keys).agg(newest.alias("_r"))
            .select(*keys, "_r.*").drop(BATCH_COL))


# Ways to fold a sink's rows into a snapshot (each keeps the batch column).

def keep_all(rows: DataFrame) -> DataFrame:
    """Append-only sinks: every row stays."""
    return rows


def keep_latest(keys: Sequence[str]):
    """Update-mode sinks: each key's row from its newest batch."""
    def resolve(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_r"))
                .select(*keys, "_r.*"))
    return resolve


def sum_by(key: str, columns: Sequence[str]):
    """Delta sinks: deltas summed per key."""
    def resolve(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(c).alias(c) for c in columns], F.max(BATCH_COL).alias(BATCH_COL))
    return resolve
