"""Spark session setup and the shared checkpoint directory for intermediate results."""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waitlake.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates a few hundred classes, and a stream reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("waitlake").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        _apply_local_defaults(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _apply_local_defaults(spark: SparkSession) -> None:
    """Override defaults that assume many cores and a remote file system, preserving explicit settings."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    for key, value in local_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        checkpoint_dir = files.create_temp_dir(
            spark, Path(tempfile.gettempdir()).as_uri()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory.

    The result survives executor loss and overwrites of its source files.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_via_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but round-trip through Parquet so Spark uses the actual size instead of an estimate."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return files.create_temp_dir(spark, get_checkpoint_dir(spark))
