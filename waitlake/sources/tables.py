"""Readers that load the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from waitlake.schemas import INPUT_TABLE_SCHEMAS
from waitlake.sources import files

# Tables with one document per row: small on disk, but expensive to parse.
_DOCUMENT_TABLES = {"payloads", "audit_payloads", "legacy_files"}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table from the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the input table ``table_name``."""
    df = spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(path)
    return _repartition_if_needed(df, df) if table_name in _DOCUMENT_TABLES else df


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with the schema of the input table ``table_name``."""
    static_df = spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(path)
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob matching only its name.
        folder, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return _repartition_if_needed(reader.parquet(path), static_df)


def _repartition_if_needed(df: DataFrame, static_df: DataFrame) -> DataFrame:
    """Repartition ``df`` if ``static_df`` has too few splits to keep all cores busy. Large inputs are not shuffled."""
    parallelism = static_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if static_df.rdd.getNumPartitions() <= parallelism
        else df
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
