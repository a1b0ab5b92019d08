"""Read tables from a data directory, where each is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.schemas import RECORD_TABLE_SCHEMAS

TABLE_SUFFIX = ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for migration record tables and inferring it for all others."""
    reader = (
        spark.read.schema(RECORD_TABLE_SCHEMAS[name])
        if name in RECORD_TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}{TABLE_SUFFIX}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a migration record table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(RECORD_TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob, which can match a file or a folder; streaming sources require a plain path to be a folder.
    return reader.parquet(f"{data_dir}/{{{name}{TABLE_SUFFIX}}}")
