"""The lake's input tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obslake.session import ensure_utc, read_table


def landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing log: one row per landed raw object write."""
    return read_table(ensure_utc(spark), tables_dir, "raw_landings")


def fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch attempt."""
    return read_table(ensure_utc(spark), tables_dir, "fetch_responses")


def sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API providers (a small fixed table)."""
    return read_table(ensure_utc(spark), tables_dir, "api_sources")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str | StructType, files_per_trigger: int = 1000) -> DataFrame:
    """One of the tables as a stream of its files, at most ``files_per_trigger`` at a time.

    A table is a folder of part files or one file. Spark streams folders only, so a single file is
    picked out of the folder around it by name.
    """
    folder = tables_dir.rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(ensure_utc(spark), tables_dir, "stations")


def tagged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(ensure_utc(spark), tables_dir, "tagged_results")
