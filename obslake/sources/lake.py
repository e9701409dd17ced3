"""Sinks and readers of the lake's zones on any Hadoop-compatible file system.

Partitioned writes shuffle once on the partition columns and let adaptive execution split
large partitions and merge small ones, so the size of a day decides how many tasks and
files it takes. Reruns replace only the partitions they write (dynamic overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.schemas import DIRECTORY_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

# What partition discovery calls a directory whose value is null.
NULL_DIRECTORY = "__HIVE_DEFAULT_PARTITION__"


def by_directory(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows dealt by directory into tasks of about the advisory partition size."""
    return df.hint("rebalance", *cols) if cols else df


def present_partitions(df: DataFrame, candidates: tuple[str, ...] = DIRECTORY_COLUMNS) -> list[str]:
    """Whichever of ``year``, ``month``, ``day`` the frame carries, in that order."""
    return [c for c in candidates if c in df.columns]


def write_partitioned(
    df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
) -> None:
    """Write partitioned by the directory columns present; overwrite is dynamic."""
    cols = present_partitions(df)
    writer = by_directory(df, cols).write.mode(mode).format(fmt)
    if cols:
        writer = writer.partitionBy(*cols)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append Parquet files; never replaces or removes existing files."""
    write_partitioned(df, path, mode="append")


def land_lines(lines: DataFrame, path: str, mode: str = "append", run: int | None = None) -> None:
    """Write one text line per row (column ``value``) under ``year=/month=/day=`` directories.

    Used for JSON Lines raw zones: each line is written byte for byte as given. With ``run``, the
    files go to a ``run=`` folder within each day, and an overwrite replaces only that run's.
    """
    df = lines.select("value", *DIRECTORY_COLUMNS)
    cols = list(DIRECTORY_COLUMNS)
    rows = by_directory(df, cols)
    if run is not None:
        rows, cols = rows.withColumn("run", F.lit(run)), [*cols, "run"]
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*cols).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text zone with its directory columns kept as zero-padded strings."""
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    value = lambda c: F.nullif(F.regexp_extract("file", "/" + c + r"=([^/]*)/", 1), F.lit(NULL_DIRECTORY))
    return df.select("value", *[value(c).alias(c) for c in DIRECTORY_COLUMNS])


def read_zone(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned zone with a declared schema; directory values stay strings."""
    full = T.StructType(
        [f for f in schema.fields if f.name not in DIRECTORY_COLUMNS]
        + [T.StructField(c, T.StringType()) for c in DIRECTORY_COLUMNS]
    )
    return spark.read.schema(full).format(fmt).load(path)


def read_processed(spark: SparkSession, path_or_table: str, with_directories: bool = False) -> DataFrame:
    """The processed observations by path or catalog name, queried in place."""
    if "/" in path_or_table or ":" in path_or_table:
        df = read_zone(spark, path_or_table, OBSERVATION_SCHEMA)
    else:
        df = spark.table(path_or_table)
    cols = list(OBSERVATION_COLUMNS) + (list(DIRECTORY_COLUMNS) if with_directories else [])
    return df.select(*cols)

