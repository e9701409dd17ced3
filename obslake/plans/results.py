"""Exported query results: tagged values decoded back to typed observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.tagged import (
    decode_record, tagged_boolean, tagged_double, tagged_kind, tagged_string,
)
from obslake.schemas import RESULT_COLUMNS
from obslake.sources.tables import tagged_results


def decode_tagged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported row decoded by position into the six observation columns."""
    t = tagged_results(spark, tables_dir)
    return t.select("result_id", "statement_id", "row_no", *decode_record(F.col("record"), RESULT_COLUMNS))


def tagged_value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every non-null record with the kind of value that won."""
    t = tagged_results(spark, tables_dir).where(F.col("record").isNotNull())
    e = t.select("result_id", F.posexplode("record").alias("pos", "e"))
    return e.select(
        "result_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        tagged_kind(F.col("e")).alias("kind"),
        tagged_double(F.col("e")).alias("double_value"),
        tagged_string(F.col("e")).alias("string_value"),
        tagged_boolean(F.col("e")).alias("boolean_value"),
    )


def decode_first_result_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement: its row count and its first row (smallest row_no, then result_id) decoded."""
    t = tagged_results(spark, tables_dir)
    first = t.groupBy("statement_id").agg(
        F.count("*").alias("result_rows"),
        F.min(F.struct("row_no", "result_id", "record")).alias("f"),
    )
    return first.select("statement_id", "result_rows", *decode_record(F.col("f")["record"], RESULT_COLUMNS))
