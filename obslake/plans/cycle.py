"""The scheduled cycle as one job: land answers, refresh and catalog both zones, say what is the latest observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.flatten import observations
from obslake.plans.answers import latest_from_table
from obslake.plans.catalog import RAW_OPTIONS, case_sensitive, data_schema, infer_schema, listed_days, merge_added, new_database, register_table
from obslake.plans.landing import land_fetches
from obslake.plans.refresh import BATCH_CUTOFF, PROCESSED
from obslake.schemas import DIRECTORY_COLUMNS, PROCESSED_SCHEMA
from obslake.session import ensure_utc, run_folder
from obslake.sources.lake import write_partitioned
from obslake.sources.raw_zone import on_days
from obslake.sources.tables import fetches, sources

# Each landing run has a folder of its own within a day.
RAW_FOLDERS = (*DIRECTORY_COLUMNS, "run")


def run_cycle(spark: SparkSession, attempts: DataFrame, source_tags: DataFrame, lake: str, database: str) -> DataFrame:
    """One cycle over the fetch attempts since the last: returns the latest observation of the whole lake.

    Envelopes are appended below ``lake``/raw, and the processed days that they belong to are written anew.
    ``database`` gets the tables ``raw``, which keeps fields that are no longer sent, and ``processed``; the
    answer is also added to ``lake``/answers. A step that fails ends the cycle. Attempts that landed
    before do not land again, so a cycle can be repeated. An answer without a time has no day and is skipped.
    """
    ensure_utc(spark)
    raw, processed = f"{lake}/raw", f"{lake}/processed"
    days = listed_days(land_fetches(spark, attempts.where("fetched_at is not null"), source_tags, raw).where("landed"))
    if days:
        folders = ", ".join(f"{c} string" for c in RAW_FOLDERS)
        lines = spark.read.schema(f"value string, {folders}").option("lineSep", "\n").text(raw).where(on_days(days))
        schema = infer_schema(lines.withColumnRenamed("value", "body"))
        if spark.catalog.tableExists(f"{database}.raw"):
            with case_sensitive(spark):
                known = data_schema(spark.table(f"{database}.raw").drop("run").schema)
            schema = merge_added(known, schema)
        register_table(spark, f"{database}.raw", schema, "json", raw, options=RAW_OPTIONS, folders=RAW_FOLDERS)
        rows = observations(lines.withColumnRenamed("value", "line"), keep=DIRECTORY_COLUMNS).select(*PROCESSED)
    else:
        rows = spark.createDataFrame([], PROCESSED_SCHEMA)
    write_partitioned(rows, processed)
    register_table(spark, f"{database}.processed", PROCESSED_SCHEMA, "parquet", processed)
    latest = latest_from_table(spark, f"{database}.processed")
    latest.withColumn("answered_at", F.current_timestamp()).write.mode("append").parquet(f"{lake}/answers")
    return latest


def lake_cycle(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Two cycles over an empty lake, of the attempts requested before ``cutoff`` and of the others; the processed table."""
    ensure_utc(spark)
    attempts, tags = fetches(spark, tables_dir), sources(spark, tables_dir).select("source_id", "source_tag")
    lake, database = run_folder(spark, "lake"), new_database(spark)
    early = F.col("requested_at") < F.to_timestamp(F.lit(cutoff))
    for batch in (early, ~early):
        run_cycle(spark, attempts.where(batch), tags, lake, database)
    return spark.table(f"{database}.processed").select(*PROCESSED)
