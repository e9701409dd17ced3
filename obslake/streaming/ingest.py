"""Continuous landing of fetch responses into the raw zone.

Fetch-log files are read as a stream; successful JSON responses are wrapped in the
envelope and appended as JSON Lines under ``year=/month=/day=`` of the fetch instant.
The file sink's commit log makes each attempt land exactly once across stops and
restarts; its checkpoint sits beside the raw zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.operators.fetch import envelope_json, landable, landing_columns, parse_body
from obslake.operators.joins import bounded_broadcast
from obslake.schemas import DIRECTORY_COLUMNS
from obslake.session import ensure_utc, run_folder
from obslake.sources.lake import read_lines
from obslake.sources.tables import sources, stream_table

FETCH_SCHEMA = (
    "attempt_id bigint, station_id bigint, source_id int, url string, requested_at timestamp, "
    "fetched_at timestamp, status_code int, error string, body string"
)


def fetch_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def landing_stream_writer(attempts: DataFrame, source_tags: DataFrame, raw_path: str, checkpoint: str | None = None):
    """Start the stream that lands every landable attempt; returns the running query."""
    spark = attempts.sparkSession
    ensure_utc(spark)
    f = parse_body(attempts).where(landable()).join(bounded_broadcast(source_tags), "source_id", "left")
    lc = landing_columns(F.col("fetched_at"))
    lines = f.select(
        envelope_json(lc[0], F.col("source_tag"), F.col("body")).alias("value"), lc[1], lc[2], lc[3]
    )
    return (
        lines.writeStream.format("text").partitionBy(*DIRECTORY_COLUMNS)
        .option("checkpointLocation", checkpoint or raw_path.rstrip("/") + "_checkpoint")
        .trigger(availableNow=True).start(raw_path)
    )


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """Landed envelopes read back: ingest text, source, payload coordinates, directory."""
    lines = read_lines(spark, raw_path)
    env = J.parse_object(F.col("value"), J.ENVELOPE_SCHEMA)
    return lines.select(env.alias("e"), *DIRECTORY_COLUMNS).select(
        J.as_text(F.col("e")["ingested_at"]).alias("ingested_at"),
        J.as_text(F.col("e")["source"]).alias("source"),
        J.number_at(F.col("e")["payload"], "latitude").alias("latitude"),
        J.number_at(F.col("e")["payload"], "longitude").alias("longitude"),
        *DIRECTORY_COLUMNS,
    )


def stream_ingest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log into a raw zone; the envelopes read back from it."""
    raw = run_folder(spark, "stream-raw") + "/raw"
    tags = sources(spark, tables_dir).select("source_id", "source_tag")
    q = landing_stream_writer(stream_table(spark, tables_dir, "fetch_responses", FETCH_SCHEMA), tags, raw)
    q.awaitTermination()
    return read_landed(spark, raw)
