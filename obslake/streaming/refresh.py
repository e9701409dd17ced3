"""Streaming refreshes of the processed zone and stream-maintained result tables.

All jobs take raw objects as they arrive (see ``arrivals``): each landing key once,
from its earliest landing, late objects in old directories included. Outputs are
partitioned by ``year``, ``month``, ``day`` (plus the micro-batch id that makes retries
idempotent) and never share a path with the batch refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.timefmt import parse_instant
from obslake.operators.flatten import observations, parse_records, split_accepted, validated
from obslake.operators.ranking import OBS, latest_per
from obslake.schemas import DIRECTORY_COLUMNS, LANDING_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from obslake.session import run_folder
from obslake.sources.raw_zone import records
from obslake.sources.tables import stream_table
from obslake.streaming.arrivals import run_arrivals, write_batch, write_slot

DIRS = list(DIRECTORY_COLUMNS)
PROCESSED = list(OBSERVATION_COLUMNS) + DIRS


def _zone_schema(extra: list[T.StructField]) -> T.StructType:
    return T.StructType(
        list(OBSERVATION_SCHEMA.fields) + extra
        + [T.StructField(c, T.StringType()) for c in DIRS] + [T.StructField("batch", T.LongType())]
    )


def read_stream_zone(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a stream-written zone (all committed batches)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def refresh_stream(spark: SparkSession, source: DataFrame, out_path: str, **kw):
    """Flatten arriving objects into the partitioned processed zone at ``out_path``."""

    def handle(objects: DataFrame, batch_id: int) -> None:
        obs = observations(records(objects), keep=tuple(DIRS)).select(*PROCESSED)
        write_batch(obs, out_path, batch_id, DIRS)

    return run_arrivals(spark, source, out_path, handle, **kw)


def validated_refresh_stream(spark: SparkSession, source: DataFrame, out_path: str, quarantine: str, **kw):
    """Like ``refresh_stream`` but rejected records go, with their reason, to ``quarantine``."""

    def handle(objects: DataFrame, batch_id: int) -> None:
        checked = validated(records(objects), keep=("landing_key", "line_no", "landed_at", *DIRS))
        accepted, rejected = split_accepted(checked)
        write_batch(accepted.select(*PROCESSED), out_path, batch_id, DIRS)
        write_batch(rejected, quarantine, batch_id, DIRS)

    return run_arrivals(spark, source, out_path, handle, **kw)


LOCATION_TIEBREAK = ["ingested_at", "temperature_c", "wind_speed_kmh", "humidity_pct"]


def latest_location_stream(spark: SparkSession, source: DataFrame, out_path: str, **kw):
    """Keep ``<out>/result`` holding the newest observation per exact location.

    Each batch merges its own per-location best with the previous batch's snapshot
    (one aggregate over at most one row per location) and writes a new one in place of the
    snapshot before that; an older late record never replaces a newer one because the merge
    takes the maximum.
    """
    result = out_path.rstrip("/") + "/result"
    schema = _zone_schema([])

    def handle(objects: DataFrame, batch_id: int) -> None:
        obs = observations(records(objects)).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        best = latest_per(obs, ["latitude", "longitude"], LOCATION_TIEBREAK).select(*OBS)
        prev = read_stream_zone(spark, result, T.StructType(schema.fields[:6] + [schema.fields[-1]]))
        prev = prev.where(F.col("batch") < batch_id)
        last = prev.agg(F.max("batch")).first()[0]
        if last is not None:
            best = best.unionByName(prev.where(F.col("batch") == last).select(*OBS))
            best = latest_per(best, ["latitude", "longitude"], LOCATION_TIEBREAK).select(*OBS)
        write_slot(best.withColumn("batch", F.lit(batch_id).cast("long")), result, str(batch_id % 2))

    return run_arrivals(spark, source, out_path, handle, **kw)


def daily_count_stream(spark: SparkSession, source: DataFrame, out_path: str, **kw):
    """Per batch, partial counts per UTC day of the new records; the reader sums them."""
    partials = out_path.rstrip("/") + "/partials"

    def handle(objects: DataFrame, batch_id: int) -> None:
        parsed = parse_records(records(objects)).where(F.col("is_json"))
        from obslake.operators.flatten import envelope_text, payload

        from obslake.functions import jsonvals as J

        day = F.to_date(parse_instant(envelope_text("ingested_at")))
        temp_is_number = F.coalesce(J.is_number(J.leaf(payload(), "current.temperature_2m")), F.lit(False))
        counts = parsed.select(day.alias("obs_date"), temp_is_number.alias("m")).where(F.col("obs_date").isNotNull())
        counts = counts.groupBy("obs_date").agg(F.count("*").alias("observations"), F.count_if("m").alias("with_metrics"))
        write_batch(counts, partials, batch_id, [])

    return run_arrivals(spark, source, out_path, handle, **kw)


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    schema = "obs_date date, observations long, with_metrics long, batch long"
    p = read_stream_zone(spark, out_path.rstrip("/") + "/partials", T._parse_datatype_string(schema))
    return p.groupBy("obs_date").agg(
        F.sum("observations").cast("long").alias("observations"), F.sum("with_metrics").cast("long").alias("with_metrics")
    )


def read_latest_locations(spark: SparkSession, out_path: str) -> DataFrame:
    schema = T.StructType(list(OBSERVATION_SCHEMA.fields) + [T.StructField("batch", T.LongType())])
    snap = read_stream_zone(spark, out_path.rstrip("/") + "/result", schema)
    last = snap.agg(F.max("batch").alias("b"))
    return snap.join(last, snap["batch"] == last["b"], "left_semi").select(*OBS)


def _landing_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "raw_landings", LANDING_SCHEMA)


def stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing log into a processed zone; the zone's rows."""
    out = run_folder(spark, "stream-processed")
    refresh_stream(spark, _landing_source(spark, tables_dir), out)
    return read_stream_zone(spark, out, _zone_schema([])).select(*PROCESSED)


def stream_validated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream with validation; the accepted rows of the processed zone."""
    out = run_folder(spark, "stream-validated")
    validated_refresh_stream(spark, _landing_source(spark, tables_dir), out, out + "-quarantine")
    return read_stream_zone(spark, out, _zone_schema([])).select(*PROCESSED)


def stream_quarantine_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the validated stream put in quarantine, per reason and UTC day of delivery."""
    out = run_folder(spark, "stream-validated")
    validated_refresh_stream(spark, _landing_source(spark, tables_dir), out, out + "-quarantine")
    rejected = read_stream_zone(spark, out + "-quarantine", T._parse_datatype_string("landed_at timestamp, reason string"))
    return rejected.groupBy(F.to_date("landed_at").alias("landed_date"), "reason").agg(F.count("*").alias("records"))


def stream_latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-maintained newest observation per location."""
    out = run_folder(spark, "stream-latest")
    latest_location_stream(spark, _landing_source(spark, tables_dir), out)
    return read_latest_locations(spark, out)


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-maintained observation counts per UTC day."""
    out = run_folder(spark, "stream-daily")
    daily_count_stream(spark, _landing_source(spark, tables_dir), out)
    return read_daily_counts(spark, out)
