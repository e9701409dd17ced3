"""Fetch-log queries: outcomes, decoded bodies, envelopes, keys and health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.operators.fetch import (
    body_number, envelope_json, landable, landing_columns, outcome, parse_body,
)
from obslake.operators.joins import bounded_broadcast
from obslake.sources.tables import fetches, sources, stations


def _with_source_tag(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    tags = bounded_broadcast(sources(spark, tables_dir).select("source_id", "source_tag"))
    return df.join(tags, "source_id", "left")


def decode_payload_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response body decoded into typed payload fields; non-JSON bodies give nulls."""
    f = parse_body(fetches(spark, tables_dir).select("attempt_id", "body"))
    cur = F.when(F.col("is_json"), F.col("_b")["current"])
    return f.select(
        "attempt_id",
        F.coalesce(F.col("is_json"), F.lit(False)).alias("is_json"),
        body_number("latitude").alias("latitude"),
        body_number("longitude").alias("longitude"),
        body_number("elevation").alias("elevation"),
        J.number_at(cur, "temperature_2m").alias("temperature_2m"),
        J.number_at(cur, "wind_speed_10m").alias("wind_speed_10m"),
        J.number_at(cur, "relative_humidity_2m").alias("relative_humidity_2m"),
        J.text_at(cur, "time").alias("current_time"),
    )


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = parse_body(fetches(spark, tables_dir))
    return f.withColumn("outcome", outcome())


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempt's outcome; decoded coordinates and temperature for 'ok' rows."""
    f = _outcomes(spark, tables_dir)
    ok = F.col("outcome") == "ok"
    cur = F.when(F.col("is_json"), F.col("_b")["current"])
    return f.select(
        "attempt_id", "outcome", "fetched_at", "status_code",
        F.when(ok, body_number("latitude")).alias("latitude"),
        F.when(ok, body_number("longitude")).alias("longitude"),
        F.when(ok, J.number_at(cur, "temperature_2m")).alias("temperature_2m"),
    )


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and UTC request day: attempts and the count of each outcome."""
    f = _with_source_tag(spark, tables_dir, _outcomes(spark, tables_dir).select("source_id", "requested_at", "outcome"))
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "timeout", "network", "http", "bad_body")]
    return f.groupBy("source_tag", F.to_date("requested_at").alias("req_date")).agg(
        F.count("*").alias("attempts"), *counts
    )


def approx_fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: responses and approximate 50th and 95th percentile latency in ms."""
    f = fetches(spark, tables_dir).where(F.col("fetched_at").isNotNull() & F.col("requested_at").isNotNull())
    f = _with_source_tag(spark, tables_dir, f.select("source_id", "requested_at", "fetched_at"))
    ms = (F.unix_micros("fetched_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    q = F.percentile_approx(ms, [0.5, 0.95], 10000)
    return f.groupBy("source_tag").agg(F.count("*").alias("responses"), q.alias("q")).select(
        "source_tag", "responses", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms")
    )


def _landable(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = parse_body(fetches(spark, tables_dir)).where(landable())
    return _with_source_tag(spark, tables_dir, f)


def envelope_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successful JSON response wrapped as ingest time text, source tag and payload."""
    f = _landable(spark, tables_dir)
    cols = landing_columns(F.col("fetched_at"))
    return f.select("attempt_id", cols[0], F.col("source_tag").alias("source"), F.col("body").alias("payload"))


def date_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing key and zero-padded directory values from each response's fetch instant."""
    f = fetches(spark, tables_dir).where(F.col("fetched_at").isNotNull())
    cols = landing_columns(F.col("fetched_at"))
    return f.select("attempt_id", *cols[1:])


def station_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered station: attempts, successes and the last successful fetch."""
    f = parse_body(fetches(spark, tables_dir).select("station_id", "status_code", "fetched_at", "body"))
    ok = landable()
    per = f.groupBy("station_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success_at"),
    )
    st = stations(spark, tables_dir).select("station_id", "active")
    out = st.join(per, "station_id", "left")
    return out.select(
        "station_id", "active",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("successes", F.lit(0)).alias("successes"),
        "last_success_at",
    )


__all__ = [
    "decode_payload_json", "fetch_outcomes", "fetch_failure_summary", "approx_fetch_latency_quantiles",
    "envelope_wrap", "date_partition_key", "station_freshness", "envelope_json",
]
