"""Station registry queries: request URLs, code conflicts and location matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.geo import nearest_within
from obslake.operators.joins import bounded_broadcast
from obslake.plans.common import raw_observations
from obslake.sources.tables import sources, stations


def coordinate_text(x: Column) -> Column:
    """Shortest decimal text reading back as the same double, with a digit after the point."""
    plain = x.cast("string")
    expanded = F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    expanded = F.when(expanded.endswith("."), F.concat(expanded, F.lit("0"))).otherwise(expanded)
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def request_url(base_url: Column, lat: Column, lon: Column, metrics: Column) -> Column:
    return F.concat(
        base_url, F.lit("?latitude="), coordinate_text(lat), F.lit("&longitude="), coordinate_text(lon),
        F.lit("&current="), F.array_join(metrics, ","),
    )


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request URL of every active station; null without coordinates or provider."""
    st = stations(spark, tables_dir).where(F.col("active"))
    src = bounded_broadcast(
        sources(spark, tables_dir).select("source_id", "base_url", F.col("metrics").alias("default_metrics"))
    )
    j = st.join(src, "source_id", "left")
    metrics = F.when(F.coalesce(F.size("metrics"), F.lit(0)) > 0, F.col("metrics")).otherwise(F.col("default_metrics"))
    url = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("base_url").isNotNull(),
        request_url(F.col("base_url"), F.col("latitude"), F.col("longitude"), metrics),
    )
    return j.select("station_id", url.alias("url"))


def normalized_code(code: Column) -> Column:
    """Station code without surrounding white space, upper-cased (Unicode case mapping)."""
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def station_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized station codes registered by two or more stations."""
    st = stations(spark, tables_dir).select("station_id", "station_code")
    g = st.groupBy(normalized_code(F.col("station_code")).alias("code")).agg(
        F.count("*").alias("stations"),
        F.min("station_id").alias("first_station_id"),
        F.max("station_id").alias("last_station_id"),
        F.count_distinct("station_code").alias("variants"),
    )
    return g.where(F.col("stations") >= 2)


MATCH_RADIUS_KM = 5.0


def observation_station_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported grid location's nearest registered station within 5 km."""
    obs = raw_observations(spark, tables_dir)
    locations = obs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    ).distinct()
    cands = stations(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cands = cands.select("station_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    return nearest_within(locations, cands, MATCH_RADIUS_KM)


def http_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the current payload of every active station's request URL over HTTP."""
    from obslake.session import run_folder
    from obslake.sources.http import fetch_to

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = request_urls(spark, tables_dir).where(F.col("url").isNotNull())
    fetched = fetch_to(urls.select("url").distinct(), run_folder(spark, "fetched"), timeout=10, tasks=tasks)
    return urls.join(fetched, "url", "left").select("station_id", "url", "fetched_at", "status_code", "body", "error")
