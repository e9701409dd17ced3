"""Observation queries answered straight from the raw zone.

These read the landing log, keep one current object per key, split bodies into
records and flatten them. Nothing is written; every plan is scan → aggregate
(map-side combined) → small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.functions import timefmt as TF
from obslake.functions.timefmt import offset_minutes, parse_instant
from obslake.operators.flatten import current_values, observed, readable, with_instant
from obslake.operators.ranking import OBS, latest, latest_per, latest_ranked, preview
from obslake.plans.common import raw_observations
from obslake.schemas import DIRECTORY_COLUMNS, EXTENDED, OBSERVATION_COLUMNS
from obslake.sources.tables import landings


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record as the six observation columns, unreadable records included."""
    return raw_observations(spark, tables_dir)


def flatten_extended_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten with the wider mapping: adds precipitation and apparent temperature."""
    return raw_observations(spark, tables_dir, mapping=EXTENDED)


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest observation (one row; no rows for an empty zone)."""
    return latest(raw_observations(spark, tables_dir))


def latest_observation_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation as a JSON response body with all six keys, nulls kept."""
    return latest_observation(spark, tables_dir).select(J.encode_json(*OBS).alias("body"))


def latest_n_observations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten newest observations with their rank."""
    return latest_ranked(raw_observations(spark, tables_dir), n)


def latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest observation of every exact (latitude, longitude) pair."""
    obs = raw_observations(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = latest_per(obs, ["latitude", "longitude"], ["ingested_at", "temperature_c", "wind_speed_kmh", "humidity_pct"])
    return best.select(*OBS)


def latest_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest observation delivered under each envelope source tag (null included)."""
    found = lambda env: observed(env) | {"source": J.as_text(env["source"]), "is_json": readable(env)}
    obs = current_values(landings(spark, tables_dir), found).where("is_json")
    best = latest_per(obs, ["source"], ["latitude", "longitude", "temperature_c", "wind_speed_kmh", "humidity_pct", "ingested_at"])
    return best.select("source", *OBS)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten observations, unordered."""
    return preview(raw_observations(spark, tables_dir), 10)


def iso_utc_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's ingest text normalised to UTC ISO-8601 text."""
    obs = raw_observations(spark, tables_dir, keep=("landing_key", "line_no"))
    return obs.select(
        "landing_key", "line_no", "ingested_at",
        TF.iso_utc_text(parse_instant(F.col("ingested_at"))).alias("utc_text"),
    )


def normalize_ingest_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's ingest text as a typed UTC instant and its offset in minutes."""
    obs = raw_observations(spark, tables_dir, keep=("landing_key", "line_no"))
    return obs.select(
        "landing_key", "line_no", "ingested_at",
        parse_instant(F.col("ingested_at")).alias("instant"),
        offset_minutes(F.col("ingested_at")).alias("offset_minutes"),
    )


def encode_observation_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation as a JSON object with exactly the six keys, nulls written as null."""
    obs = raw_observations(spark, tables_dir, keep=("landing_key", "line_no"))
    return obs.select("landing_key", "line_no", J.encode_json(*OBS).alias("json"))


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields, mapped payload leaves (as named in the payload) and directory columns."""
    mapping = {
        "latitude": "latitude",
        "longitude": "longitude",
        "temperature_2m": "current.temperature_2m",
        "wind_speed_10m": "current.wind_speed_10m",
        "relative_humidity_2m": "current.relative_humidity_2m",
    }
    found = current_values(landings(spark, tables_dir), lambda env: {"source": J.as_text(env["source"])} | observed(env, mapping), DIRECTORY_COLUMNS)
    return found.select("ingested_at", "source", *mapping, *DIRECTORY_COLUMNS)


def _lag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = raw_observations(spark, tables_dir, keep=("landing_key", "line_no", "year", "month", "day", "landed_at"))
    obs = with_instant(obs).where(F.col("instant").isNotNull())
    lag = (F.unix_micros("landed_at") - F.unix_micros("instant")) / F.lit(1_000_000.0)
    return obs.withColumn("lag_s", lag)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose object landed more than an hour after the record's ingest instant."""
    lagged = _lag_records(spark, tables_dir)
    return lagged.where(F.col("lag_s") > 3600).select(
        "landing_key", "line_no", "ingested_at", "year", "month", "day", "landed_at",
        F.col("lag_s").alias("lag_seconds"),
    )


def ingest_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory day: records with an instant and their min, max and mean lag."""
    lagged = _lag_records(spark, tables_dir)
    return lagged.groupBy("year", "month", "day").agg(
        F.count("*").alias("records"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"),
    )


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory day: approximate 50th, 90th and 99th percentile of the landing lag."""
    lagged = _lag_records(spark, tables_dir)
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], 10000)
    return lagged.groupBy("year", "month", "day").agg(q.alias("q")).select(
        "year", "month", "day",
        F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"),
    )


def directory_day_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose UTC ingest date differs from the date directory they sit in."""
    from obslake.functions.timefmt import dir_date

    obs = raw_observations(spark, tables_dir, keep=("landing_key", "line_no", "year", "month", "day"))
    obs = with_instant(obs).where(F.col("instant").isNotNull())
    out = obs.select(
        "landing_key", "line_no", "ingested_at",
        F.to_date("instant").alias("ingest_date"),
        dir_date(F.col("year"), F.col("month"), F.col("day")).alias("dir_date"),
    )
    return out.where(~F.col("ingest_date").eqNullSafe(F.col("dir_date")))


def _dated_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = with_instant(raw_observations(spark, tables_dir))
    return obs.where(
        F.col("instant").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).withColumn("obs_date", F.to_date("instant"))


def approx_distinct_locations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: an HyperLogLog++ estimate of the distinct locations reporting."""
    obs = _dated_locations(spark, tables_dir)
    return obs.groupBy("obs_date").agg(
        F.approx_count_distinct(F.struct("latitude", "longitude"), 0.01).alias("locations")
    )


def approx_temperature_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: approximate median and 90th percentile of temperature."""
    obs = with_instant(raw_observations(spark, tables_dir))
    obs = obs.where(F.col("instant").isNotNull() & F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.5, 0.9], 10000)
    return obs.groupBy(F.to_date("instant").alias("obs_date")).agg(q.alias("q")).select(
        "obs_date", F.col("q")[0].alias("p50_c"), F.col("q")[1].alias("p90_c")
    )


def daily_location_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and UTC day: observation count and metric statistics."""
    obs = _dated_locations(spark, tables_dir)
    return obs.groupBy("latitude", "longitude", "obs_date").agg(
        F.count("*").alias("observations"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.avg("temperature_c").alias("avg_temp_c"),
        F.avg("wind_speed_kmh").alias("avg_wind_kmh"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
    )


GAP_HOURS = 6


def location_coverage_gaps(spark: SparkSession, tables_dir: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Gaps longer than ``gap_hours`` between consecutive distinct instants of a location.

    Instants are first reduced to (min, max) per location and ``gap_hours``-long time
    bucket. Two instants in one bucket are less than ``gap_hours`` apart, so every gap
    lies between one bucket's max and the next non-empty bucket's min. The ordered
    window then runs over at most one row per bucket per location, however many
    observations a busy location has.
    """
    obs = _dated_locations(spark, tables_dir)
    width = gap_hours * 3600 * 1_000_000
    buckets = obs.groupBy(
        "latitude", "longitude", F.floor(F.unix_micros("instant") / width).alias("bucket")
    ).agg(F.min("instant").alias("first"), F.max("instant").alias("last"))
    from pyspark.sql import Window

    w = Window.partitionBy("latitude", "longitude").orderBy("bucket")
    linked = buckets.select(
        "latitude", "longitude", F.col("last").alias("gap_start"), F.lead("first").over(w).alias("gap_end")
    )
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    return linked.where(F.col("gap_end").isNotNull()).select(
        "latitude", "longitude", "gap_start", "gap_end", hours.alias("gap_hours")
    ).where(F.col("gap_hours") > gap_hours)


def duplicate_observation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations occurring more than once (all six columns equal, nulls equal)."""
    obs = raw_observations(spark, tables_dir, keep=("landing_key",)).where(F.col("ingested_at").isNotNull())
    groups = obs.groupBy(*OBS).agg(
        F.count("*").alias("copies"), F.count_distinct("landing_key").alias("keys")
    )
    return groups.where(F.col("copies") > 1)


def null_metric_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory day: records, records with all or any metric null, unreadable lines."""
    obs = current_values(landings(spark, tables_dir), lambda env: observed(env) | {"is_json": readable(env)}, DIRECTORY_COLUMNS)
    metrics = [F.col(c).isNull() for c in OBSERVATION_COLUMNS[3:]]
    all_null = metrics[0] & metrics[1] & metrics[2]
    any_null = metrics[0] | metrics[1] | metrics[2]
    return obs.groupBy("year", "month", "day").agg(
        F.count("*").alias("rows"),
        F.count_if(all_null).alias("all_null"),
        F.count_if(any_null).alias("any_null"),
        F.count_if(~F.col("is_json")).alias("unreadable"),
    )


def payload_fields(env: Column) -> Column:
    """Names of an envelope's payload fields; null if the payload is no object."""
    return F.map_keys(F.try_variant_get(env["payload"], "$", "map<string,variant>"))


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload field names with record counts and first and last directory day."""
    found = current_values(landings(spark, tables_dir), lambda env: {"fields": payload_fields(env)}, DIRECTORY_COLUMNS)
    exploded = found.select(F.explode("fields").alias("field"), F.concat_ws("-", *DIRECTORY_COLUMNS).alias("dir_day"))
    return exploded.groupBy("field").agg(
        F.count("*").alias("records"), F.min("dir_day").alias("first_day"), F.max("dir_day").alias("last_day")
    )


def source_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per envelope source tag and directory day: records and records with a payload."""
    found = lambda env: {"source": J.as_text(env["source"]), "is_json": readable(env), "filled": F.coalesce(F.size(payload_fields(env)) > 0, F.lit(False))}
    return current_values(landings(spark, tables_dir), found, DIRECTORY_COLUMNS).where("is_json").groupBy("source", *DIRECTORY_COLUMNS).agg(
        F.count("*").alias("records"), F.count_if("filled").alias("with_payload")
    )
