"""What each provider sends: coverage and units of its metrics, and series by measurement time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.functions.timefmt import parse_instant
from obslake.operators.flatten import current_values, observed
from obslake.operators.geo import near_pairs
from obslake.schemas import DIRECTORY_COLUMNS, METRIC_COLUMNS, WEATHER
from obslake.session import run_folder
from obslake.sources.tables import landings

# The unit that each metric's column name promises.
UNITS = {"temperature_c": "°C", "wind_speed_kmh": "km/h", "humidity_pct": "%"}


def _is_object(env: Column) -> Column:
    return env[J.CORRUPT].isNull()


def provider_metric_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and directory day: its records, and the share of them that carries each metric."""
    values = lambda env: {"is_json": _is_object(env), "source": J.as_text(env["source"])} | {
        c: J.is_number(J.leaf(env["payload"], WEATHER[c])) for c in METRIC_COLUMNS
    }
    found = current_values(landings(spark, tables_dir), values, keep=DIRECTORY_COLUMNS).where("is_json")
    shares = [(F.count_if(c) / F.count("*")).alias(f"{c.split('_')[0]}_share") for c in METRIC_COLUMNS]
    return found.groupBy("source", *DIRECTORY_COLUMNS).agg(F.count("*").alias("observations"), *shares)


def metric_unit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and metric, the units that came with its values, and whether the column name promises them."""

    def units(env: Column) -> dict[str, Column]:
        sent = [
            F.when(J.is_number(J.leaf(env["payload"], WEATHER[c])), F.struct(F.lit(c).alias("metric"), J.text_at(env["payload"], WEATHER[c].replace("current.", "current_units.")).alias("unit")))
            for c in METRIC_COLUMNS
        ]
        return {"source": J.as_text(env["source"]), "sent": F.array_compact(F.array(*sent))}

    found = current_values(landings(spark, tables_dir), units, keep=DIRECTORY_COLUMNS)
    promised = F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair])[F.col("metric")]
    rows = found.select("source", F.concat_ws("-", *DIRECTORY_COLUMNS).alias("dir_day"), F.inline("sent"))
    counted = rows.groupBy("source", "metric", "unit").agg(F.count("*").alias("observations"), F.min("dir_day").alias("first_day"), F.max("dir_day").alias("last_day"))
    return counted.select("source", "metric", "unit", F.coalesce(F.col("unit") == promised, F.lit(False)).alias("as_expected"), "observations", "first_day", "last_day")


def measurement_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's metrics by place and time of measurement; several polls of one measurement count once.

    The newest poll gives the values, of equally new ones that with the greater values.
    """

    def measured(env: Column) -> dict[str, Column]:
        numbers = {name: J.number_at(env["payload"], path) for name, path in WEATHER.items()}
        return {
            "source": J.as_text(env["source"]), "ingested_at": J.as_text(env["ingested_at"]), "local_time": J.text_at(env["payload"], "current.time"),
            "utc_offset": J.number_at(env["payload"], "utc_offset_seconds"), **numbers,
        }

    found = current_values(landings(spark, tables_dir), measured)
    well_formed = F.when(F.col("local_time").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"), F.col("local_time"))
    local = F.try_to_timestamp(well_formed, F.lit("yyyy-MM-dd'T'HH:mm"))
    at = F.timestamp_micros(F.unix_micros(local) - F.round(F.coalesce("utc_offset", F.lit(0.0)) * 1_000_000).cast("long"))
    rows = found.withColumn("local", local).where("local is not null and latitude is not null and longitude is not null").withColumn("measured_at", at)
    newest = F.max(F.struct(parse_instant(F.col("ingested_at")).alias("polled_at"), *METRIC_COLUMNS)).alias("newest")
    series = rows.groupBy("source", "latitude", "longitude", "measured_at").agg(newest, F.count("*").alias("polls"))
    return series.select("source", "latitude", "longitude", "measured_at", *[F.col("newest")[c].alias(c) for c in METRIC_COLUMNS], "polls")


def provider_agreement(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """How well two providers' temperatures agree at places within 50 km in the same hour: number of pairs, means, mean difference.

    Repeated observations count once. What a provider sent of a place in an hour is first counted by
    temperature, so a busy place is one row to the join, with as many entries as it had temperatures.
    """
    found = current_values(landings(spark, tables_dir), lambda env: {"source": J.as_text(env["source"])} | observed(env))
    hour = F.date_trunc("hour", parse_instant(F.col("ingested_at")))
    usable = found.distinct().withColumn("hour", hour).where(
        "source is not null and hour is not null and latitude between -90 and 90 and longitude between -180 and 180 and temperature_c is not null"
    )
    place = ["source", "hour", "latitude", "longitude"]
    counted = usable.groupBy(*place, "temperature_c").agg(F.count("*").alias("n"))
    store = run_folder(spark, "hourly-temperatures")
    counted.groupBy(*place).agg(
        F.collect_list(F.struct("temperature_c", "n")).alias("temps"), F.sum("n").alias("n"), F.sum(F.col("temperature_c") * F.col("n")).alias("total")
    ).write.parquet(store)
    a = spark.read.parquet(store).withColumnsRenamed({"source": "source_a", "temps": "temps_a", "n": "n_a", "total": "total_a"})
    b = spark.read.parquet(store).withColumnsRenamed({"source": "source_b", "temps": "temps_b", "n": "n_b", "total": "total_b", "latitude": "c_lat", "longitude": "c_lon"})
    pairs = near_pairs(a, b, ["hour"], radius_km).where("source_a < source_b")
    apart = F.expr(
        "aggregate(temps_a, 0d, (s, a) -> s + aggregate(temps_b, 0d, (t, b) -> t + a.n * b.n * abs(a.temperature_c - b.temperature_c)))"
    )
    n = F.sum(F.col("n_a") * F.col("n_b"))
    return pairs.groupBy("source_a", "source_b").agg(
        n.alias("pairs"), (F.sum(F.col("total_a") * F.col("n_b")) / n).alias("mean_a_c"), (F.sum(F.col("total_b") * F.col("n_a")) / n).alias("mean_b_c"),
        (F.sum(apart) / n).alias("mean_abs_diff_c"),
    )
