"""Declared schemas and field mappings of the lake.

The mapping from observation column to envelope path is data, so a caller can flatten
with a wider mapping (``EXTENDED``) without touching the flatten code.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Observation columns in table order, and the payload path each double column comes from.
OBSERVATION_COLUMNS = (
    "ingested_at",
    "latitude",
    "longitude",
    "temperature_c",
    "wind_speed_kmh",
    "humidity_pct",
)
METRIC_COLUMNS = ("temperature_c", "wind_speed_kmh", "humidity_pct")

WEATHER = {
    "latitude": "latitude",
    "longitude": "longitude",
    "temperature_c": "current.temperature_2m",
    "wind_speed_kmh": "current.wind_speed_10m",
    "humidity_pct": "current.relative_humidity_2m",
}

# The standard mapping plus the fields one provider added later.
EXTENDED = {
    **WEATHER,
    "precipitation_mm": "current.precipitation",
    "apparent_temperature_c": "current.apparent_temperature",
}

DIRECTORY_COLUMNS = ("year", "month", "day")

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("ingested_at", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in OBSERVATION_COLUMNS[1:]]
)

PROCESSED_SCHEMA = T.StructType(
    list(OBSERVATION_SCHEMA.fields) + [T.StructField(c, T.StringType()) for c in DIRECTORY_COLUMNS]
)

WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("ingested_at", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in OBSERVATION_COLUMNS[1:]]
)

# One landed raw object as the landing log records it.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("landing_key", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TAGGED_VALUE = T.StructType(
    [
        T.StructField("isNull", T.BooleanType()),
        T.StructField("doubleValue", T.DoubleType()),
        T.StructField("longValue", T.LongType()),
        T.StructField("stringValue", T.StringType()),
        T.StructField("booleanValue", T.BooleanType()),
    ]
)

# Result columns of the latest-observation query, by position in a tagged record.
RESULT_COLUMNS = [("ingested_at", "string")] + [(c, "double") for c in OBSERVATION_COLUMNS[1:]]
