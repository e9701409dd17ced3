"""Column functions and flatten rules on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from obslake.functions.tagged import tagged_as_double, tagged_kind
from obslake.functions.timefmt import iso_utc_text, offset_minutes, parse_instant
from obslake.operators.flatten import validated
from obslake.plans.stations import coordinate_text
from obslake.schemas import TAGGED_VALUE

UTC = dt.timezone.utc


def test_iso_utc_text_drops_zero_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 6, 20, 11, 0, 0, 0, UTC),), (dt.datetime(2026, 6, 20, 11, 0, 0, 120000, UTC),)], "ts timestamp"
    )
    got = [r[0] for r in df.select(iso_utc_text(F.col("ts"))).collect()]
    assert got == ["2026-06-20T11:00:00+00:00", "2026-06-20T11:00:00.120000+00:00"]


def test_parse_instant_honours_offset_and_rejects_bad_text(spark):
    texts = ["2026-01-05T10:00:00+05:30", "2026-01-05T10:00:00.5-05:00", "2026-01-05T10:00:00Z",
             "2026-01-05 10:00:00+00:00", "2026-02-30T10:00:00+00:00", None, "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_instant(F.col("t")).alias("i"), offset_minutes(F.col("t")).alias("o")).collect()
    assert rows[0].i == dt.datetime(2026, 1, 5, 4, 30) and rows[0].o == 330
    assert rows[1].i == dt.datetime(2026, 1, 5, 15, 0, 0, 500000) and rows[1].o == -300
    assert all(r.i is None and r.o is None for r in rows[2:])


def _records(spark, lines):
    return spark.createDataFrame([("k", i + 1, line) for i, line in enumerate(lines)], "landing_key string, line_no int, line string")


def test_flatten_and_reasons_cover_imperfect_input(spark):
    lines = [
        # complete record
        '{"ingested_at": "2026-06-20T11:00:00+00:00", "source": "open-meteo", "payload": {"latitude": 48.86, "longitude": 2.36,'
        ' "current": {"temperature_2m": 21.5, "wind_speed_10m": 6.2, "relative_humidity_2m": 55}}}',
        '{"ingested_at": "t", "payload": {"latitude": 1, "longitude": 2, "current": {}}}',
        '{"ingested_at": "t", "payload": {"latitude": 1, "longitude": 2, "current": null}}',
        '{"ingested_at": "t", "payload": {}}',
        '{"ingested_at": "t", "payload": null}',
        '{"payload": {"latitude": 1}}',
        '{"ingested_at": null, "payload": {"latitude": 1}}',
        '{"ingested_at": "t", "payload": {"latitude": "48.8", "current": {"temperature_2m": 3}}}',
        "<Error>not json</Error>",
        '[{"ingested_at": "t"}]',
        '{"ingested_at": 5, "payload": {"latitude": 1, "hourly": [1, 2, 3], "flags": {"a": true}}}',
    ]
    out = validated(_records(spark, lines), keep=("line_no",)).orderBy("line_no").collect()
    first = out[0]
    assert (first.ingested_at, first.latitude, first.longitude, first.temperature_c, first.wind_speed_kmh,
            first.humidity_pct, first.reason) == ("2026-06-20T11:00:00+00:00", 48.86, 2.36, 21.5, 6.2, 55.0, None)
    assert [r.reason for r in out] == [
        None, None, None, None, "missing_payload", "missing_ingested_at", "missing_ingested_at", "bad_value",
        "not_json", "not_json", None,
    ]
    assert out[1].temperature_c is None and out[2].humidity_pct is None
    assert out[7].latitude is None and out[7].temperature_c == 3.0
    assert out[8].ingested_at is None and out[8].latitude is None
    assert out[10].ingested_at is None and out[10].latitude == 1.0


def test_tagged_values(spark):
    elems = [(None, 3.14, None, None, None), (None, None, 42, None, None), (None, None, None, "hello", None),
             (True, 1.0, None, None, None), (False, 0.0, None, None, None), (None, None, None, "", None),
             (None, None, None, None, False), (None, None, None, None, None), (None, None, None, " 12.5 ", None)]
    df = spark.createDataFrame([(e,) for e in elems], T_struct())
    rows = df.select(tagged_kind(F.col("e")).alias("k"), tagged_as_double(F.col("e")).alias("d")).collect()
    assert [r.k for r in rows] == ["double", "long", "string", None, "double", "string", "boolean", None, "string"]
    assert [r.d for r in rows] == [3.14, 42.0, None, None, 0.0, None, None, None, 12.5]


def T_struct():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("e", TAGGED_VALUE)])


def test_coordinate_text_is_shortest_round_trip(spark):
    df = spark.createDataFrame([(7.0,), (48.8566,), (-0.05,), (0.0001,), (-180.0,)], "x double")
    got = [r[0] for r in df.select(coordinate_text(F.col("x"))).collect()]
    assert got == ["7.0", "48.8566", "-0.05", "0.0001", "-180.0"]
    assert all(float(g) == x for g, x in zip(got, [7.0, 48.8566, -0.05, 0.0001, -180.0]))
