"""Results of the core jobs on a handful of records, written out."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from obslake.plans import catalog, fetch, landing, observations, refresh, stations
from obslake.schemas import LANDING_SCHEMA

UTC = dt.timezone.utc
FULL = {"temperature_2m": 21.5, "wind_speed_10m": 6.2, "relative_humidity_2m": 55, "precipitation": 0.5, "apparent_temperature": 20}
FIRST = json.dumps({"ingested_at": "2026-01-01T10:00:00+00:00", "source": "wx", "payload": {"latitude": 48.86, "longitude": 2.36, "current": FULL}})
SECOND = json.dumps({"ingested_at": "2026-01-01T23:30:00-01:00", "source": None, "payload": {"latitude": 1, "longitude": 2, "current": {}}})
OLD, NEW = "raw/year=2026/month=01/day=01/a.json", "raw/year=2026/month=01/day=02/part-0.json"
# The observations in the order of their keys and lines.
A = ("2026-01-01T10:00:00+00:00", 48.86, 2.36, 21.5, 6.2, 55.0)
B = ("2026-01-01T23:30:00-01:00", 1.0, 2.0, None, None, None)
NONE = (None,) * 6
DAY1, DAY2 = ("2026", "01", "01"), ("2026", "01", "02")


@pytest.fixture(scope="module")
def tables(spark):
    folder, at = tempfile.mkdtemp(prefix="tables-"), dt.datetime(2026, 1, 1, 10, 0, 5, tzinfo=UTC)
    log = [(OLD, *DAY1, at, FIRST), (OLD, *DAY1, at, FIRST), (OLD, *DAY1, at - dt.timedelta(seconds=4), SECOND), (NEW, *DAY2, at + dt.timedelta(days=50), f"{SECOND}\n\n<Error>\n")]
    attempts = [(1, 7, 1, at, at, 200, None, '{"latitude": 1.50}'), (2, 7, 9, at, at, 204, None, "{}"), (3, 7, 1, at, at, 200, None, '{"latitude": 1'), (4, 7, 1, at, at, 500, "x", "{}"), (5, 7, 1, at, None, None, "timed out", None)]
    polled = [(1, 46.5, 7.0, 1, None, True), (2, -0.0001, 7.25, 1, ["t"], True), (3, None, 7.0, 1, [], True), (4, 1.0, 1.0, 8, None, True), (5, 1.0, 1.0, 1, None, False)]
    for name, rows, schema in (
        ("raw_landings", log, LANDING_SCHEMA),
        ("fetch_responses", attempts, "attempt_id long, station_id long, source_id int, requested_at timestamp, fetched_at timestamp, status_code int, error string, body string"),
        ("api_sources", [(1, "wx", "https://api.example/v1", ["t", "w"])], "source_id int, source_tag string, base_url string, metrics array<string>"),
        ("stations", polled, "station_id long, latitude double, longitude double, source_id int, metrics array<string>, active boolean"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def listed(*rows: tuple) -> list[tuple]:
    return sorted(rows, key=str)


@pytest.mark.parametrize("job", [observations.flatten_observations, observations.preview_rows, refresh.processed_append, refresh.processed_scan])
def test_all_observations_come_through(spark, tables, job):
    assert found(job(spark, tables)) == listed(A, B, NONE)


def test_raw_scan_keeps_payload_names_and_directories(spark, tables):
    rows = observations.raw_scan(spark, tables)
    assert rows.columns == ["ingested_at", "source", "latitude", "longitude", "temperature_2m", "wind_speed_10m", "relative_humidity_2m", "year", "month", "day"]
    assert found(rows) == listed((A[0], "wx", *A[1:], *DAY1), (B[0], None, *B[1:], *DAY2), (None,) * 7 + DAY2)


def test_wider_mapping_adds_metrics(spark, tables):
    assert found(observations.flatten_extended_metrics(spark, tables)) == listed((*A, 0.5, 20.0), (*B, None, None), (*NONE, None, None))


def test_observations_as_json_keep_nulls(spark, tables):
    names = ["ingested_at", "latitude", "longitude", "temperature_c", "wind_speed_kmh", "humidity_pct"]
    rows = observations.encode_observation_json(spark, tables).collect()
    assert {(r.landing_key, r.line_no): json.loads(r.json) for r in rows} == {(OLD, 1): dict(zip(names, A)), (NEW, 1): dict(zip(names, B)), (NEW, 3): dict(zip(names, NONE))}
    assert [json.loads(r.body) for r in observations.latest_observation_json(spark, tables).collect()] == [dict(zip(names, B))]


def test_warehouse_rows_are_typed(spark, tables):
    rows = refresh.warehouse_load(spark, tables)
    assert dict(rows.dtypes)["ingested_at"] == "timestamp"
    text = rows.withColumn("ingested_at", F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss"))
    assert found(text) == listed(("2026-01-01 10:00:00", *A[1:]), ("2026-01-02 00:30:00", *B[1:]), NONE)


def test_catalog_lists_columns_and_partitions(spark, tables):
    columns = [("ingested_at", "string"), *[(c, "double") for c in ("latitude", "longitude", "temperature_c", "wind_speed_kmh", "humidity_pct")], *[(c, "string") for c in ("year", "month", "day")]]
    assert found(catalog.catalog_processed(spark, tables)) == [(i, *c, i > 6) for i, c in enumerate(columns, 1)]
    assert found(landing.discover_partitions(spark, tables)) == [DAY1, DAY2]


def test_raw_records_are_landed_packed_and_quarantined(spark, tables):
    assert found(landing.landing_write(spark, tables)) == [(*DAY1, 1), (*DAY2, 1)]
    assert found(landing.raw_compaction(spark, tables)) == [(*DAY1, 1, 1, len(FIRST)), (*DAY2, 2, 1, len(SECOND) + 10)]
    assert found(landing.corrupt_record_quarantine(spark, tables)) == [(NEW, 3, *DAY2, "<Error>")]


def test_lag_quantiles_of_single_records_are_their_lag(spark, tables):
    late = 50 * 86400 + 5 - 14.5 * 3600
    assert found(observations.approx_lag_quantiles(spark, tables)) == [(*DAY1, 5.0, 5.0, 5.0), (*DAY2, late, late, late)]


def test_envelopes_of_answers_that_are_json_objects(spark, tables):
    assert found(fetch.envelope_wrap(spark, tables)) == [(1, "2026-01-01T10:00:05+00:00", "wx", '{"latitude": 1.50}'), (2, "2026-01-01T10:00:05+00:00", None, "{}")]


def test_request_urls_of_active_stations(spark, tables):
    base = "https://api.example/v1?latitude="
    assert found(stations.request_urls(spark, tables)) == [(1, base + "46.5&longitude=7.0&current=t,w"), (2, base + "-0.0001&longitude=7.25&current=t"), (3, None), (4, None)]
