"""Provider reports against rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from obslake.plans.providers import measurement_series, metric_unit_audit, provider_metric_coverage
from obslake.schemas import LANDING_SCHEMA
from obslake.streaming.refresh import stream_quarantine_daily
from tests.test_jobs import landing

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def record(source, at, current, units=None, **payload) -> str:
    place = {"latitude": 1.0, "longitude": 2}
    return json.dumps({"ingested_at": at, "source": source, "payload": place | {"current": current, "current_units": units} | payload})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Two objects, made up for the test: odd records and several polls of one measurement."""
    folder = str(tmp_path_factory.mktemp("providers"))
    first = [
        record("wx", "2026-03-01T10:00:00+00:00", {"time": "2026-03-01T11:45", "temperature_2m": 3, "wind_speed_10m": 0}, {"temperature_2m": "°C", "wind_speed_10m": "m/s"}, utc_offset_seconds=3600),
        record("wx", "2026-03-01T12:30:00+02:00", {"time": "2026-03-01T10:45", "temperature_2m": 4}, {"temperature_2m": "°C"}),
        record("wx", "2026-03-01T10:30:00+00:00", {"time": "2026-03-01T10:45", "temperature_2m": "9"}),
        record(7, None, {"time": "2026-02-30T10:45", "relative_humidity_2m": 50}),
        "not json", "", "[]",
    ]
    second = [record("wx", "soon", {"time": "2026-03-01T10:45\n", "temperature_2m": 5}, {"temperature_2m": 1}), '{"source": "wx"}']
    rows = [landing("2026-03-01", "a", NOON, "\n".join(first)), landing("2026-03-02", "b", NOON + dt.timedelta(days=1), "\n".join(second)), landing("2026-03-02", "b", NOON, "old")]
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(f"{folder}/raw_landings.parquet")
    return folder


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_coverage_of_metrics(spark, tables):
    assert found(provider_metric_coverage(spark, tables)) == {
        ("wx", "2026", "03", "01", 3, 2 / 3, 1 / 3, 0.0), (None, "2026", "03", "01", 1, 0.0, 0.0, 1.0), ("wx", "2026", "03", "02", 2, 0.5, 0.0, 0.0)
    }


def test_units_of_metrics(spark, tables):
    assert found(metric_unit_audit(spark, tables)) == {
        ("wx", "temperature_c", "°C", True, 2, "2026-03-01", "2026-03-01"), ("wx", "wind_speed_kmh", "m/s", False, 1, "2026-03-01", "2026-03-01"),
        (None, "humidity_pct", None, False, 1, "2026-03-01", "2026-03-01"), ("wx", "temperature_c", None, False, 1, "2026-03-02", "2026-03-02"),
    }


def test_polls_of_one_measurement_count_once(spark, tables):
    (row,) = measurement_series(spark, tables).selectExpr("source", "latitude", "longitude", "string(measured_at)", "temperature_c", "wind_speed_kmh", "humidity_pct", "polls").collect()
    assert tuple(row) == ("wx", 1.0, 2.0, "2026-03-01 10:45:00", 4.0, None, None, 3)


def test_quarantined_records_are_counted_by_day_of_first_delivery(spark, tables):
    first = dt.date(2026, 3, 1)
    assert found(stream_quarantine_daily(spark, tables)) == {(first, "not_json", 3), (first, "missing_ingested_at", 1), (first, "bad_value", 1)}
