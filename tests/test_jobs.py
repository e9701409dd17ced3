"""Jobs that write real files: reruns, ranges, increments, restarts and layouts."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from obslake.operators.flatten import current_validated
from obslake.plans.landing import land_fetches, write_validated
from obslake.plans.refresh import incremental_refresh_run, read_incremental, refresh, upsert
from obslake.plans.catalog import register_table
from obslake.schemas import LANDING_SCHEMA, OBSERVATION_SCHEMA
from obslake.sources.raw_zone import current_objects, read_raw_files, records
from obslake.streaming.arrivals import landing_stream
from obslake.streaming.refresh import PROCESSED, _zone_schema, read_stream_zone, refresh_stream

UTC = dt.timezone.utc


def env(ts: str, lat: float, temp) -> str:
    t = "null" if temp is None else repr(temp)
    return ('{"ingested_at": "%s", "source": "s", "payload": {"latitude": %r, "longitude": 1.5, '
            '"current": {"temperature_2m": %s, "wind_speed_10m": 2, "relative_humidity_2m": 55}}}') % (ts, lat, t)


def landing(key_day: str, name: str, landed: dt.datetime, body: str):
    y, m, d = key_day.split("-")
    return (f"raw/year={y}/month={m}/day={d}/{name}.json", y, m, d, landed, body)


def log_df(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def sample_log(spark):
    t0 = dt.datetime(2026, 2, 1, 10, 0, tzinfo=UTC)
    rows = [
        landing("2026-02-01", "a", t0, env("2026-02-01T09:59:59+00:00", 1.0, 3.5)),
        landing("2026-02-01", "a", t0, env("2026-02-01T09:59:59+00:00", 1.0, 3.5)),  # exact repeat
        landing("2026-02-02", "b", t0 + dt.timedelta(days=1), env("2026-02-01T23:59:59.9+00:00", 2.0, None)),
        landing("2026-02-02", "part-00000-x.c000", t0, env("2026-02-02T01:00:00+00:00", 3.0, 1) + "\n\n"
                + env("2026-02-02T02:00:00+01:00", 3.0, 2) + "\nnot json\n"),
        landing("2026-02-09", "c", t0 + dt.timedelta(days=8), ""),
    ]
    return log_df(spark, rows)


def test_refresh_rerun_and_range(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    log = sample_log(spark)
    first = sorted(refresh(spark, log, out).collect(), key=str)
    again = sorted(refresh(spark, log, out).collect(), key=str)
    assert first == again and len(first) == 5
    assert {(r.year, r.month, r.day) for r in first} == {("2026", "02", "01"), ("2026", "02", "02")}
    rng = tempfile.mkdtemp(prefix="range-")
    part = refresh(spark, log, rng, first_day="2026-02-02", last_day="2026-02-08").collect()
    assert {r.day for r in part} == {"02"} and len(part) == 4


def test_incremental_run_skips_processed_keys_and_takes_late_objects(spark):
    out = tempfile.mkdtemp(prefix="incr-")
    log = sample_log(spark)
    early = log.where(F.col("landed_at") < F.lit(dt.datetime(2026, 2, 1, 12, tzinfo=UTC)))
    incremental_refresh_run(spark, early, out)
    n1 = read_incremental(spark, out).count()
    late = log_df(spark, [landing("2026-02-01", "late", dt.datetime(2026, 2, 20, tzinfo=UTC),
                                  env("2026-02-01T08:00:00+00:00", 9.0, 1.0))])
    incremental_refresh_run(spark, log.unionByName(late), out)
    incremental_refresh_run(spark, log.unionByName(late), out)
    rows = read_incremental(spark, out).collect()
    assert n1 == 4 and len(rows) == 6
    assert sum(1 for r in rows if r.latitude == 9.0) == 1


def test_stream_restart_reads_each_key_once_from_its_earliest_landing(spark):
    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    t0 = dt.datetime(2026, 2, 1, tzinfo=UTC)
    k = ("2026-02-01", "k")
    batches = [
        [landing(*k, t0, env("2026-02-01T00:00:00+00:00", 1.0, 1.0)),
         landing(*k, t0 + dt.timedelta(hours=2), env("2026-02-01T00:00:00+00:00", 1.0, 99.0))],
        [landing(*k, t0 + dt.timedelta(hours=5), env("2026-02-01T00:00:00+00:00", 1.0, 77.0)),
         landing("2026-01-15", "old", t0 + dt.timedelta(hours=6), env("2026-01-15T03:00:00+00:00", 5.0, 4.0))],
    ]
    for i, rows in enumerate(batches):
        log_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"arrival={i}"))
        stream = landing_stream(spark, src + "/*", files_per_trigger=1)
        refresh_stream(spark, stream, out)
    got = read_stream_zone(spark, out, _zone_schema([])).select(*PROCESSED).collect()
    assert sorted((r.latitude, r.temperature_c, r.day) for r in got) == [(1.0, 1.0, "01"), (5.0, 4.0, "15")]


def test_raw_files_with_colons_read_as_objects(spark):
    zone = os.path.join(tempfile.mkdtemp(prefix="zone-"), "raw")
    d = os.path.join(zone, "year=2026", "month=06", "day=20")
    os.makedirs(d)
    with open(os.path.join(d, "2026-06-20T11:00:00.123456+00:00.json"), "w") as f:
        f.write(env("2026-06-20T11:00:00.123456+00:00", 48.86, 21.5) + "\n")
    objs = read_raw_files(spark, zone)
    row = objs.collect()[0]
    assert row.landing_key == "raw/year=2026/month=06/day=20/2026-06-20T11:00:00.123456+00:00.json"
    assert (row.year, row.month, row.day) == ("2026", "06", "20")
    assert records(objs).count() == 1


def test_ingest_rerun_lands_nothing_new(spark):
    raw = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "raw")
    t = dt.datetime(2026, 1, 1, 23, 59, 59, tzinfo=UTC)
    attempts = spark.createDataFrame(
        [(1, 10, 1, "u", t, t, 200, None, '{"latitude": 1.5, "longitude": 2, "current": {"relative_humidity_2m": 55.0}}'),
         (2, 10, 1, "u", t, t, 200, None, '{"latitude": 1.5, "longitude": 2}'),
         (3, 11, 1, "u", t, None, None, "timed out", None),
         (4, 11, 9, "u", t, t, 500, "HTTPError: 500", "<html>")],
        "attempt_id bigint, station_id bigint, source_id int, url string, requested_at timestamp, "
        "fetched_at timestamp, status_code int, error string, body string",
    )
    tags = spark.createDataFrame([(1, "wx")], "source_id int, source_tag string")
    status = sorted(land_fetches(spark, attempts, tags, raw).collect(), key=lambda r: r.attempt_id)
    assert [r.landed for r in status] == [True, True, False, False]
    assert status[0].landing_key == status[1].landing_key == "raw/year=2026/month=01/day=01/2026-01-01T23:59:59+00:00.json"
    land_fetches(spark, attempts, tags, raw)
    lines = spark.read.text(raw).collect()
    assert len(lines) == 2 and all('"relative_humidity_2m": 55.0' in l.value or "55" not in l.value for l in lines)


def test_upsert_never_duplicates(spark):
    loc = tempfile.mkdtemp(prefix="upsert-")
    from obslake.plans.catalog import create_database

    create_database(spark, "upsert_test")
    register_table(spark, "upsert_test.obs", OBSERVATION_SCHEMA, "parquet", loc, partitioned=False)
    rows = spark.createDataFrame([("t", 1.0, None, None, None, None), ("t", 1.0, None, None, None, None), (None, None, None, None, None, None)], OBSERVATION_SCHEMA)
    upsert(spark, rows, "upsert_test.obs")
    upsert(spark, rows, "upsert_test.obs")
    assert spark.table("upsert_test.obs").count() == 2


def test_current_objects_keep_latest_landing(spark):
    t0 = dt.datetime(2026, 2, 1, tzinfo=UTC)
    log = log_df(spark, [landing("2026-02-01", "k", t0, "old"), landing("2026-02-01", "k", t0 + dt.timedelta(1), "new")])
    assert [r.body for r in current_objects(log).collect()] == ["new"]


def test_nearest_station_matches_brute_force(spark):
    from obslake.operators.geo import EARTH_RADIUS_KM, nearest_within

    pts = [(46.225, 7.35), (0.0, 179.99), (89.99, 10.0), (10.0, 10.0)]
    cands = [(1, 46.2217, 7.3381), (2, 0.0, -179.99), (3, 89.995, -170.0), (4, 46.23, 7.36), (5, 40.0, 40.0)]
    got = {(r.latitude, r.longitude): (r.station_id, r.distance_km) for r in nearest_within(
        spark.createDataFrame(pts, "latitude double, longitude double"),
        spark.createDataFrame(cands, "station_id bigint, c_lat double, c_lon double"), 5.0).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(x)))

    for p in pts:
        best = min(((hav(*p, c[1], c[2]), c[0]) for c in cands), default=None)
        want = (best[1], best[0]) if best and best[0] <= 5.0 else (None, None)
        assert got[p][0] == want[0]
        if want[1] is not None:
            assert abs(got[p][1] - want[1]) < 1e-9


def test_strict_validation_stops_at_a_rejected_record(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    good, bad = '{"ingested_at": "2026-01-01T00:00:00+00:00", "payload": {"latitude": 1}}', '{"ingested_at": "2026-01-01T00:00:00+00:00", "payload": {"latitude": "1"}}'
    log = spark.createDataFrame([("k", "2026", "01", "01", at, f"{good}\n{bad}\n\nx")], LANDING_SCHEMA)
    keep = ("landing_key", "line_no", "year", "month", "day")
    found = write_validated(current_validated(log, keep=keep), f"{tmp_path}/good", f"{tmp_path}/bad")
    assert sorted((r.line_no, r.latitude, r.reason) for r in found.collect()) == [(1, 1.0, None), (2, None, "bad_value"), (4, None, "not_json")]
    with pytest.raises(Exception, match="rejected raw record"):
        write_validated(current_validated(log, keep=keep), f"{tmp_path}/strict", f"{tmp_path}/strict-bad", strict=True)
    assert not (tmp_path / "strict").exists()
