"""Requests made and landed in one job, and a processed zone repaired day by day."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from obslake.operators.flatten import current_observations
from obslake.plans.landing import fetch_and_land
from obslake.plans.refresh import refresh
from obslake.plans.repair import repair_zone
from obslake.plans.stations import http_fetch
from obslake.schemas import DIRECTORY_COLUMNS, LANDING_SCHEMA
from obslake.sources.lake import append_parquet, read_lines, read_processed

UTC = dt.timezone.utc


def test_answers_land_once_and_failures_stop_nothing(spark):
    folder = Path(tempfile.mkdtemp(prefix="answers-"))
    # Made-up answers, served from files.
    answers = {"good": '{"latitude": 46, "longitude": 7.50,\n "odd": "\\"payload\\": }"}', "list": "[1]", "broken": '{"latitude": 4'}
    for name, text in answers.items():
        (folder / name).write_text(text)
    (folder / "latin").write_bytes(b'{"name": "\xe9"}')
    rows = [(1, 11, 1, "good"), (2, 11, 1, "good"), (3, 12, 9, "good"), (4, 12, 1, "absent"), (5, 13, 1, "list"), (6, 13, 1, "broken"), (7, 13, 1, "latin")]
    requests = spark.createDataFrame([(i, s, p, f"file://{folder}/{n}") for i, s, p, n in rows] + [(8, 13, 1, None)], "attempt_id long, station_id long, source_id int, url string")
    tags = spark.createDataFrame([(1, 'a "tag"')], "source_id int, source_tag string")
    raw = tempfile.mkdtemp(prefix="raw-") + "/raw"
    before = dt.datetime.now(UTC)
    found = {r.attempt_id: r for r in fetch_and_land(spark, requests, tags, raw, tasks=3).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert [i for i, r in sorted(found.items()) if r.landed] == [1, 2, 3] == [i for i, r in sorted(found.items()) if r.error is None]
    for i, source in ((1, 'a "tag"'), (2, 'a "tag"'), (3, None)):
        r = found[i]
        assert (r.source, r.latitude, r.longitude, json.loads(r.payload)) == (source, 46.0, 7.5, json.loads(answers["good"]))
        at = dt.datetime.fromisoformat(r.ingested_at)
        assert before <= at <= dt.datetime.now(UTC) and (r.year, r.month, r.day) == (f"{at:%Y}", f"{at:%m}", f"{at:%d}")
    assert all(v is None for v in found[5][3:11])
    assert read_lines(spark, raw).count() == 3


def test_http_fetch_of_a_station_table(spark):
    folder = Path(tempfile.mkdtemp(prefix="tables-"))
    (folder / "api?latitude=46.5&longitude=7.0&current=t,w").write_text('{"ok": 1}')
    stations = "station_id long, latitude double, longitude double, source_id int, metrics array<string>, active boolean"
    rows = [(1, 46.5, 7.0, 1, None, True), (2, 46.5, 7.0, 1, ["t", "w"], True), (3, 1.0, 7.0, 1, [], True), (4, None, 7.0, 1, None, True), (5, 46.5, 7.0, 1, None, False)]
    spark.createDataFrame(rows, stations).write.parquet(f"{folder}/stations.parquet")
    spark.createDataFrame([(1, f"file://{folder}/api", ["t", "w"])], "source_id int, base_url string, metrics array<string>").write.parquet(f"{folder}/api_sources.parquet")
    found = {r.station_id: r for r in http_fetch(spark, str(folder)).collect()}
    assert {i: (r.status_code, r.body) for i, r in found.items()} == {1: (200, '{"ok": 1}'), 2: (200, '{"ok": 1}'), 3: (None, None)}
    assert found[3].error and found[1].error is None and found[1].fetched_at is not None


def landing_log(spark, objects: list[tuple[str, str, str]]):
    """Objects as (name, day, temperatures): a record for each digit."""
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    body = lambda ts: "\n".join(json.dumps({"ingested_at": f"2026-01-01T00:00:0{t}+00:00", "payload": {"current": {"temperature_2m": int(t)}}}) for t in ts)
    return spark.createDataFrame([(f"raw/year=2026/month=01/day={d}/{n}.json", "2026", "01", d, at, body(ts)) for n, d, ts in objects], LANDING_SCHEMA)


def test_repair_replaces_only_days_that_differ(spark):
    zone = tempfile.mkdtemp(prefix="zone-") + "/processed"
    old = landing_log(spark, [("a", "01", "112"), ("b", "02", "34"), ("c", "03", "5"), ("g", "05", "9")])
    refresh(spark, old, zone)
    append_parquet(current_observations(old.where("day = '02'"), keep=DIRECTORY_COLUMNS), zone)
    log = landing_log(spark, [("a", "01", "211"), ("b", "02", "34"), ("c", "03", "6"), ("d", "04", "77")])
    files = lambda day: sorted(p.name for p in Path(zone).glob(f"*/*/day={day}/*.parquet"))
    kept = files("01")
    report = sorted(tuple(r) for r in repair_zone(spark, log, zone).collect())
    assert report == [
        ("2026", "01", "02", 2, 4, 0, 2), ("2026", "01", "03", 1, 1, 1, 1), ("2026", "01", "04", 2, 0, 2, 0), ("2026", "01", "05", 0, 1, 0, 1),
    ]
    assert files("01") == kept
    rows = read_processed(spark, zone, with_directories=True).groupBy("day").agg(F.sort_array(F.collect_list("temperature_c"))).collect()
    assert {r[0]: r[1] for r in rows} == {"01": [1, 1, 2], "02": [3, 4], "03": [6], "04": [7, 7]}
    assert repair_zone(spark, log, zone).count() == 0


def test_repair_of_an_absent_zone_builds_it(spark):
    zone = tempfile.mkdtemp(prefix="zone-") + "/processed"
    log = landing_log(spark, [("a", "01", "12")])
    assert [tuple(r)[3:] for r in repair_zone(spark, log, zone).collect()] == [(2, 0, 2, 0)]
    assert repair_zone(spark, log, zone).count() == 0
    assert read_processed(spark, zone, with_directories=True).select(*DIRECTORY_COLUMNS).distinct().count() == 1
