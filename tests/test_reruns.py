"""Reruns leave exactly the rows of one run, whatever came in between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from obslake.plans import landing as landing_jobs
from obslake.plans.landing import land_fetches
from obslake.plans.refresh import AUDIT_SCHEMA, audited_refresh, incremental_refresh_run, read_incremental, refresh
from obslake.schemas import LANDING_SCHEMA
from obslake.sources.lake import read_lines
from tests.test_jobs import env, landing

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
LATER = NOON + dt.timedelta(hours=1)


def log_of(spark, *rows):
    return spark.createDataFrame([landing(*r) for r in rows], LANDING_SCHEMA)


def test_days_that_lost_their_records_are_emptied(spark, tmp_path):
    one, two, three = (env(f"2026-03-0{d}T10:00:00+00:00", 1.0, 5.0) for d in (1, 2, 3))
    first = log_of(spark, ("2026-03-01", "a", NOON, one), ("2026-03-02", "b", NOON, two), ("2026-03-03", "c", NOON, three))
    second = log_of(spark, ("2026-03-01", "a", LATER, "\n"), ("2026-03-02", "b", LATER, two + "\n" + two), ("2026-03-04", "d", LATER, ""))
    out, audit = str(tmp_path / "zone"), str(tmp_path / "audit")
    audited_refresh(spark, first, out, audit)
    audited_refresh(spark, second, out, audit)
    entries = sorted(tuple(r) for r in spark.read.schema(AUDIT_SCHEMA).parquet(audit).collect())
    assert entries == [(1, "2026", "03", d, 0, 1, False) for d in ("01", "02", "03")] + [
        (2, "2026", "03", "01", 1, 0, True), (2, "2026", "03", "02", 1, 2, True), (2, "2026", "03", "04", 0, 0, False)
    ]
    assert sorted(r.day for r in refresh(spark, second, out).collect()) == ["02", "02", "03"]


def test_incremental_runs_remember_objects_without_records(spark, tmp_path):
    out, record = str(tmp_path / "zone"), env("2026-03-01T10:00:00+00:00", 1.0, 5.0)
    incremental_refresh_run(spark, log_of(spark, ("2026-03-01", "a", NOON, " \n"), ("2026-03-01", "b", NOON, record)), out)
    incremental_refresh_run(spark, log_of(spark, ("2026-03-01", "a", LATER, record), ("2026-03-01", "b", LATER, record)), out)
    assert [r.latitude for r in read_incremental(spark, out).collect()] == [1.0]


def test_landing_that_stopped_before_its_ledger_lands_once(spark, tmp_path, monkeypatch):
    schema = "attempt_id long, station_id long, source_id int, requested_at timestamp, fetched_at timestamp, status_code int, error string, body string"
    rows = [(i, 1, 1, NOON, NOON + dt.timedelta(seconds=i), 200, None, '{"n": %d}' % i) for i in range(3)]
    tags = spark.createDataFrame([(1, "wx")], "source_id int, source_tag string")
    raw, land = str(tmp_path / "raw"), landing_jobs.land_lines
    land_fetches(spark, spark.createDataFrame(rows[:1], schema), tags, raw)

    def stops(*args, **kwargs):
        land(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(landing_jobs, "land_lines", stops)
    with pytest.raises(KeyboardInterrupt):
        land_fetches(spark, spark.createDataFrame(rows[:2], schema), tags, raw)
    monkeypatch.setattr(landing_jobs, "land_lines", land)
    for _ in range(2):
        assert isinstance(land_fetches(spark, spark.createDataFrame(rows, schema), tags, raw), DataFrame)
    landed = read_lines(spark, raw).collect()
    assert sorted(r.value[-9:-1] for r in landed) == ['{"n": 0}', '{"n": 1}', '{"n": 2}'] and {r.day for r in landed} == {"01"}
