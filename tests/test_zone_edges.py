"""Zones, streams and JSON at their edges: folder tables, odd line ends, heavy days, text that is almost JSON."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.operators.flatten import current_observations
from obslake.plans.refresh import refresh
from obslake.schemas import LANDING_SCHEMA
from obslake.session import ensure_utc
from obslake.sources.lake import land_lines, read_lines
from obslake.streaming.ingest import stream_ingest_landing
from obslake.streaming.refresh import stream_daily_counts, stream_refresh
from tests.conftest import data_dir, rows_of
from tests.test_jobs import env, landing

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job", [stream_refresh, stream_daily_counts, stream_ingest_landing])
def test_streams_read_tables_of_many_files(spark, tmp_path, job):
    for name in ("raw_landings", "fetch_responses", "api_sources"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = rows_of(job(spark, str(tmp_path)))
    assert got and got == rows_of(job(spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "text, good",
    [('{"source": "a"}', True), (' {"source": "a", "source": "b"} ', True), ("{}", True), ('{"source": "a"} tail', False), ('{"source": "a"}}', False),
     ('{"source": "a"}{"source": "b"}', False), ('{"source": "a"}, {}', False), ("{'source': 'a'}", False), ('{"source": NaN}', False), ("[{}]", False), ("7", False), ("", False), (None, False)],
)
def test_only_whole_json_objects_are_objects(spark, text, good):
    ensure_utc(spark)
    df = spark.createDataFrame([(text,)], "t string").select(J.parse_object(F.col("t"), J.ENVELOPE_SCHEMA).alias("p"), "t")
    assert df.select(F.coalesce(J.is_object(F.col("p"), F.col("t")), F.lit(False))).first()[0] is good


def test_lines_keep_carriage_returns_and_null_directories(spark, tmp_path):
    rows = [('{"a":\r1}', "2026", "03", "01"), ("b", None, None, None)]
    land_lines(spark.createDataFrame(rows, "value string, year string, month string, day string"), str(tmp_path / "zone"))
    assert {tuple(r) for r in read_lines(spark, str(tmp_path / "zone")).collect()} == set(rows)


def test_a_heavy_day_gets_more_files_than_others(spark, tmp_path):
    rows = spark.range(0, 300_000, 1, 16).select(
        F.sha2(F.col("id").cast("string"), 256).alias("value"), F.lit("2026").alias("year"), F.lit("03").alias("month"), F.when(F.col("id") % 100 == 0, "02").otherwise("01").alias("day")
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        land_lines(rows, str(tmp_path / "zone"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {day: len(glob.glob(f"{tmp_path}/zone/year=2026/month=03/day={day}/part-*")) for day in ("01", "02")}
    assert files["01"] > 4 and files["02"] >= 1
    assert read_lines(spark, str(tmp_path / "zone")).count() == 300_000


def test_a_range_may_be_open_at_either_end(spark, tmp_path):
    days = ["2026-02-27", "2026-02-28", "2026-03-01"]
    log = spark.createDataFrame([landing(d, "a", NOON, env(f"{d}T10:00:00+00:00", 1.0, 5.0)) for d in days], LANDING_SCHEMA)
    found = lambda name, **span: sorted(r.ingested_at[:10] for r in refresh(spark, log, str(tmp_path / name), **span).collect())
    assert found("from", first_day=days[1]) == days[1:]
    assert found("to", last_day=days[1]) == days[:2]


def test_latest_delivery_counts_and_no_body_is_shuffled(spark):
    old, new = env("2026-03-01T10:00:00+00:00", 1.0, 5.0), env("2026-03-01T11:00:00+00:00", 2.0, 6.0)
    log = spark.createDataFrame([landing("2026-03-01", "a", NOON, old + "\n\n" + old), landing("2026-03-01", "a", NOON + dt.timedelta(hours=1), "\n" + new)], LANDING_SCHEMA)
    found = current_observations(log, keep=("line_no", "day"))
    assert [(r.line_no, r.day, r.latitude, r.temperature_c) for r in found.collect()] == [(2, "01", 2.0, 6.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan[: plan.index("Aggregate")]
