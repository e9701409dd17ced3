"""Physical plan shapes: top-k without a global sort, pushed filters, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

from obslake.operators.geo import near_pairs
from obslake.plans import fetch, landing, observations, refresh
from obslake.sources.raw_zone import current_objects
from obslake.sources.tables import landings
from tests.conftest import data_dir


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_latest_is_take_ordered(spark):
    p = plan(observations.latest_observation(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_near_pairs_are_not_broadcast(spark):
    points = spark.range(5).selectExpr("id % 2 as hour", "id / 10 as latitude", "180 - id / 10 as longitude")
    pairs = near_pairs(points, points.withColumnsRenamed({"latitude": "c_lat", "longitude": "c_lon"}), ["hour"], 50.0)
    assert "Broadcast" not in plan(pairs) and pairs.count() == 11


def test_range_filters_reach_the_scan(spark):
    log = landings(spark, data_dir("sf0.01")).where(refresh.in_date_range("2026-02-01", "2026-02-07"))
    df = refresh.flatten_objects(current_objects(log))
    text = plan(df)
    assert "LessThanOrEqual(day,07)" in text and "GreaterThanOrEqual(month,02)" in text


def test_no_python_evaluation_in_core_plans(spark):
    tables = data_dir("sf0.01")
    for df in (observations.flatten_observations(spark, tables), observations.latest_per_location(spark, tables),
               fetch.fetch_outcomes(spark, tables)):
        p = plan(df)
        assert "EvalPython" not in p and "MapInPandas" not in p and "ArrowEvalPython" not in p


def test_values_are_shuffled_not_bodies(spark):
    tables = data_dir("sf0.01")
    for query in (observations.raw_scan, observations.latest_by_source, observations.null_metric_daily, observations.payload_field_census,
                  observations.source_record_counts, landing.quality_report_daily):
        exchanged = [block for block in plan(query(spark, tables)).split("\n\n") if ") Exchange" in block]
        assert exchanged and not any("body#" in block for block in exchanged)


def test_scan_reads_only_needed_columns(spark):
    p = plan(fetch.date_partition_key(spark, data_dir("sf0.01")))
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "body" not in read_schema and "fetched_at" in read_schema
