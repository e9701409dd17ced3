"""Catalog steps: schema inference rules, partition registration, evolution and aliases."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from obslake.plans.catalog import (
    RAW_OPTIONS, case_sensitive, catalog_raw, evolve_table, expose_schema, infer_schema, leaf_paths, new_database, register_table,
    schema_changes, sync_partitions, table_partitions,
)
from obslake.schemas import LANDING_SCHEMA
from obslake.sources.lake import land_lines

UTC = dt.timezone.utc


def objects(spark, bodies):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(f"raw/year=2026/month=01/day={d}/k{i}.json", "2026", "01", d, t, b) for i, (d, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def landed(spark, bodies) -> str:
    """A raw zone of files with these bodies."""
    zone = tempfile.mkdtemp(prefix="zone-")
    land_lines(objects(spark, bodies).withColumnRenamed("body", "value"), zone)
    return zone


def test_inference_merges_kinds_and_skips_empty_objects(spark):
    bodies = [
        ("01", '{"a": 1, "b": 1, "c": "x", "e": {}, "n": null, "arr": [], "objs": [{"y": 1}]}'),
        ("02", '{"a": 2.5, "b": "text", "c": "y", "e": {}, "n": null, "arr": [], "objs": [{"x": "s"}]}'),
        ("02", "[1, 2]"),
        ("03", "not json"),
    ]
    got = dict(leaf_paths(infer_schema(objects(spark, bodies))))
    assert got == {
        "a": "double", "b": "string", "c": "string", "n": "string", "arr": "array<string>",
        "objs": "array<struct<x:string,y:bigint>>",
    }


def test_partitions_registered_and_alias_views(spark):
    bodies = [("05", '{"v": 1}'), ("06", '{"v": 2}')]
    db = new_database(spark)
    catalog_raw(spark, objects(spark, bodies), f"{db}.raw", landed(spark, bodies))
    parts = sorted(tuple(r) for r in table_partitions(spark, f"{db}.raw").collect())
    assert parts == [("2026", "01", "05"), ("2026", "01", "06")]
    assert spark.table(f"{db}.raw").where(F.col("day") == "06").count() == 1
    alias = db + "_alias"
    expose_schema(spark, db, alias)
    expose_schema(spark, db, alias)
    assert spark.catalog.databaseExists(alias)
    assert spark.table(f"{alias}.raw").count() == 2


def test_evolution_adds_fields_keeps_removed_ones(spark):
    bodies = [("05", '{"v": 1, "gone": "x", "t": 1}')]
    zone, old = landed(spark, bodies), infer_schema(objects(spark, bodies))
    db = new_database(spark)
    register_table(spark, f"{db}.raw", old, "json", zone)
    new = infer_schema(objects(spark, [("07", '{"v": 2, "t": "s", "p": {"q": 1.5}}')]))
    changes = schema_changes(old, new)
    assert changes == [("gone", "removed", "string", None), ("p.q", "added", None, "double"),
                       ("t", "type_changed", "bigint", "string")]
    merged = dict(leaf_paths(evolve_table(spark, f"{db}.raw", new, zone)))
    assert merged["gone"] == "string" and merged["p.q"] == "double" and merged["t"] == "bigint"


def test_names_that_differ_in_case_only_are_two_fields(spark):
    bodies = [("01", '{"Temp": 1, "temp": "x",\r "in": {"Temp": 1.5, "temp": true, "a.b `c`": 1, "VOID": 2}}'), ("02", '{"Temp": 2.0, "big": 12345678901234567890, "objs": [{}]}')]
    db = new_database(spark)
    schema = catalog_raw(spark, objects(spark, bodies), f"{db}.raw", landed(spark, bodies))
    assert dict(leaf_paths(schema)) == {
        "Temp": "double", "temp": "string", "in.Temp": "double", "in.temp": "boolean", "in.a.b `c`": "bigint", "in.VOID": "bigint", "big": "double", "objs": "array<struct<>>",
    }
    with case_sensitive(spark):
        rows = spark.table(f"{db}.raw").orderBy("day").select("Temp", "temp", "in.Temp", "in.temp").collect()
    assert [tuple(r) for r in rows] == [(1.0, "x", 1.5, True), (2.0, None, None, None)]


def test_only_the_newest_delivery_counts_for_the_schema(spark):
    rows = objects(spark, [("01", '{"old": 1}')]).unionByName(objects(spark, [("01", '{"new": 1}')]).withColumn("landed_at", F.expr("landed_at + interval 1 day")))
    db = new_database(spark)
    assert leaf_paths(catalog_raw(spark, rows.unionByName(rows), f"{db}.raw", tempfile.mkdtemp(prefix="zone-"))) == [("new", "bigint")]


def test_partitions_follow_the_listing(spark):
    db = new_database(spark)
    register_table(spark, f"{db}.raw", infer_schema(objects(spark, [("01", '{"v": 1}')])), "json", tempfile.mkdtemp(prefix="zone-"), options=RAW_OPTIONS)
    first, second, none = ("2026", "01", "01"), ("2026", "01", "02"), (None, "01", "02")
    assert sync_partitions(spark, f"{db}.raw", [first, second]) == ([first, second], [])
    assert sync_partitions(spark, f"{db}.raw", [second, none]) == ([("__HIVE_DEFAULT_PARTITION__", "01", "02")], [first])
    assert sync_partitions(spark, f"{db}.raw", [second], drop=True)[1] == [first, ("__HIVE_DEFAULT_PARTITION__", "01", "02")]
    assert [tuple(r) for r in table_partitions(spark, f"{db}.raw").collect()] == [second]
