"""Answers from existing tables, past refreshes, corrections, migration and provider comparison, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import tempfile
from pathlib import Path

import pytest

from obslake.operators.flatten import current_observations
from obslake.operators.geo import EARTH_RADIUS_KM
from obslake.plans.catalog import new_database
from obslake.plans.corrections import KEYED_SCHEMA, apply_corrections, migrate_zone
from obslake.plans.providers import provider_agreement
from obslake.schemas import DIRECTORY_COLUMNS, LANDING_SCHEMA, OBSERVATION_SCHEMA
from obslake.sources.lake import append_parquet, read_zone, write_partitioned

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 1, tzinfo=UTC)


def record(at: str | None, temp: float | None = 1, lat: float = 1, lon: float = 2, source: str = "s") -> str:
    return json.dumps({"ingested_at": at, "source": source, "payload": {"latitude": lat, "longitude": lon, "current": {"temperature_2m": temp}}})


def delivery(name: str, landed: dt.datetime, *lines: str, day: str = "01"):
    return (f"raw/year=2026/month=01/day={day}/{name}.json", "2026", "01", day, landed, "\n".join(lines))


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=name + "-") + "/zone"


def test_corrections_replace_what_an_object_gave(spark):
    a, b, c = (record(f"2026-01-01T00:00:0{i}+00:00", i) for i in range(3))
    late, early = START + dt.timedelta(hours=1), START - dt.timedelta(hours=1)
    log = [delivery("same", START, a, a), delivery("tie", START, b), delivery("old", START, c), delivery("gone", START, c, day="02"), delivery("rest", START, c, "junk"), delivery("far", START, a, day="03")]
    fixes = [
        delivery("same", late, a.replace(": ", ":"), a, b), delivery("tie", START, c), delivery("old", early, a), delivery("gone", late, "", day="02"), delivery("new", late, a, day="04"),
        delivery("far", late, a, day="03"), delivery("new", late, a, day="04"),
    ]
    log, fixes, zone = spark.createDataFrame(log, LANDING_SCHEMA), spark.createDataFrame(fixes, LANDING_SCHEMA), folder("keyed")
    write_partitioned(current_observations(log, keep=("landing_key", *DIRECTORY_COLUMNS)), zone)
    files = lambda day: sorted(p.name for p in Path(zone).glob(f"*/*/day={day}/*.parquet"))
    kept, name = files("03"), lambda r: r.landing_key.rsplit("/", 1)[1].split(".")[0]
    found = sorted((name(r), r.change, r.day, r.temperature_c) for r in apply_corrections(spark, zone, log, fixes).collect())
    assert found == [("gone", "removed", "02", 2.0), ("new", "added", "04", 0.0), ("same", "added", "01", 1.0), ("tie", "added", "01", 2.0), ("tie", "removed", "01", 1.0)]
    rows = sorted((name(r), r.temperature_c) for r in read_zone(spark, zone, KEYED_SCHEMA).collect() if r.temperature_c is not None)
    assert rows == [("far", 0.0), ("new", 0.0), ("old", 2.0), ("rest", 2.0), ("same", 0.0), ("same", 0.0), ("same", 1.0), ("tie", 2.0)]
    assert files("03") == kept and apply_corrections(spark, zone, log, fixes).count() == 0


def test_migration_keeps_each_observation_once(spark):
    rows = [("2026-01-01T23:30:00-01:00", 1.0)] * 3 + [("2026-01-02T00:30:00+00:00", 1.0), (None, 1.0), (None, 1.0), ("junk", None)]
    old, new, again, db = folder("old"), folder("new"), folder("again"), new_database(spark)
    append_parquet(spark.createDataFrame([(t, x, None, None, None, None) for t, x in rows], OBSERVATION_SCHEMA), old)
    report = lambda found: sorted((tuple(r) for r in found.collect()), key=str)
    assert report(migrate_zone(spark, old, new, f"{db}.obs")) == [("2026", "01", "02", 4, 2), (None, None, None, 3, 2)]
    assert spark.table(f"{db}.obs").where("day = '02'").count() == 2 and spark.read.parquet(old).count() == 7
    assert report(migrate_zone(spark, new, again, f"{db}.again")) == [("2026", "01", "02", 2, 2), (None, None, None, 2, 2)]
    with pytest.raises(ValueError):
        migrate_zone(spark, new, new + "/", f"{db}.obs")


def test_provider_agreement_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        lat, lon = rng.choice([(10.0, 179.9), (10.2, -179.9), (10.0, 179.5), (89.9, 0.0), (89.9, 170.0), (-45.0, 7.0), (91.0, 7.0)])
        at = START + dt.timedelta(minutes=rng.randrange(180))
        rows.append((at, rng.choice("aBc"), lat, lon, rng.choice([None, 1.5, 2.0, -3.0])))
    lines = [record(at.isoformat(), temp, lat, lon, source) for at, source, lat, lon, temp in rows]
    tables = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([delivery("x", START, *lines[:200]), delivery("y", START, *lines[100:])], LANDING_SCHEMA).write.parquet(f"{tables}/raw_landings.parquet")

    def km(a, b):
        (p, l), (q, m) = (map(math.radians, x[2:4]) for x in (a, b))
        return EARTH_RADIUS_KM * math.acos(min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(l - m)))

    usable = [r for r in set(rows) if r[4] is not None and r[2] <= 90]
    pairs = {}
    for a in usable:
        for b in usable:
            if a[1] < b[1] and a[0].hour == b[0].hour and km(a, b) <= 50:
                pairs.setdefault((a[1], b[1]), []).append((a[4], b[4]))
    mean = lambda values: pytest.approx(sum(values) / len(values))
    want = {k: (len(v), mean([a for a, _ in v]), mean([b for _, b in v]), mean([abs(a - b) for a, b in v])) for k, v in pairs.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in provider_agreement(spark, tables).collect()} == want and len(want) == 3
