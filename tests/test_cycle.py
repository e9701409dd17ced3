"""The scheduled cycle on made-up fetch attempts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

from obslake.plans.catalog import case_sensitive, new_database
from obslake.plans.cycle import run_cycle
from obslake.schemas import OBSERVATION_COLUMNS

DAY = dt.datetime(2026, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


def test_cycles_add_what_is_new_and_answer(spark):
    schema = "attempt_id long, station_id long, source_id int, requested_at timestamp, fetched_at timestamp, status_code int, error string, body string"
    body = lambda temp, **more: json.dumps({"latitude": 1, "longitude": 2.5, "current": {"temperature_2m": temp}, **more})
    rows = [
        (1, 7, 1, DAY, DAY, 200, None, body(1)), (2, 7, 1, DAY, DAY, 200, None, body(1)), (3, 7, 1, DAY, DAY, 500, "x", body(2)), (4, 7, 1, DAY, None, None, "timed out", None), (0, 7, 1, DAY, None, 200, None, body(9)),
        (5, 7, 9, DAY, DAY + dt.timedelta(minutes=30, microseconds=5), 200, None, body("3", odd=[1])), (6, 7, 1, DAY, DAY + dt.timedelta(hours=2), 201, None, body(4.5, Odd=True)),
    ]
    attempts = spark.createDataFrame(rows, schema)
    tags = spark.createDataFrame([(1, "wx")], "source_id int, source_tag string")
    lake, db = tempfile.mkdtemp(prefix="lake-"), new_database(spark)
    answer = lambda some: [tuple(r)[:4] for r in run_cycle(spark, some, tags, lake, db).collect()]
    assert answer(attempts.where("attempt_id = 4")) == []
    assert answer(attempts.where("attempt_id <= 4")) == [("2026-01-01T23:00:00+00:00", 1.0, 2.5, 1.0)]
    files = sorted(Path(lake, "raw").glob("year=*/**/*.txt"))
    for _ in range(2):
        assert answer(attempts.where("attempt_id > 4")) == [("2026-01-02T01:00:00+00:00", 1.0, 2.5, 4.5)]
    assert set(files) <= set(Path(lake, "raw").glob("year=*/**/*.txt"))
    found = spark.table(f"{db}.processed").select("day", *OBSERVATION_COLUMNS[:4]).orderBy("ingested_at")
    assert [tuple(r) for r in found.collect()] == [
        *[("01", "2026-01-01T23:00:00+00:00", 1.0, 2.5, 1.0)] * 2, ("01", "2026-01-01T23:30:00.000005+00:00", 1.0, 2.5, None), ("02", "2026-01-02T01:00:00+00:00", 1.0, 2.5, 4.5)
    ]
    with case_sensitive(spark):
        raw = spark.table(f"{db}.raw").orderBy("ingested_at").select("source", "payload.odd", "payload.Odd", "day").collect()
    assert [tuple(r) for r in raw] == [("wx", None, None, "01")] * 2 + [(None, [1], None, "01"), ("wx", None, True, "02")]
    assert spark.read.parquet(f"{lake}/answers").count() == 3
