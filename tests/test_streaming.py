"""Stream-maintained results across arrivals and restarts, against batch answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from obslake.schemas import LANDING_SCHEMA
from obslake.streaming.arrivals import landing_stream
from obslake.streaming.refresh import (
    daily_count_stream, latest_location_stream, read_daily_counts, read_latest_locations,
    read_stream_zone, validated_refresh_stream,
)
from tests.test_jobs import env, landing

UTC = dt.timezone.utc


def arrive(spark, src: str, i: int, rows) -> None:
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"arrival={i}"))


def test_latest_per_location_and_daily_counts_survive_restarts(spark):
    src, out, cnt = (tempfile.mkdtemp(prefix=p) for p in ("src-", "latest-", "counts-"))
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    arrivals = [
        [landing("2026-03-01", "a", t0, env("2026-03-01T10:00:00+00:00", 1.0, 5.0))],
        # a late, older record of the same location must not replace the newer one
        [landing("2026-02-20", "b", t0 + dt.timedelta(hours=1), env("2026-02-20T10:00:00+00:00", 1.0, -3.0)),
         landing("2026-03-01", "c", t0 + dt.timedelta(hours=2), env("2026-03-01T12:00:00+02:00", 2.0, None))],
    ]
    for i, rows in enumerate(arrivals):
        arrive(spark, src, i, rows)
        latest_location_stream(spark, landing_stream(spark, src + "/*"), out)
        daily_count_stream(spark, landing_stream(spark, src + "/*"), cnt)
    latest = {r.latitude: r.temperature_c for r in read_latest_locations(spark, out).collect()}
    assert latest == {1.0: 5.0, 2.0: None}
    counts = {str(r.obs_date): (r.observations, r.with_metrics) for r in read_daily_counts(spark, cnt).collect()}
    assert counts == {"2026-03-01": (2, 1), "2026-02-20": (1, 1)}


def test_validated_stream_splits_accepted_and_quarantined(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="valid-")
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    body = env("2026-03-01T10:00:00+00:00", 1.0, 5.0) + "\n<Error/>\n" + '{"ingested_at": "x", "payload": null}'
    arrive(spark, src, 0, [landing("2026-03-01", "a", t0, body)])
    validated_refresh_stream(spark, landing_stream(spark, src + "/*"), out, out + "-q")
    arrive(spark, src, 1, [landing("2026-03-01", "a", t0 + dt.timedelta(days=1), body)])
    validated_refresh_stream(spark, landing_stream(spark, src + "/*"), out, out + "-q")
    schema = T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("batch", T.LongType())])
    assert [r.latitude for r in read_stream_zone(spark, out, schema).collect()] == [1.0]
    rejected = spark.read.parquet(out + "-q").collect()
    assert sorted(r.reason for r in rejected) == ["missing_payload", "not_json"]


def test_raw_file_stream_picks_up_late_files_once(spark):
    from obslake.streaming.arrivals import raw_file_stream
    from obslake.streaming.refresh import PROCESSED, _zone_schema, refresh_stream

    zone = os.path.join(tempfile.mkdtemp(prefix="zone-"), "raw")
    out = tempfile.mkdtemp(prefix="files-out-")

    def put(day: str, name: str, body: str) -> None:
        d = os.path.join(zone, "year=2026", "month=03", f"day={day}")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, name), "w") as f:
            f.write(body)

    put("01", "2026-03-01T10:00:00+00:00.json", env("2026-03-01T10:00:00+00:00", 1.0, 5.0) + "\n")
    refresh_stream(spark, raw_file_stream(spark, zone), out)
    put("01", "2026-03-01T11:00:00.5+00:00.json", env("2026-03-01T11:00:00.5+00:00", 2.0, 6.0))
    refresh_stream(spark, raw_file_stream(spark, zone), out)
    refresh_stream(spark, raw_file_stream(spark, zone), out)
    rows = read_stream_zone(spark, out, _zone_schema([])).select(*PROCESSED).collect()
    assert sorted((r.latitude, r.day) for r in rows) == [(1.0, "01"), (2.0, "01")]


def test_many_batches_leave_few_files_and_take_no_key_twice(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="latest-")
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    files = lambda folder: len([f for _, _, names in os.walk(f"{out}/{folder}") for f in names if f.endswith(".parquet")])
    counts = []

    def run():
        latest_location_stream(spark, landing_stream(spark, src + "/*"), out, merge_every=2)

    for i in range(11):
        # The same key comes again in each batch, hotter each time; only its first delivery counts.
        rows = [landing("2026-03-01", "again", t0 + dt.timedelta(hours=i), env("2026-03-01T10:00:00+00:00", 1.0, float(i))),
                landing("2026-03-01", f"k{i}", t0, env("2026-03-01T10:00:00+00:00", 2.0 + i, float(i)))]
        arrive(spark, src, i, rows)
        run()
        if i in (4, 5):  # as if the job had ended before it noted that the batch was done
            for name in (f"{i}", f".{i}.crc"):
                if os.path.exists(path := f"{out}/_checkpoint/commits/{name}"):
                    os.remove(path)
            run()
        counts.append((files("_keys"), files("result")))
    latest = {r.latitude: r.temperature_c for r in read_latest_locations(spark, out).collect()}
    assert latest == {1.0: 0.0} | {2.0 + i: float(i) for i in range(11)}
    assert counts[-1] == counts[-5] and counts[-1][1] == 2
