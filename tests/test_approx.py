"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from obslake.plans import fetch, observations, oracle as Q
from tests.conftest import data_dir, duck


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """``got`` is a group value whose rank lies within 0.01·n of ceil(q·n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_temperature_quantiles_within_rank_bounds(spark):
    tables = data_dir("sf0.01")
    con = duck(tables)
    exact = con.execute(Q.RAW_OBSERVATIONS + """
        SELECT CAST(instant AT TIME ZONE 'UTC' AS DATE) AS d, list(temperature_c) FROM timed
        WHERE instant IS NOT NULL AND temperature_c IS NOT NULL GROUP BY 1""").fetchall()
    groups = {d: v for d, v in exact}
    got = observations.approx_temperature_quantiles_daily(spark, tables).collect()
    assert {r.obs_date for r in got} == set(groups)
    for r in got:
        assert _rank_ok(groups[r.obs_date], r.p50_c, 0.5) and _rank_ok(groups[r.obs_date], r.p90_c, 0.9)


def test_distinct_locations_within_five_percent(spark):
    tables = data_dir("sf0.01")
    con = duck(tables)
    exact = dict(con.execute(Q.RAW_OBSERVATIONS + """
        SELECT CAST(instant AT TIME ZONE 'UTC' AS DATE), count(DISTINCT (latitude, longitude)) FROM timed
        WHERE instant IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.obs_date: r.locations for r in observations.approx_distinct_locations_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_fetch_latency_quantiles_within_rank_bounds(spark):
    tables = data_dir("sf0.01")
    con = duck(tables)
    exact = con.execute("""
        SELECT s.source_tag, list((epoch_us(fetched_at) - epoch_us(requested_at)) / 1000.0)
        FROM fetch_responses f LEFT JOIN api_sources s USING (source_id)
        WHERE fetched_at IS NOT NULL AND requested_at IS NOT NULL GROUP BY 1""").fetchall()
    groups = {k: v for k, v in exact}
    for r in fetch.approx_fetch_latency_quantiles(spark, tables).collect():
        assert r.responses == len(groups[r.source_tag])
        assert _rank_ok(groups[r.source_tag], r.p50_ms, 0.5) and _rank_ok(groups[r.source_tag], r.p95_ms, 0.95)
