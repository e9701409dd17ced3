"""Raw-zone observation queries compared with their reference SQL on real tables."""

from __future__ import annotations

import pytest

from obslake.plans import observations as O
from obslake.plans import oracle as Q
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (O.flatten_observations, Q.FLATTEN_OBSERVATIONS),
    (O.latest_observation, Q.LATEST_OBSERVATION),
    (O.latest_per_location, Q.LATEST_PER_LOCATION),
    (O.latest_by_source, Q.LATEST_BY_SOURCE),
    (O.normalize_ingest_times, Q.NORMALIZE_INGEST_TIMES),
    (O.iso_utc_text, Q.ISO_UTC_TEXT),
    (O.late_arrival_report, Q.LATE_ARRIVAL_REPORT),
    (O.ingest_lag_daily, Q.INGEST_LAG_DAILY),
    (O.directory_day_mismatch, Q.DIRECTORY_DAY_MISMATCH),
    (O.daily_location_rollup, Q.DAILY_LOCATION_ROLLUP),
    (O.location_coverage_gaps, Q.LOCATION_COVERAGE_GAPS),
    (O.duplicate_observation_report, Q.DUPLICATE_OBSERVATION_REPORT),
    (O.null_metric_daily, Q.NULL_METRIC_DAILY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same(query(spark, tables), duck(tables), sql)
