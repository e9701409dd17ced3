"""Reports over the fetch log, stations, results and the raw zone against reference SQL."""

from __future__ import annotations

import pytest

from obslake.plans import fetch, landing, observations, oracle as Q, results, stations
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (landing.quality_report_daily, Q.QUALITY_REPORT_DAILY),
    (observations.source_record_counts, Q.SOURCE_RECORD_COUNTS),
    (observations.payload_field_census, Q.PAYLOAD_FIELD_CENSUS),
    (landing.zone_file_listing, Q.ZONE_FILE_LISTING),
    (landing.dedupe_landings, Q.DEDUPE_LANDINGS),
    (fetch.fetch_outcomes, Q.FETCH_OUTCOMES),
    (fetch.decode_payload_json, Q.DECODE_PAYLOAD_JSON),
    (fetch.fetch_failure_summary, Q.FETCH_FAILURE_SUMMARY),
    (fetch.station_freshness, Q.STATION_FRESHNESS),
    (fetch.date_partition_key, Q.DATE_PARTITION_KEY),
    (stations.station_code_conflicts, Q.STATION_CODE_CONFLICTS),
    (results.tagged_value_decode, Q.TAGGED_VALUE_DECODE),
    (results.decode_tagged_results, Q.DECODE_TAGGED_RESULTS),
    (results.decode_first_result_row, Q.DECODE_FIRST_RESULT_ROW),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same(query(spark, tables), duck(tables), sql)
