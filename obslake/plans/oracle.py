"""Reference SQL (DuckDB dialect) stating what the read-only queries return.

Tests run these over the same Parquet tables, registered as views under their table
names, and compare them with the Spark plans. ``RAW_OBSERVATIONS`` is the shared prefix:
the current object per key, its non-blank lines and each line's observation.
"""

# Current objects, their non-blank lines, and each line's flattened observation.
RAW_OBSERVATIONS = r"""
WITH objects AS (
  SELECT landing_key, year, month, day, landed_at, body FROM raw_landings
  QUALIFY row_number() OVER (PARTITION BY landing_key ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT landing_key, year, month, day, landed_at,
         unnest(string_split(body, chr(10))) AS line,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM objects
), recs AS (
  SELECT landing_key, year, month, day, landed_at, CAST(line_no AS INTEGER) AS line_no, line,
         CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
  FROM lines WHERE regexp_matches(line, '\S')
), obs AS (
  SELECT landing_key, year, month, day, landed_at, line_no, line, j,
    CASE WHEN json_type(j, '$.ingested_at') = 'VARCHAR' THEN j->>'$.ingested_at' END AS ingested_at,
    CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source' END AS source,
    CASE WHEN json_type(j, '$.payload.latitude') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         THEN CAST(j->>'$.payload.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.payload.longitude') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         THEN CAST(j->>'$.payload.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.payload.current.temperature_2m') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         THEN CAST(j->>'$.payload.current.temperature_2m' AS DOUBLE) END AS temperature_c,
    CASE WHEN json_type(j, '$.payload.current.wind_speed_10m') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         THEN CAST(j->>'$.payload.current.wind_speed_10m' AS DOUBLE) END AS wind_speed_kmh,
    CASE WHEN json_type(j, '$.payload.current.relative_humidity_2m') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         THEN CAST(j->>'$.payload.current.relative_humidity_2m' AS DOUBLE) END AS humidity_pct
  FROM recs
), timed AS (
  SELECT *, CASE WHEN regexp_matches(ingested_at,
      '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$')
    THEN try_strptime(ingested_at, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS instant
  FROM obs
)
"""

FLATTEN_OBSERVATIONS = RAW_OBSERVATIONS + """
SELECT ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct FROM timed
"""

LATEST_OBSERVATION = RAW_OBSERVATIONS + """
SELECT ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct FROM timed
ORDER BY instant DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
  temperature_c DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST, humidity_pct DESC NULLS LAST,
  ingested_at DESC NULLS LAST
LIMIT 1
"""

LATEST_PER_LOCATION = RAW_OBSERVATIONS + """
SELECT ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct FROM timed
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY instant DESC NULLS LAST,
  ingested_at DESC NULLS LAST, temperature_c DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST,
  humidity_pct DESC NULLS LAST) = 1
"""

LATEST_BY_SOURCE = RAW_OBSERVATIONS + """
SELECT source, ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct FROM timed
WHERE j IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source ORDER BY instant DESC NULLS LAST,
  latitude DESC NULLS LAST, longitude DESC NULLS LAST, temperature_c DESC NULLS LAST,
  wind_speed_kmh DESC NULLS LAST, humidity_pct DESC NULLS LAST, ingested_at DESC NULLS LAST) = 1
"""

NORMALIZE_INGEST_TIMES = RAW_OBSERVATIONS + """
SELECT landing_key, line_no, ingested_at, instant,
  CASE WHEN instant IS NOT NULL THEN
    (CASE WHEN substr(ingested_at, -6, 1) = '-' THEN -1 ELSE 1 END)
    * (CAST(substr(ingested_at, -5, 2) AS INTEGER) * 60 + CAST(substr(ingested_at, -2, 2) AS INTEGER))
  END AS offset_minutes
FROM timed
"""

ISO_UTC_TEXT = RAW_OBSERVATIONS + """
SELECT landing_key, line_no, ingested_at,
  replace(strftime(instant AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS utc_text
FROM timed
"""

LATE_ARRIVAL_REPORT = RAW_OBSERVATIONS + """
SELECT landing_key, line_no, ingested_at, year, month, day, landed_at,
  (epoch_us(landed_at) - epoch_us(instant)) / 1e6 AS lag_seconds
FROM timed WHERE instant IS NOT NULL AND (epoch_us(landed_at) - epoch_us(instant)) / 1e6 > 3600
"""

INGEST_LAG_DAILY = RAW_OBSERVATIONS + """
SELECT year, month, day, count(*) AS records,
  min((epoch_us(landed_at) - epoch_us(instant)) / 1e6) AS min_lag_s,
  max((epoch_us(landed_at) - epoch_us(instant)) / 1e6) AS max_lag_s,
  avg((epoch_us(landed_at) - epoch_us(instant)) / 1e6) AS avg_lag_s
FROM timed WHERE instant IS NOT NULL GROUP BY ALL
"""

DIRECTORY_DAY_MISMATCH = RAW_OBSERVATIONS + """
SELECT landing_key, line_no, ingested_at, CAST(instant AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
  try_cast(year || '-' || month || '-' || day AS DATE) AS dir_date
FROM timed WHERE instant IS NOT NULL
  AND CAST(instant AT TIME ZONE 'UTC' AS DATE) IS DISTINCT FROM try_cast(year || '-' || month || '-' || day AS DATE)
"""

DAILY_LOCATION_ROLLUP = RAW_OBSERVATIONS + """
SELECT latitude, longitude, CAST(instant AT TIME ZONE 'UTC' AS DATE) AS obs_date, count(*) AS observations,
  min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c, avg(temperature_c) AS avg_temp_c,
  avg(wind_speed_kmh) AS avg_wind_kmh, avg(humidity_pct) AS avg_humidity_pct
FROM timed WHERE instant IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""

LOCATION_COVERAGE_GAPS = RAW_OBSERVATIONS + """
, inst AS (
  SELECT DISTINCT latitude, longitude, instant FROM timed
  WHERE instant IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT latitude, longitude, instant AS gap_start,
    lead(instant) OVER (PARTITION BY latitude, longitude ORDER BY instant) AS gap_end FROM inst
)
SELECT latitude, longitude, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM pairs WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 > 6
"""

DUPLICATE_OBSERVATION_REPORT = RAW_OBSERVATIONS + """
SELECT ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct,
  count(*) AS copies, count(DISTINCT landing_key) AS keys
FROM timed WHERE ingested_at IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

NULL_METRIC_DAILY = RAW_OBSERVATIONS + """
SELECT year, month, day, count(*) AS rows,
  count(*) FILTER (WHERE temperature_c IS NULL AND wind_speed_kmh IS NULL AND humidity_pct IS NULL) AS all_null,
  count(*) FILTER (WHERE temperature_c IS NULL OR wind_speed_kmh IS NULL OR humidity_pct IS NULL) AS any_null,
  count(*) FILTER (WHERE j IS NULL) AS unreadable
FROM timed GROUP BY ALL
"""

ENCODE_OBSERVATION_JSON_VALUES = FLATTEN_OBSERVATIONS

QUALITY_REPORT_DAILY = RAW_OBSERVATIONS + r"""
, reasons AS (
  SELECT year, month, day,
    CASE
      WHEN j IS NULL THEN 'not_json'
      WHEN json_type(j, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'missing_payload'
      WHEN json_type(j, '$.ingested_at') IS NULL OR json_type(j, '$.ingested_at') = 'NULL' THEN 'missing_ingested_at'
      WHEN list_bool_or([coalesce(json_type(j, p) NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','NULL'), false)
           FOR p IN ['$.payload.latitude', '$.payload.longitude', '$.payload.current.temperature_2m',
                     '$.payload.current.wind_speed_10m', '$.payload.current.relative_humidity_2m']]) THEN 'bad_value'
    END AS reason
  FROM timed
), rec AS (
  SELECT year, month, day, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reason = 'not_json') AS not_json,
    count(*) FILTER (WHERE reason = 'missing_payload') AS missing_payload,
    count(*) FILTER (WHERE reason = 'missing_ingested_at') AS missing_ingested_at,
    count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
  FROM reasons GROUP BY ALL
), dirs AS (
  SELECT year, month, day, count(DISTINCT landing_key) AS objects, count(*) - count(DISTINCT landing_key) AS extra_rows
  FROM raw_landings GROUP BY ALL
)
SELECT d.year, d.month, d.day, objects, coalesce(records, 0), coalesce(accepted, 0), coalesce(not_json, 0),
  coalesce(missing_payload, 0), coalesce(missing_ingested_at, 0), coalesce(bad_value, 0), extra_rows
FROM dirs d LEFT JOIN rec r USING (year, month, day)
"""

SOURCE_RECORD_COUNTS = RAW_OBSERVATIONS + """
SELECT source, year, month, day, count(*) AS records,
  count(*) FILTER (WHERE json_type(j, '$.payload') = 'OBJECT' AND len(json_keys(j, '$.payload')) > 0) AS with_payload
FROM timed WHERE j IS NOT NULL GROUP BY ALL
"""

PAYLOAD_FIELD_CENSUS = RAW_OBSERVATIONS + """
SELECT field, count(*) AS records, min(year || '-' || month || '-' || day) AS first_day,
  max(year || '-' || month || '-' || day) AS last_day
FROM (SELECT unnest(json_keys(j, '$.payload')) AS field, year, month, day FROM timed
      WHERE json_type(j, '$.payload') = 'OBJECT')
GROUP BY field
"""

ZONE_FILE_LISTING = """
WITH objects AS (
  SELECT * FROM raw_landings
  QUALIFY row_number() OVER (PARTITION BY landing_key ORDER BY landed_at DESC) = 1
)
SELECT year, month, day, count(*) AS objects,
  count(*) FILTER (WHERE regexp_extract(landing_key, '([^/]*)$', 1) LIKE 'part-%') AS part_files,
  sum(octet_length(encode(body))) AS bytes, max(landed_at) AS last_landed_at
FROM objects GROUP BY ALL
"""

DEDUPE_LANDINGS = """
SELECT landing_key, arg_max(year, landed_at) AS year, arg_max(month, landed_at) AS month,
  arg_max(day, landed_at) AS day, max(landed_at) AS landed_at,
  arg_max(octet_length(encode(body)), landed_at) AS body_bytes, count(*) AS copies,
  count(DISTINCT landed_at) AS versions
FROM raw_landings GROUP BY landing_key
"""

_FETCH_PARSED = r"""
WITH f AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM fetch_responses
), o AS (
  SELECT *, CASE
      WHEN status_code IS NULL AND lower(error) LIKE '%timed out%' THEN 'timeout'
      WHEN status_code IS NULL THEN 'network'
      WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http'
      WHEN j IS NULL THEN 'bad_body'
      ELSE 'ok' END AS outcome
  FROM f
)
"""


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') "
            f"THEN CAST(j->>'{path}' AS DOUBLE) END")


FETCH_OUTCOMES = _FETCH_PARSED + f"""
SELECT attempt_id, outcome, fetched_at, status_code,
  CASE WHEN outcome = 'ok' THEN {_num('$.latitude')} END AS latitude,
  CASE WHEN outcome = 'ok' THEN {_num('$.longitude')} END AS longitude,
  CASE WHEN outcome = 'ok' THEN {_num('$.current.temperature_2m')} END AS temperature_2m
FROM o
"""

DECODE_PAYLOAD_JSON = _FETCH_PARSED + f"""
SELECT attempt_id, j IS NOT NULL AS is_json, {_num('$.latitude')} AS latitude, {_num('$.longitude')} AS longitude,
  {_num('$.elevation')} AS elevation, {_num('$.current.temperature_2m')} AS temperature_2m,
  {_num('$.current.wind_speed_10m')} AS wind_speed_10m, {_num('$.current.relative_humidity_2m')} AS relative_humidity_2m,
  CASE WHEN json_type(j, '$.current.time') = 'VARCHAR' THEN j->>'$.current.time' END AS current_time
FROM o
"""

FETCH_FAILURE_SUMMARY = _FETCH_PARSED + """
SELECT s.source_tag, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS req_date, count(*) AS attempts,
  count(*) FILTER (WHERE outcome = 'ok') AS ok, count(*) FILTER (WHERE outcome = 'timeout') AS timeout,
  count(*) FILTER (WHERE outcome = 'network') AS network, count(*) FILTER (WHERE outcome = 'http') AS http,
  count(*) FILTER (WHERE outcome = 'bad_body') AS bad_body
FROM o LEFT JOIN api_sources s USING (source_id) GROUP BY ALL
"""

STATION_FRESHNESS = _FETCH_PARSED + """
, per AS (
  SELECT station_id, count(*) AS attempts,
    count(*) FILTER (WHERE status_code BETWEEN 200 AND 299 AND j IS NOT NULL) AS successes,
    max(fetched_at) FILTER (WHERE status_code BETWEEN 200 AND 299 AND j IS NOT NULL) AS last_success_at
  FROM o GROUP BY station_id
)
SELECT s.station_id, s.active, coalesce(attempts, 0), coalesce(successes, 0), last_success_at
FROM stations s LEFT JOIN per USING (station_id)
"""

DATE_PARTITION_KEY = """
SELECT attempt_id, strftime(fetched_at AT TIME ZONE 'UTC', '%Y') AS year,
  strftime(fetched_at AT TIME ZONE 'UTC', '%m') AS month, strftime(fetched_at AT TIME ZONE 'UTC', '%d') AS day,
  'raw/year=' || strftime(fetched_at AT TIME ZONE 'UTC', '%Y') || '/month=' || strftime(fetched_at AT TIME ZONE 'UTC', '%m')
  || '/day=' || strftime(fetched_at AT TIME ZONE 'UTC', '%d') || '/'
  || replace(strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00.json' AS landing_key
FROM fetch_responses WHERE fetched_at IS NOT NULL
"""

STATION_CODE_CONFLICTS = r"""
SELECT upper(regexp_replace(station_code, '^\s+|\s+$', '', 'g')) AS code, count(*) AS stations,
  min(station_id) AS first_station_id, max(station_id) AS last_station_id, count(DISTINCT station_code) AS variants
FROM stations GROUP BY 1 HAVING count(*) >= 2
"""

_TAGGED_ELEMENT = """
  CASE WHEN e IS NULL OR coalesce(e.isNull, false) THEN NULL
       WHEN e.doubleValue IS NOT NULL THEN 'double' WHEN e.longValue IS NOT NULL THEN 'long'
       WHEN e.stringValue IS NOT NULL THEN 'string' WHEN e.booleanValue IS NOT NULL THEN 'boolean' END
"""

TAGGED_VALUE_DECODE = f"""
WITH el AS (
  SELECT result_id, CAST(generate_subscripts(record, 1) AS INTEGER) AS position, unnest(record) AS e
  FROM tagged_results WHERE record IS NOT NULL
), k AS (SELECT *, {_TAGGED_ELEMENT} AS kind FROM el)
SELECT result_id, position, kind,
  CASE WHEN kind = 'double' THEN e.doubleValue WHEN kind = 'long' THEN CAST(e.longValue AS DOUBLE) END AS double_value,
  CASE WHEN kind = 'string' THEN e.stringValue END AS string_value,
  CASE WHEN kind = 'boolean' THEN e.booleanValue END AS boolean_value
FROM k
"""


def _tagged_col(i: int, text: bool) -> str:
    e = f"record[{i}]"
    kind = _TAGGED_ELEMENT.replace("e.", f"{e}.").replace("e IS NULL", f"{e} IS NULL")
    if text:
        return f"CASE WHEN ({kind}) = 'string' THEN {e}.stringValue END"
    return (f"CASE WHEN ({kind}) = 'double' THEN {e}.doubleValue WHEN ({kind}) = 'long' THEN CAST({e}.longValue AS DOUBLE) "
            f"WHEN ({kind}) = 'string' AND regexp_matches({e}.stringValue, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*$') "
            f"THEN CAST(trim({e}.stringValue) AS DOUBLE) END")


_TAGGED_COLUMNS = ", ".join(
    [_tagged_col(1, True) + " AS ingested_at"]
    + [_tagged_col(i, False) + f" AS {n}" for i, n in
       [(2, "latitude"), (3, "longitude"), (4, "temperature_c"), (5, "wind_speed_kmh"), (6, "humidity_pct")]]
)

DECODE_TAGGED_RESULTS = f"SELECT result_id, statement_id, row_no, {_TAGGED_COLUMNS} FROM tagged_results"

DECODE_FIRST_RESULT_ROW = f"""
WITH firsts AS (
  SELECT *, count(*) OVER (PARTITION BY statement_id) AS result_rows FROM tagged_results
  QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY row_no, result_id) = 1
)
SELECT statement_id, result_rows, {_TAGGED_COLUMNS} FROM firsts
"""
