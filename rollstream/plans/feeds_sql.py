"""Reference SQL (DuckDB dialect) for the Kafka feed jobs, over views
``sensor_messages`` and ``readings``.  A value that is not valid UTF-8 fails
``TRY(decode(...))`` and so counts as malformed, like any value that does
not match ``id,ts,temp`` exactly.
"""

_PARSED = r"""
WITH decoded AS (
  SELECT partition, "offset", "timestamp", TRY(decode(value)) AS t FROM sensor_messages),
parsed AS (
  SELECT partition, "offset", "timestamp",
         coalesce(regexp_full_match(t, '([^,]+),([+-]?[0-9]+),([+-]?[0-9]+(\.[0-9]+)?)'), false)
           AND TRY_CAST(regexp_extract(t, '^[^,]+,([+-]?[0-9]+),', 1) AS BIGINT) IS NOT NULL AS valid,
         regexp_extract(t, '^([^,]+),', 1) AS sid,
         TRY_CAST(regexp_extract(t, '^[^,]+,([+-]?[0-9]+),', 1) AS BIGINT) AS ts,
         TRY_CAST(regexp_extract(t, ',([^,]*)$', 1) AS DOUBLE) AS temp
  FROM decoded)
"""

PARSED_RECORDS_SQL = _PARSED + """
SELECT partition, "offset", valid,
       CASE WHEN valid THEN sid END AS sensor_id,
       CASE WHEN valid THEN ts END AS ts_ms,
       CASE WHEN valid THEN temp END AS temperature
FROM parsed"""

READINGS_AND_VALID_RECORDS_SQL = _PARSED + """
SELECT sensor_id, ts_ms, temperature, 'readings' AS source FROM readings
UNION ALL
SELECT sid, ts, temp, 'kafka' FROM parsed WHERE valid"""

RUNNING_RECORD_ROLLUP_SQL = _PARSED + """
SELECT partition, "offset", sid AS sensor_id, ts AS ts_ms,
       CAST(sum(CAST(temp AS DECIMAL(18,6))) OVER w AS DOUBLE) AS temp_sum,
       count(*) OVER w AS cnt
FROM parsed WHERE valid
WINDOW w AS (PARTITION BY sid ORDER BY "timestamp", partition, "offset" ROWS UNBOUNDED PRECEDING)"""

RECORD_TOTALS_SQL = _PARSED + """
SELECT sid AS sensor_id,
       arg_max(ts, {'t': "timestamp", 'p': partition, 'o': "offset"}) AS last_ts_ms,
       CAST(sum(CAST(temp AS DECIMAL(18,6))) AS DOUBLE) AS temp_sum,
       count(*) AS cnt
FROM parsed WHERE valid GROUP BY sid"""

TOTALS_IN_FOUR_SERVICES_SQL = f"""
SELECT target, sensor_id, last_ts_ms, temp_sum, cnt FROM ({RECORD_TOTALS_SQL.strip().rstrip(";")}) totals
CROSS JOIN (VALUES ('topic'), ('hash'), ('index'), ('table')) services(target)
"""
