"""Reference SQL (DuckDB dialect) for the sensor jobs, over views
``readings`` and ``sensors``.  Temperatures have two decimals, so sums are
taken as DECIMAL(18,2) and cast back, which is exact.
"""

_W = " WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING)"

READING_TUPLES_SQL = (
    "SELECT reading_id, sensor_id, ts_ms, temperature, 1::INTEGER AS cnt FROM readings"
)

SENSOR_TOTALS_SQL = """
SELECT sensor_id, count(*) AS cnt, count(temperature) AS temp_cnt,
       CAST(sum(CAST(temperature AS DECIMAL(18,2))) AS DOUBLE) AS temp_sum,
       min(temperature) AS temp_min, max(temperature) AS temp_max
FROM readings GROUP BY sensor_id"""

LATEST_READING_SQL = """
SELECT sensor_id, reading_id, ts_ms, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id DESC) AS rn
  FROM readings) WHERE rn = 1"""

SENSOR_ROLLUP_SQL = """
SELECT reading_id, sensor_id, ts_ms,
       CAST(sum(CAST(temperature AS DECIMAL(18,2))) OVER w AS DOUBLE) AS temp_sum,
       count(*) OVER w AS cnt
FROM readings""" + _W

SENSOR_ROLLUP_KEYWORD_SQL = """
SELECT * FROM (""" + SENSOR_ROLLUP_SQL + """) WHERE contains(sensor_id, '1')"""

RUNNING_SUM_FIRST_TS_SQL = """
SELECT reading_id, sensor_id, first_value(ts_ms) OVER w AS first_ts_ms,
       CAST(sum(CAST(temperature AS DECIMAL(18,2))) OVER w AS DOUBLE) AS temp_sum
FROM readings""" + _W

RUNNING_MIN_SQL = """
SELECT reading_id, sensor_id, first_value(ts_ms) OVER w AS first_ts_ms,
       min(temperature) OVER w AS temp_min
FROM readings""" + _W

RUNNING_MAX_SQL = """
SELECT reading_id, sensor_id, first_value(ts_ms) OVER w AS first_ts_ms,
       max(temperature) OVER w AS temp_max
FROM readings""" + _W

RUNNING_MIN_RECORD_SQL = """
SELECT reading_id, sensor_id, m.id AS min_reading_id, m.ts AS min_ts_ms, m.t AS min_temperature
FROM (SELECT reading_id, sensor_id,
             min(CASE WHEN temperature IS NOT NULL
                      THEN {'t': temperature, 'id': reading_id, 'ts': ts_ms} END) OVER w AS m
      FROM readings""" + _W + ")"

RUNNING_MAX_RECORD_SQL = """
SELECT reading_id, sensor_id, m.id AS max_reading_id, m.ts AS max_ts_ms, m.t AS max_temperature
FROM (SELECT reading_id, sensor_id,
             max(CASE WHEN temperature IS NOT NULL
                      THEN {'t': temperature, 'nid': -reading_id, 'id': reading_id, 'ts': ts_ms}
                      END) OVER w AS m
      FROM readings""" + _W + ")"

RUNNING_COUNT_BY_NORMALISED_ID_SQL = """
SELECT reading_id, key,
       count(*) OVER (PARTITION BY key ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS cnt
FROM (SELECT reading_id, lower(trim(sensor_id)) AS key FROM readings)"""

RUNNING_MAX_AND_COUNT_SQL = """
SELECT reading_id, sensor_id, max(temperature) OVER w AS temp_max, count(*) OVER w AS cnt
FROM readings""" + _W

READINGS_WITH_KEYWORD_SQL = """
SELECT reading_id, sensor_id, ts_ms, temperature FROM readings WHERE contains(sensor_id, '1')"""

_TAGS = """list_filter([CASE WHEN temperature > 30.0 THEN 'high' END,
                    CASE WHEN temperature <= 30.0 THEN 'low' END,
                    CASE WHEN ts_ms IS NULL THEN 'untimed' END], lambda x: x IS NOT NULL)"""

READING_TAGS_SQL = "SELECT reading_id, " + _TAGS + " AS tags FROM readings"

READINGS_WITH_LOW_OR_UNTIMED_SQL = """
SELECT * FROM (SELECT reading_id, sensor_id, ts_ms, temperature, """ + _TAGS + """ AS tags
               FROM readings)
WHERE list_has_any(tags, ['low', 'untimed'])"""

HIGH_READINGS_SQL = """
SELECT reading_id, sensor_id, ts_ms, temperature FROM readings WHERE temperature > 30.0"""

LABELS_AND_IDS_SQL = """
SELECT label AS value, 'zhongwen' AS tag FROM sensors
UNION ALL SELECT CAST(reading_id AS VARCHAR), 'shuzi' FROM readings"""

RUNNING_MIN_MAX_SQL = """
SELECT reading_id, sensor_id, first_value(ts_ms) OVER w AS first_ts_ms,
       min(temperature) OVER w AS temp_min, max(temperature) OVER w AS temp_max
FROM readings""" + _W

READINGS_SQL = "SELECT reading_id, sensor_id, ts_ms, temperature FROM readings"

# Whole-number doubles print with '.0'; two-decimal values print as stored.
READING_LINES_SQL = """
SELECT reading_id,
       'SensorReading(' || sensor_id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ','
       || coalesce(CASE WHEN temperature = round(temperature) THEN CAST(CAST(temperature AS BIGINT) AS VARCHAR) || '.0'
                        ELSE CAST(temperature AS VARCHAR) END, 'null') || ')' AS line
FROM readings"""

_TEMP_TEXT = """coalesce(CASE WHEN temperature = round(temperature)
                          THEN CAST(CAST(temperature AS BIGINT) AS VARCHAR) || '.0'
                          ELSE CAST(temperature AS VARCHAR) END, 'null')"""

LATEST_TEMPERATURE_HASH_SQL = """
SELECT sensor_id AS field, """ + _TEMP_TEXT + """ AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id DESC) AS rn
  FROM readings) WHERE rn = 1"""

ROLLUP_MESSAGES_SQL = """
SELECT encode(sensor_id) AS key,
       '(' || sensor_id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ','
       || coalesce(CAST(sum(CAST(temperature AS DECIMAL(18,2))) OVER w AS VARCHAR), 'null') || ','
       || CAST(count(*) OVER w AS VARCHAR) || ')' AS value
FROM readings""" + _W

ROUTED_READINGS_SQL = """
SELECT CASE WHEN temperature > 30.0 THEN 'alerts' ELSE 'archive' END AS sink, reading_id,
       'SensorReading(' || sensor_id || ',' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ','
       || """ + _TEMP_TEXT + """ || ')' AS value
FROM readings"""

SENSOR_LAST_TOTALS_SQL = """
SELECT sensor_id, max(CASE WHEN rn = 1 THEN ts_ms END) AS last_ts_ms,
       CAST(sum(CAST(temperature AS DECIMAL(18,2))) AS DOUBLE) AS temp_sum, count(*) AS cnt
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id DESC) AS rn
      FROM readings)
GROUP BY sensor_id"""

THRESHOLD_ALERTS_SQL = """
SELECT DISTINCT r.reading_id, s.sensor_id, r.ts_ms, r.temperature, s.high_threshold, s.site
FROM readings r
JOIN sensors s ON s.sensor_id = regexp_replace(lower(trim(r.sensor_id)), '^sensor-', 'sensor_')
WHERE r.temperature > s.high_threshold AND r.temperature NOT IN (85.0, -127.0)
  AND r.arrival_ts >= s.installed_at AND (s.retired_at IS NULL OR r.arrival_ts < s.retired_at)"""

SITE_HOURLY_TEMPERATURES_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, regexp_replace(lower(trim(sensor_id)), '^sensor-', 'sensor_') AS id,
         CAST(floor(ts_ms / 3600000.0) AS BIGINT) AS hour,
         CASE WHEN NOT isnan(temperature) AND temperature NOT IN (85.0, -127.0) THEN temperature END AS t
  FROM readings)
SELECT s.site, r.hour, count(*) AS readings, count(t) AS temp_cnt,
       min(t) AS temp_min, max(t) AS temp_max, CAST(sum(CAST(t AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(t), 0) AS temp_avg
FROM r LEFT JOIN sensors s ON s.sensor_id = r.id GROUP BY s.site, r.hour"""

GATEWAY_ROLLUP_SQL = SENSOR_ROLLUP_SQL.replace("FROM readings", "FROM gateway_readings")

TEMPERATURE_JUMPS_SQL = """
WITH measured AS (
    SELECT DISTINCT reading_id, sensor_id, ts_ms, temperature FROM readings
    WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), following AS (
    SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_id) AS previous_temperature FROM measured
)
SELECT reading_id, sensor_id, ts_ms, previous_temperature, temperature FROM following
WHERE abs(temperature - previous_temperature) > 5
"""
