"""DuckDB SQL of the ingest jobs, over the topic table ``weather_messages``.

The JSON rules are restated field by field: a number of the wrong kind, a
quoted number or a value of another shape nulls only its field; quoted
"NaN" and "Infinity" count as doubles; a weather array with an element that
is neither an object nor null is no array at all.
"""

from stratus.plans.report_sql import SCOPE, WINDOW

# Spark timestamps cover years 1 to 9999; other epochs give null.
EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"


def _double(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) "
            f"WHEN json_type({doc}, '{path}') = 'VARCHAR' "
            f"AND json_extract_string({doc}, '{path}') IN ('NaN', 'Infinity', '-Infinity') "
            f"THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END")


def _integer(doc: str, path: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS {sql_type}) END")


def _string(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"WHEN json_type({doc}, '{path}') IS NULL OR json_type({doc}, '{path}') = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END")


def _epoch(doc: str, path: str) -> str:
    seconds = _integer(doc, path, "BIGINT")
    return f"CASE WHEN ({seconds}) {EPOCH_RANGE} THEN to_timestamp({seconds}) END"


READINGS = ",\n    ".join([
    f"{_string('txt', '$.name')} AS city",
    f"{_double('txt', '$.coord.lon')} AS longitude",
    f"{_double('txt', '$.coord.lat')} AS latitude",
    f"{_double('txt', '$.main.temp')} AS temperature",
    f"{_double('txt', '$.main.feels_like')} AS feels_like",
    f"{_double('txt', '$.main.temp_min')} AS temp_min",
    f"{_double('txt', '$.main.temp_max')} AS temp_max",
    f"{_integer('txt', '$.main.pressure', 'INTEGER')} AS pressure",
    f"{_integer('txt', '$.main.humidity', 'INTEGER')} AS humidity",
    f"{_integer('txt', '$.visibility', 'INTEGER')} AS visibility",
    f"{_double('txt', '$.wind.speed')} AS wind_speed",
    f"{_integer('txt', '$.wind.deg', 'INTEGER')} AS wind_direction",
    f"{_integer('txt', '$.clouds.all', 'INTEGER')} AS cloudiness",
    f"{_epoch('txt', '$.dt')} AS \"timestamp\"",
    f"{_epoch('txt', '$.sys.sunrise')} AS sunrise",
    f"{_epoch('txt', '$.sys.sunset')} AS sunset",
    f"{_string('txt', '$.sys.country')} AS country",
])
READING_NAMES = ("city, longitude, latitude, temperature, feels_like, temp_min, temp_max, pressure, "
                 "humidity, visibility, wind_speed, wind_direction, cloudiness, \"timestamp\", sunrise, "
                 "sunset, country")

# Distinct records, their text, and whether it is one JSON object.
RECORDS = """rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value,
         decode(value) AS txt
  FROM weather_messages),
obj AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object FROM rec)"""

PARSED = RECORDS + f""",
parsed AS (
  SELECT "partition", "offset",
    {READINGS},
    CASE WHEN json_type(txt, '$.weather') = 'ARRAY' THEN CAST(json_extract(txt, '$.weather') AS JSON[]) END
      AS warr
  FROM obj WHERE is_object),
msg AS (
  SELECT * EXCLUDE (warr),
    CASE WHEN len(list_filter(warr, lambda x: x IS NOT NULL AND json_type(x) <> 'OBJECT')) = 0 THEN warr END
      AS weather
  FROM parsed)"""

EXPLODED = PARSED + f""",
cond AS (
  SELECT "partition", "offset", {READING_NAMES},
         unnest(weather) AS el, CAST(generate_subscripts(weather, 1) - 1 AS INTEGER) AS position
  FROM msg),
rows AS (
  SELECT "partition", "offset", position, {READING_NAMES},
         {_string('el', '$.main')} AS weather_main,
         {_string('el', '$.description')} AS weather_description,
         {_string('el', '$.icon')} AS weather_icon
  FROM cond)"""

COMFORT = """CASE WHEN temperature BETWEEN 18 AND 24 AND humidity BETWEEN 40 AND 60 AND wind_speed < 5.5
            THEN 'Very Comfortable'
          WHEN temperature BETWEEN 15 AND 28 AND humidity BETWEEN 30 AND 70 AND wind_speed < 8
            THEN 'Comfortable'
          ELSE 'Less Comfortable' END"""
DAYLIGHT = "(epoch(sunset) - epoch(sunrise)) / 3600.0"

OBSERVATIONS = EXPLODED + f""",
obs AS (
  SELECT {READING_NAMES}, weather_main, weather_description, weather_icon,
         {COMFORT} AS comfort_index, {DAYLIGHT} AS daylight_hours
  FROM rows)"""

INGEST_OBSERVATIONS = f"WITH {OBSERVATIONS} SELECT * FROM obs"

FLATTEN_MESSAGES = f"""WITH {PARSED}
SELECT "partition", "offset", {READING_NAMES}, CAST(coalesce(len(weather), 0) AS INTEGER) AS n_conditions
FROM msg"""

EXPLODE_CONDITIONS = f"WITH {EXPLODED} SELECT * FROM rows"

COMFORT_INDEX = f"""WITH {EXPLODED}
SELECT "partition", "offset", position, temperature, humidity, wind_speed, {COMFORT} AS comfort_index
FROM rows"""

DAYLIGHT_HOURS = f"""WITH {PARSED}
SELECT "partition", "offset", sunrise, sunset, {DAYLIGHT} AS daylight_hours FROM msg"""

COMFORT_TIER_COUNTS = f"WITH {OBSERVATIONS} SELECT comfort_index, count(*) AS n FROM obs GROUP BY 1"

DAYLIGHT_RANGE_BY_CITY = f"""WITH {OBSERVATIONS}
SELECT city, country, count(*) AS n, min(daylight_hours) AS min_hours, max(daylight_hours) AS max_hours
FROM obs GROUP BY 1, 2"""

# Status of every distinct record, first match wins.
CLASSIFIED = RECORDS + """,
status AS (
  SELECT "partition", "offset", txt,
    CASE WHEN is_object AND json_type(txt, '$.weather') = 'ARRAY'
              AND len(list_filter(CAST(json_extract(txt, '$.weather') AS JSON[]),
                                  lambda x: x IS NOT NULL AND json_type(x) <> 'OBJECT')) = 0
         THEN json_array_length(txt, '$.weather') ELSE 0 END AS n,
    is_object, CASE WHEN is_object THEN coalesce(json_extract_string(txt, '$.cod') = '200', json_type(txt, '$.cod') IS NULL)
      END AS is_ok
  FROM obj),
classified AS (
  SELECT "partition", "offset", txt AS value_text,
    CASE WHEN NOT is_object THEN 'not_json' WHEN n > 0 THEN 'stored'
         WHEN NOT is_ok THEN 'error_body' ELSE 'no_conditions' END AS status,
    CAST(n AS INTEGER) AS rows
  FROM status)"""

CLASSIFY_MESSAGES = f"""WITH {CLASSIFIED}
SELECT "partition", "offset", status, rows, value_text FROM classified"""

DROPPED_MESSAGE_COUNTS = f"""WITH {CLASSIFIED}
SELECT status, count(*) AS records, CAST(sum(rows) AS BIGINT) AS rows FROM classified GROUP BY 1"""

CONDITION_SHARE_FROM_MESSAGES = f"""WITH {OBSERVATIONS},
slice AS (SELECT * FROM obs WHERE {SCOPE} AND {WINDOW}),
counts AS (SELECT weather_main, count(*) AS n FROM slice WHERE weather_main IS NOT NULL GROUP BY 1)
SELECT weather_main, n, n * 100.0 / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, weather_main) AS INTEGER) AS rank
FROM counts"""

READ_MESSAGE_TOPIC = f"""WITH {RECORDS}
SELECT topic, "partition", "offset", "timestamp", txt AS value_text FROM rec"""

LAND_RAW_MESSAGES = f"""WITH {RECORDS}
SELECT topic, "partition", "offset", "timestamp", value,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS landed_date FROM rec"""

REPLAY_LANDED_MESSAGES = INGEST_OBSERVATIONS

READING_LAG = f"""WITH {RECORDS},
times AS (
  SELECT {_string('txt', '$.name')} AS city,
         {_integer('txt', '$.timestamp', 'BIGINT')} - {_integer('txt', '$.dt', 'BIGINT')} AS lag_s
  FROM obj WHERE is_object)
SELECT city, count(*) AS messages,
       count(*) FILTER (WHERE lag_s < 3600) AS under_1h,
       count(*) FILTER (WHERE lag_s >= 3600 AND lag_s < 86400) AS under_1d,
       count(*) FILTER (WHERE lag_s >= 86400) AS over_1d,
       max(lag_s) AS max_lag_s
FROM times GROUP BY city"""
