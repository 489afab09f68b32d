"""DuckDB SQL of the report jobs, over ``weather_data``, at the jobs' default parameters."""

SCOPE = ("country = 'AU' AND city IN ('Sydney', 'Melbourne', 'Brisbane', 'Perth', 'Adelaide', "
         "'Hobart', 'Darwin')")
WINDOW = "\"timestamp\" BETWEEN TIMESTAMPTZ '2026-03-15 06:00:00+00' AND TIMESTAMPTZ '2026-03-15 18:00:00+00'"
SLICE = f"""slice AS (
  SELECT city, temperature, humidity, wind_speed, weather_main, "timestamp" FROM weather_data
  WHERE {SCOPE} AND {WINDOW})"""
SEQ = ("CAST(row_number() OVER (PARTITION BY city ORDER BY \"timestamp\", temperature NULLS FIRST, "
       "humidity NULLS FIRST, wind_speed NULLS FIRST, weather_main NULLS FIRST) AS INTEGER) AS seq")
# Rows of every report date from 2026-03-01 to 2026-03-30 in UTC, with report_date.
DATED_SLICE = f"""dated AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS report_date,
         city, temperature, humidity, wind_speed, weather_main, "timestamp" FROM weather_data
  WHERE {SCOPE}
    AND CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'
    AND CAST("timestamp" AT TIME ZONE 'UTC' AS TIME) BETWEEN TIME '06:00:00' AND TIME '18:00:00')"""


def box_stats_sql(source: str, keys: list[str]) -> str:
    """Exact box statistics of wind_speed per ``keys`` over relation ``source``."""
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM f.{c}" for c in keys)
    fk = ", ".join(f"f.{c}" for c in keys)
    return f"""v AS (SELECT {k}, CAST(wind_speed AS DOUBLE) AS x FROM {source} WHERE wind_speed IS NOT NULL),
q AS (SELECT {k}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY {k}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
box AS (
  SELECT {fk}, f.n, f.q1, f.median, f.q3,
         least(min(x) FILTER (WHERE x >= lo), f.q1) AS low_whisker,
         greatest(max(x) FILTER (WHERE x <= hi), f.q3) AS high_whisker,
         count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
  FROM f JOIN v ON {on}
  GROUP BY {fk}, f.n, f.q1, f.median, f.q3)"""


FILTER_REPORT_SCOPE = f"SELECT * FROM weather_data WHERE {SCOPE}"

FILTER_REPORT_WINDOW = f"SELECT * FROM weather_data WHERE {WINDOW}"

REPORT_SLICE = f"WITH {SLICE} SELECT *, {SEQ} FROM slice"

CONDITION_COUNTS = f"""WITH {SLICE}
SELECT weather_main, count(*) AS n FROM slice WHERE weather_main IS NOT NULL GROUP BY 1"""

CONDITION_SHARE = f"""WITH {SLICE},
counts AS (SELECT weather_main, count(*) AS n FROM slice WHERE weather_main IS NOT NULL GROUP BY 1)
SELECT weather_main, n, n * 100.0 / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, weather_main) AS INTEGER) AS rank
FROM counts"""

DISTINCT_CITIES = f"WITH {SLICE} SELECT city, count(*) AS n FROM slice GROUP BY 1"

TEMPERATURE_SERIES = f"""WITH {SLICE}
SELECT city, "timestamp", temperature, {SEQ} FROM slice"""

HUMIDITY_TEMPERATURE_POINTS = f"""WITH {SLICE}
SELECT city, temperature, humidity FROM slice
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL"""

WIND_BOX_STATS = f"WITH {SLICE}, {box_stats_sql('slice', ['city'])} SELECT * FROM box"

WIND_OUTLIERS = f"""WITH {SLICE}, {box_stats_sql('slice', ['city'])}
SELECT s.city, s."timestamp", s.wind_speed, s.weather_main
FROM slice s JOIN box b ON s.city = b.city
WHERE s.wind_speed < b.q1 - 1.5 * (b.q3 - b.q1) OR s.wind_speed > b.q3 + 1.5 * (b.q3 - b.q1)"""

WIND_BOX_STATS_HISTORY = f"WITH {box_stats_sql('weather_data', ['city', 'country'])} SELECT * FROM box"

BACKFILL_CONDITION_SHARES = f"""WITH {DATED_SLICE},
counts AS (SELECT report_date, weather_main, count(*) AS n FROM dated
           WHERE weather_main IS NOT NULL GROUP BY 1, 2)
SELECT report_date, weather_main, n, n * 100.0 / sum(n) OVER (PARTITION BY report_date) AS pct,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY n DESC, weather_main) AS INTEGER) AS rank
FROM counts"""

BACKFILL_WIND_BOX_STATS = f"""WITH {DATED_SLICE}, {box_stats_sql('dated', ['report_date', 'city'])}
SELECT * FROM box"""

SCAN_OBSERVATIONS = "SELECT * FROM weather_data"

WRITE_OBSERVATIONS_BY_DATE = """SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS obs_date
FROM weather_data"""
