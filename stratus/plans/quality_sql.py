"""DuckDB SQL of the quality jobs, over the stored table ``weather_data``."""

INCOMPLETE = "(city IS NULL OR temperature IS NULL OR humidity IS NULL)"
OUT_OF_RANGE = "(coalesce(temperature < -100 OR temperature > 100, false) OR coalesce(humidity < 0 OR humidity > 100, false))"

QUALITY_GATE = f"""
SELECT count(*) FILTER (WHERE {INCOMPLETE}) AS null_count,
       count(*) FILTER (WHERE {OUT_OF_RANGE}) AS out_of_range_count,
       count(*) FILTER (WHERE {INCOMPLETE}) = 0 AND count(*) FILTER (WHERE {OUT_OF_RANGE}) = 0 AS passed
FROM weather_data
"""

QUALITY_GATE_WINDOW = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE {INCOMPLETE}) AS null_count,
       count(*) FILTER (WHERE {OUT_OF_RANGE}) AS out_of_range_count,
       count(*) FILTER (WHERE {INCOMPLETE}) = 0 AND count(*) FILTER (WHERE {OUT_OF_RANGE}) = 0 AS passed
FROM weather_data
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""

QUALITY_COUNTS_BY_DAY = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS obs_date, count(*) AS rows,
       count(*) FILTER (WHERE {INCOMPLETE}) AS null_count,
       count(*) FILTER (WHERE {OUT_OF_RANGE}) AS out_of_range_count
FROM weather_data GROUP BY 1
"""

QUALITY_COUNTS_BY_CITY = f"""
SELECT city, count(*) AS rows,
       count(*) FILTER (WHERE {INCOMPLETE}) AS null_count,
       count(*) FILTER (WHERE {OUT_OF_RANGE}) AS out_of_range_count
FROM weather_data GROUP BY 1
"""

INCOMPLETE_ROWS = f"SELECT * FROM weather_data WHERE {INCOMPLETE}"

OUT_OF_RANGE_ROWS = f"SELECT * FROM weather_data WHERE {OUT_OF_RANGE}"

REPEATED_READINGS = """WITH groups AS (SELECT *, count(*) AS copies FROM weather_data GROUP BY ALL)
SELECT city, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows, max(copies) AS max_copies,
       count(*) AS distinct_rows
FROM groups GROUP BY city"""
