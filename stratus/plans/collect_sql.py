"""DuckDB SQL of the collector jobs, over ``api_responses`` and ``locations``."""

MASKED_ERROR = "regexp_replace(r.error, 'appid=[^&]*', 'appid=***', 'g')"
QUERY = "CASE WHEN l.city IS NULL AND l.country IS NULL THEN NULL ELSE concat_ws(',', l.city, l.country) END"
IS_OBJECT = "CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE false END"

FETCH_CURRENT_WEATHER = f"""
SELECT r.response_id, r.location_id, l.city, l.country, {QUERY} AS query, r.status, r.body,
       {MASKED_ERROR} AS error, r.elapsed_ms, date_trunc('second', r.requested_at) AS fetched_at
FROM api_responses r LEFT JOIN locations l ON r.location_id = l.location_id
"""

FETCH_FAILURES = f"""
SELECT r.response_id, r.location_id, r.status,
       CASE WHEN r.status IS NULL THEN 'raised' ELSE 'not_object' END AS reason,
       CASE WHEN r.status IS NULL THEN {MASKED_ERROR} END AS error
FROM api_responses r
WHERE r.status IS NULL OR NOT coalesce({IS_OBJECT}, false)
"""

POLL_ROUNDS = f"""
SELECT CAST(g.round_no AS INTEGER) AS round_no, l.location_id, {QUERY} AS query,
       TIMESTAMPTZ '2026-03-15 06:00:00+00' + to_seconds(g.round_no * 300) AS scheduled_at
FROM locations l, (SELECT unnest(range(144)) AS round_no) g
WHERE l.active
"""
