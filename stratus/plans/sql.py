"""DuckDB SQL stating what the jobs return, used to check them.

Each statement runs over the stored tables registered as views under their
names, at the jobs' default parameters.
"""

from __future__ import annotations

from stratus.plans import collect_sql, ingest_sql, quality_sql, report_sql


def oracle_queries() -> dict[str, str]:
    """Job name to the SQL that computes the same rows."""
    return {
        "quality_gate": quality_sql.QUALITY_GATE,
        "quality_gate_window": quality_sql.QUALITY_GATE_WINDOW,
        "quality_counts_by_day": quality_sql.QUALITY_COUNTS_BY_DAY,
        "quality_counts_by_city": quality_sql.QUALITY_COUNTS_BY_CITY,
        "incomplete_rows": quality_sql.INCOMPLETE_ROWS,
        "out_of_range_rows": quality_sql.OUT_OF_RANGE_ROWS,
        "filter_report_scope": report_sql.FILTER_REPORT_SCOPE,
        "filter_report_window": report_sql.FILTER_REPORT_WINDOW,
        "report_slice": report_sql.REPORT_SLICE,
        "condition_counts": report_sql.CONDITION_COUNTS,
        "condition_share": report_sql.CONDITION_SHARE,
        "distinct_cities": report_sql.DISTINCT_CITIES,
        "temperature_series": report_sql.TEMPERATURE_SERIES,
        "humidity_temperature_points": report_sql.HUMIDITY_TEMPERATURE_POINTS,
        "wind_box_stats": report_sql.WIND_BOX_STATS,
        "wind_outliers": report_sql.WIND_OUTLIERS,
        "wind_box_stats_history": report_sql.WIND_BOX_STATS_HISTORY,
        "backfill_condition_shares": report_sql.BACKFILL_CONDITION_SHARES,
        "backfill_wind_box_stats": report_sql.BACKFILL_WIND_BOX_STATS,
        "scan_observations": report_sql.SCAN_OBSERVATIONS,
        "write_observations_by_date": report_sql.WRITE_OBSERVATIONS_BY_DATE,
        "ingest_observations": ingest_sql.INGEST_OBSERVATIONS,
        "flatten_messages": ingest_sql.FLATTEN_MESSAGES,
        "explode_conditions": ingest_sql.EXPLODE_CONDITIONS,
        "comfort_index": ingest_sql.COMFORT_INDEX,
        "daylight_hours": ingest_sql.DAYLIGHT_HOURS,
        "comfort_tier_counts": ingest_sql.COMFORT_TIER_COUNTS,
        "daylight_range_by_city": ingest_sql.DAYLIGHT_RANGE_BY_CITY,
        "classify_messages": ingest_sql.CLASSIFY_MESSAGES,
        "dropped_message_counts": ingest_sql.DROPPED_MESSAGE_COUNTS,
        "condition_share_from_messages": ingest_sql.CONDITION_SHARE_FROM_MESSAGES,
        "read_message_topic": ingest_sql.READ_MESSAGE_TOPIC,
        "land_raw_messages": ingest_sql.LAND_RAW_MESSAGES,
        "replay_landed_messages": ingest_sql.REPLAY_LANDED_MESSAGES,
        "fetch_current_weather": collect_sql.FETCH_CURRENT_WEATHER,
        "fetch_failures": collect_sql.FETCH_FAILURES,
        "poll_rounds": collect_sql.POLL_ROUNDS,
        "reading_lag": ingest_sql.READING_LAG,
        "repeated_readings": quality_sql.REPEATED_READINGS,
    }
