"""Report window, scope, shares, positions and box statistics on hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stratus.functions.time import report_window
from stratus.operators import report

SLICE_DDL = "city string, country string, temperature double, humidity int, wind_speed double, " \
            "weather_main string, timestamp timestamp"
UTC = dt.timezone.utc


def obs(spark, rows):
    return spark.createDataFrame(rows, SLICE_DDL)


def test_window_bounds_utc_and_daylight_saving():
    assert report_window("2024-01-16T12:00:00+00:00", "UTC") == (
        dt.datetime(2024, 1, 15, 6, tzinfo=UTC), dt.datetime(2024, 1, 15, 18, tzinfo=UTC))
    lo, hi = report_window("2024-10-07T01:00:00+00:00", "Australia/Sydney")
    assert (lo, hi) == (dt.datetime(2024, 10, 5, 20, tzinfo=UTC), dt.datetime(2024, 10, 6, 8, tzinfo=UTC))


def test_slice_keeps_both_ends_and_exact_scope(spark):
    t = dt.datetime
    rows = [("Sydney", "AU", t(2024, 1, 15, 5, 59, 59)), ("Sydney", "AU", t(2024, 1, 15, 6)),
            ("Sydney", "AU", t(2024, 1, 15, 18)), ("Sydney", "AU", t(2024, 1, 15, 18, 0, 1)),
            ("Sydney", "AU", t(2024, 1, 16, 10)), ("Sydney", "au", t(2024, 1, 15, 12)),
            ("Perth", "GB", t(2024, 1, 15, 12)), ("Canberra", "AU", t(2024, 1, 15, 12)),
            ("Sydney ", "AU", t(2024, 1, 15, 12)), (None, "AU", t(2024, 1, 15, 12))]
    df = obs(spark, [(c, k, 20.0, 50, 1.0, "Clear", ts) for c, k, ts in rows])
    got = sorted(r.timestamp for r in report.slice_rows(df, "2024-01-16T12:00:00+00:00").collect())
    assert got == [t(2024, 1, 15, 6), t(2024, 1, 15, 18)]


def test_scope_from_a_city_table_equals_the_list(spark):
    df = obs(spark, [(c, "AU", 1.0, 1, 1.0, "Clear", dt.datetime(2024, 1, 15, 7))
                     for c in ["Sydney", "Perth", "Canberra", "SYDNEY", "Sydney"]])
    names = spark.createDataFrame([(c,) for c in report.REPORT_CITIES], "name string")
    by_list = sorted(r.city for r in report.filter_report_scope(df).collect())
    by_table = sorted(r.city for r in report.filter_report_scope(df, cities=names).collect())
    assert by_list == by_table == ["Perth", "Sydney", "Sydney"]


def test_condition_share(spark):
    df = obs(spark, [("Sydney", "AU", 1.0, 1, 1.0, m, dt.datetime(2024, 1, 15, 7))
                     for m in ["Clear", "Clear", "Clear", "Rain", None]])
    got = {r.weather_main: (r.n, r.pct, r.rank) for r in
           report.condition_share(report.condition_counts(df)).collect()}
    assert got == {"Clear": (3, 75.0, 1), "Rain": (1, 25.0, 2)}


def test_share_ranks_break_ties_by_name(spark):
    df = obs(spark, [("Sydney", "AU", 1.0, 1, 1.0, m, dt.datetime(2024, 1, 15, 7)) for m in ["b", "a", "B"]])
    got = {r.weather_main: r.rank for r in report.condition_share(report.condition_counts(df)).collect()}
    assert got == {"B": 1, "a": 2, "b": 3}


def test_outliers_match_the_count(spark):
    rows = [("Sydney", "AU", 1.0, 1, float(w), "Clear", dt.datetime(2024, 1, 15, 7, i))
            for i, w in enumerate([1, 2, 3, 4, 5, 6, 7, 30, 30])]
    df = obs(spark, rows)
    stats = report.wind_box_stats(df)
    assert report.wind_outliers(df, stats).count() == stats.first().outliers == 2


def test_positions_within_a_hot_city(spark):
    base = dt.datetime(2024, 1, 15, 6)
    rows = [("Sydney", "AU", float(i % 7), 50, 1.0, "Clear", base + dt.timedelta(seconds=i // 3))
            for i in range(3000)] + [("Perth", "AU", 1.0, 50, 1.0, "Clear", base)]
    seq = report.report_slice(obs(spark, rows), "2024-01-16T12:00:00+00:00").collect()
    by_city = {}
    for r in seq:
        by_city.setdefault(r.city, []).append((r.seq, r.timestamp))
    for city, pairs in by_city.items():
        pairs.sort()
        assert [s for s, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [ts for _, ts in pairs] == sorted(ts for _, ts in pairs)
    assert len(by_city["Sydney"]) == 3000 and len(by_city["Perth"]) == 1


def test_backfill_puts_each_reading_in_its_own_date(spark):
    t = dt.datetime
    rows = [("Sydney", "AU", 1.0, 1, 1.0, "Clear", t(2024, 1, 1, 7)),
            ("Sydney", "AU", 1.0, 1, 1.0, "Rain", t(2024, 1, 2, 18)),
            ("Sydney", "AU", 1.0, 1, 1.0, "Rain", t(2024, 1, 2, 19)),
            ("Sydney", "AU", 1.0, 1, 1.0, "Rain", t(2024, 1, 4, 7))]
    rows_df = report.dated_slice_rows(obs(spark, rows), "2024-01-01", "2024-01-03")
    got = sorted((r.report_date.isoformat(), r.weather_main) for r in rows_df.collect())
    assert got == [("2024-01-01", "Clear"), ("2024-01-02", "Rain")]


def test_backfill_in_a_zone_with_daylight_saving(spark):
    t = dt.datetime
    rows = [("Sydney", "AU", 1.0, 1, 1.0, "Clear", t(2024, 10, 5, 20)),
            ("Sydney", "AU", 1.0, 1, 1.0, "Rain", t(2024, 10, 5, 19, 59, 59)),
            ("Sydney", "AU", 1.0, 1, 1.0, "Mist", t(2024, 10, 6, 8))]
    rows_df = report.dated_slice_rows(obs(spark, rows), "2024-10-06", "2024-10-06", "Australia/Sydney")
    assert sorted(r.weather_main for r in rows_df.collect()) == ["Clear", "Mist"]


def test_points_drop_nan_and_null(spark):
    rows = [("Sydney", "AU", float("nan"), 50, 1.0, "Clear", dt.datetime(2024, 1, 15, 7)),
            ("Sydney", "AU", None, 50, 1.0, "Clear", dt.datetime(2024, 1, 15, 7)),
            ("Sydney", "AU", 295.25, None, 1.0, "Clear", dt.datetime(2024, 1, 15, 7)),
            ("Sydney", "AU", 295.25, 150, 1.0, "Clear", dt.datetime(2024, 1, 15, 7))]
    got = report.humidity_temperature_points(obs(spark, rows)).collect()
    assert [(r.temperature, r.humidity) for r in got] == [(295.25, 150)]


def test_report_slice_pushes_filters_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "obs")
    obs(spark, [("Sydney", "AU", 1.0, 1, 1.0, "Clear", dt.datetime(2024, 1, 15, 7))]).write.parquet(path)
    plan = report.slice_rows(spark.read.parquet(path), "2024-01-16T12:00:00+00:00")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "country" in plan and "timestamp" in plan
