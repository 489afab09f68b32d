"""Place views: streams cut into micro-batches agree with plain Python over the whole topic."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from stratus.operators import ingest, places
from stratus.plans import place_jobs
from stratus.sources.tables import read_table
from stratus.sources.topic import read_record_files
from tests.compare import assert_same_rows, normalised
from tests.conftest import data_dir

# Readings are taken from the tested parse; the grouping is stated anew.
DAILY = """WITH r AS (SELECT DISTINCT * FROM readings WHERE city IS NOT NULL)
SELECT city, country, CAST(epoch_ms(CAST(epoch(timestamp) + timezone AS BIGINT) * 1000) AS DATE) AS local_date, count(*) AS readings,
       min(temperature) FILTER (WHERE temperature BETWEEN -100 AND 100) AS temp_low,
       max(temperature) FILTER (WHERE temperature BETWEEN -100 AND 100) AS temp_high,
       avg(temperature) FILTER (WHERE temperature BETWEEN -100 AND 100) AS temp_mean,
       avg(humidity) FILTER (WHERE humidity BETWEEN 0 AND 100) AS humidity_mean,
       max(wind_speed) FILTER (WHERE NOT isnan(wind_speed)) AS wind_high
FROM r GROUP BY ALL"""


def stream_in_parts(spark, scratch, folder):
    """The topic as four files out of time order, one per micro-batch."""
    records = read_table(spark, data_dir(folder), "weather_messages")
    records.repartition(4).write.parquet(f"{scratch}/source")
    return read_record_files(spark, f"{scratch}/source", stream=True, max_files_per_trigger=1)


def placed(spark, folder):
    return places.placed_readings(read_table(spark, data_dir(folder), "weather_messages"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_summary_matches_sql(spark, scratch, folder):
    records = read_table(spark, data_dir(folder), "weather_messages")
    ingest.readings(records, fields=["timezone"]).drop("weather").write.parquet(f"{scratch}/readings.parquet")
    sql = DAILY.replace("FROM readings", f"FROM read_parquet('{scratch}/readings.parquet/*.parquet')")
    assert_same_rows(place_jobs.daily_city_summary(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_conditions_keep_the_newest_reading(spark, scratch, folder):
    latest = {}
    for r in places.current_rows(placed(spark, folder)).collect():
        rank = (r.timestamp, r.broker_time, r.partition, r.offset)
        if (r.city, r.country) not in latest or rank > latest[r.city, r.country][0]:
            latest[r.city, r.country] = rank, (r.city, r.country, r.timestamp, *[r[c] for c in places.CONDITIONS])
    found = place_jobs.follow_current_conditions(stream_in_parts(spark, scratch, folder), f"{scratch}/out")
    assert normalised(found.collect()) == normalised(row for _, row in latest.values())


def plain_alerts(rows, limits=places.AlertLimits()):
    """Alerts found by walking each place's extreme readings in order of time."""
    extremes = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.temperature is not None and -100 <= r.temperature <= 100:
            if r.temperature >= limits.heat:
                extremes[r.city, r.country, "heat"][r.timestamp].append(r.temperature)
            if r.temperature <= limits.cold:
                extremes[r.city, r.country, "cold"][r.timestamp].append(r.temperature)
        if r.wind_speed is not None and not math.isnan(r.wind_speed) and r.wind_speed >= limits.wind:
            extremes[r.city, r.country, "wind"][r.timestamp].append(r.wind_speed)
    for key, values in extremes.items():
        spell = []
        for time in sorted(values):
            if spell and time - spell[-1] > timedelta(seconds=limits.gap_s):
                yield finish(key, spell, values)
                spell = []
            spell.append(time)
        yield finish(key, spell, values)


def finish(key, spell, values):
    pick = min if key[2] == "cold" else max
    return (*key, spell[0], spell[-1], len(spell), float(pick(v for t in spell for v in values[t])))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_join_late_readings(spark, scratch, folder):
    expected = normalised(plain_alerts(placed(spark, folder).select(*places.PLACE, "timestamp", "temperature", "wind_speed").collect()))
    found = place_jobs.follow_alerts(stream_in_parts(spark, scratch, folder), f"{scratch}/out")
    assert normalised(found.collect()) == expected and expected
    assert any(row[5] > 1 for row in expected)
