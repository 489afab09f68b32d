"""Properties over generated messages: row counts, round trips, stream equals batch."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import ingest
from stratus.plans import collect_jobs, stream_jobs
from tests.conftest import data_dir

condition = st.one_of(st.none(), st.fixed_dictionaries({
    "main": st.one_of(st.none(), st.text(max_size=8)),
    "description": st.text(max_size=30), "icon": st.text(max_size=3)}))
message = st.fixed_dictionaries({
    "name": st.one_of(st.none(), st.text(max_size=12)),
    "dt": st.integers(min_value=0, max_value=4_000_000_000),
    "main": st.fixed_dictionaries({"temp": st.floats(-150, 400, allow_nan=False),
                                   "humidity": st.one_of(st.none(), st.integers(-5, 200))}),
    "wind": st.fixed_dictionaries({"speed": st.floats(0, 60, allow_nan=False)}),
}, optional={"weather": st.one_of(st.none(), st.lists(condition, max_size=3))})


def as_records(spark, texts):
    rows = [("new_weather_data", 0, i, dt.datetime(2026, 3, 1), 0, None, t.encode("utf-8"))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "timestamp_type int, key binary, value binary")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=12))
def test_rows_equal_the_summed_condition_counts(spark, messages):
    texts = [json.dumps(m) for m in messages]
    rows = ingest.ingest_observations(as_records(spark, texts)).collect()
    assert len(rows) == sum(len(m.get("weather") or []) for m in messages)
    by_name = sorted((r.city or "", r.weather_main or "") for r in rows)
    expected = sorted((m["name"] or "", (c or {}).get("main") or "")
                      for m in messages for c in (m.get("weather") or []))
    assert by_name == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=8))
def test_parsing_undoes_encoding(spark, messages):
    texts = [json.dumps(m) for m in messages]
    flat = {r.offset: r for r in ingest.flatten_messages(as_records(spark, texts)).collect()}
    for i, m in enumerate(messages):
        r = flat[i]
        assert r.city == m["name"] and r.temperature == m["main"]["temp"]
        assert r.humidity == m["main"]["humidity"] and r.wind_speed == m["wind"]["speed"]
        assert r.timestamp == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=m["dt"])
        assert r.n_conditions == len(m.get("weather") or [])


def test_collector_stream_equals_batch(spark, scratch):
    folder = data_dir("sf0.01")

    def keyed(df):
        return {r.response_id: (r.location_id, r.city, r.country, r.fetched_at, r.published, r.error,
                                None if r.payload is None else json.dumps(json.loads(r.payload), sort_keys=True))
                for r in df.collect()}

    streamed = keyed(stream_jobs.stream_collect_weather(spark, folder, f"{scratch}/stream"))
    batch = keyed(collect_jobs.collect_weather(spark, folder, f"{scratch}/batch"))
    assert streamed == batch and len(batch) == collect_jobs._responses(spark, folder).count()
