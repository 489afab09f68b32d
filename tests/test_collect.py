"""API answers to payloads and error rows; polling plans."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.operators import collect
from stratus.plans import collect_jobs
from tests.conftest import data_dir

# The key below is made up for the test.
KEY_URL = "https://weather.example.invalid/v1/current?q=Perth,au&appid=0123456789abcdef&units=metric"
RESP_DDL = "response_id bigint, location_id bigint, round_no int, requested_at timestamp, status int, " \
           "body string, error string, elapsed_ms int"


def responses(spark):
    t = dt.datetime(2026, 3, 1, 0, 5, 7, 654321)
    rows = [(1, 1, 0, t, 200, '{"name": "Sydney", "main": {"temp": 20.0}, "x": null, "t": NaN}', None, 90),
            (2, 2, 0, t, 404, '{"cod": "404", "message": "city not found"}', None, 80),
            (3, 3, 0, t, None, None, f"ConnectionError: reset while reading {KEY_URL}", None),
            (4, 99, 0, t, 502, "<html><body>502</body></html>", None, 30),
            (5, 1, 1, t, 200, "[]", None, 30),
            (6, 1, 1, t, 200, '{"timestamp": 5, "name": "Sydney"}', None, 30),
            (7, 1, 1, t, 200, "{}", None, 30)]
    return spark.createDataFrame(rows, RESP_DDL)


def locations(spark):
    return spark.createDataFrame([(1, "Sydney", "au", True), (2, "Perth", None, True), (3, " Hobart", "AU", False)],
                                 "location_id bigint, city string, country string, active boolean")


def test_collect_rows(spark):
    got = {r.response_id: r for r in collect.collect_messages(responses(spark), locations(spark)).collect()}
    assert [rid for rid, r in sorted(got.items()) if r.published] == [1, 2, 6, 7]
    assert got[4].city is None and got[4].error == "not a JSON object"
    assert "0123456789abcdef" not in got[3].error and "appid=***&units=metric" in got[3].error
    assert got[1].fetched_at == dt.datetime(2026, 3, 1, 0, 5, 7)
    stamp = int(dt.datetime(2026, 3, 1, 0, 5, 7, tzinfo=dt.timezone.utc).timestamp())
    first = json.loads(got[1].payload)
    assert first["timestamp"] == stamp and first["x"] is None and first["main"] == {"temp": 20.0}
    assert json.loads(got[6].payload) == {"timestamp": stamp, "name": "Sydney"}
    assert json.loads(got[7].payload) == {"timestamp": stamp}


def test_failures_and_query_keys(spark):
    failures = {r.response_id: (r.reason, r.error) for r in collect.fetch_failures(responses(spark)).collect()}
    assert set(failures) == {3, 4, 5}
    assert failures[4] == ("not_object", None) and failures[3][0] == "raised"
    results = {r.response_id: r.query for r in collect.fetch_results(responses(spark), locations(spark)).collect()}
    assert results[1] == "Sydney,au" and results[2] == "Perth" and results[4] is None


def test_poll_plan(spark):
    plan = collect.poll_plan(locations(spark), "2026-03-15T06:00:00+00:00")
    assert plan.count() == 2 * 144
    last = plan.where("round_no = 143").first()
    assert last.scheduled_at == dt.datetime(2026, 3, 15, 17, 55)


def test_no_api_key_reaches_any_output(spark):
    folder = data_dir("sf0.01")
    for job in (collect_jobs.fetch_current_weather, collect_jobs.fetch_failures, collect_jobs.collect_weather):
        text = " ".join(str(v) for r in job(spark, folder).collect() for v in r)
        assert "appid=***" in text or "appid" not in text
        assert "appid=" not in text.replace("appid=***", "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stamped_payloads_equal_the_bodies_plus_the_fetch_time(spark, folder):
    path = data_dir(folder)
    bodies = {r.response_id: r for r in collect_jobs._responses(spark, path).collect()}
    stamped = {r.response_id: r.payload for r in collect_jobs.stamp_fetch_time(spark, path).collect()}
    expected = {}
    for rid, r in bodies.items():
        try:
            parsed = json.loads(r.body) if r.body is not None else None
        except ValueError:
            parsed = None
        if isinstance(parsed, dict):
            parsed["timestamp"] = int(r.requested_at.replace(tzinfo=dt.timezone.utc).timestamp())
            expected[rid] = parsed
    assert set(stamped) == set(expected)
    for rid, payload in stamped.items():
        assert json.dumps(json.loads(payload), sort_keys=True) == json.dumps(expected[rid], sort_keys=True)


def test_published_records_decode_to_their_payloads(spark, scratch):
    path = data_dir("sf0.01")
    records = collect_jobs.publish_messages(spark, path, f"{scratch}/topic").collect()
    payloads = {r.response_id: r.payload for r in collect_jobs.stamp_fetch_time(spark, path).collect()}
    assert len(records) == len(payloads)
    for r in records:
        assert r.topic == "new_weather_data" and r.key is None
        assert json.loads(bytes(r.value).decode("utf-8")) == json.loads(payloads[r.response_id])


def test_a_replayed_collector_batch_publishes_once(spark, scratch):
    from stratus.streaming.collect import collect_batch_handler
    handle = collect_batch_handler(locations(spark), f"{scratch}/out")
    answers = responses(spark)
    handle(answers, 0)
    handle(answers, 0)
    handle(answers.where("response_id > 5"), 1)
    topic = spark.read.parquet(f"{scratch}/out/topic")
    assert topic.count() == 4 + 2
    assert topic.select("batch_id", "response_id").distinct().count() == topic.count()
    assert spark.read.parquet(f"{scratch}/out/fetch_failures").count() == 3


def test_the_fetch_time_replaces_an_existing_one(spark):
    """Made-up bodies that have a timestamp already, some of which no parser can rebuild unchanged."""
    from pyspark.sql.functions import lit
    from stratus.functions.json import with_top_level_key
    bodies = ['{"timestamp": 5, "a": NaN}', '{"timestamp": 1, "n": {"x": 1, "x": 2}}', '{"timestamp": 1, "timestamp": 2}',
              '{"timestamp": "x}", "a": null, "b": {"timestamp": 3}}', '{"b": {"timestamp": 3}}', '{}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    plain = lambda text, **more: str(sorted((json.loads(text) | more).items()))  # text, as NaN never equals NaN
    for r in rows.select("body", with_top_level_key("body", "timestamp", lit(9)).alias("payload")).collect():
        assert plain(r.payload) == plain(r.body, timestamp=9)


def test_poll_coverage(spark):
    from stratus.operators.collect import poll_coverage
    places = spark.createDataFrame([(1, True), (2, True), (3, False), (4, True)], "location_id bigint, active boolean")
    good, bare = '{"weather": [null]}', '{"weather": []}'
    answers = [(1, 2, 200, bare), (1, 2, 404, good), (1, 3, 200, bare), (1, 5, None, good), (1, 7, 200, good), (1, 12, 200, good),
               (2, 0, 200, "[]"), (3, 0, 200, good)]
    found = poll_coverage(places, spark.createDataFrame(answers, "location_id bigint, round_no int, status int, body string"), 10)
    # Location 1 is answered in rounds 2 and 7, so rounds 3 to 6 are its longest silence.
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 6, 4), (2, 0, 1, 9, 10), (4, 0, 0, 10, 10)]


def test_collected_answers_reach_the_table(spark, scratch):
    from stratus.operators import collect, ingest
    from stratus.plans import stream_jobs
    from stratus.sources.tables import read_table
    from tests.compare import normalised
    folder = data_dir("odd")
    usable = collect.stamped_payloads(read_table(spark, folder, "api_responses").where("status is not null"))
    expected = normalised(ingest.observations(collect.topic_records(usable)).collect())
    assert normalised(stream_jobs.collect_to_table(spark, folder, scratch).collect()) == expected
