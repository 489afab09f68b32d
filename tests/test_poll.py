"""The live collector on canned answers: rounds, failures, restarts."""

from __future__ import annotations

import json
import time

from pyspark.sql import functions as F

from stratus.sources.tables import read_table
from stratus.streaming.poll import run_poll, start_poll_stream
from tests.conftest import data_dir


def canned_fetch(query: str):
    """Made-up answers for the test: Hobart's request raises, Darwin gets a 404 error object."""
    city = query.split(",")[0]
    if city == "Hobart":
        return None, None, "ReadTimeout: read timed out (https://api.invalid/?q=Hobart&appid=SECRET&units=m)", 30000
    if city == "Darwin":
        return 404, json.dumps({"cod": "404", "message": "city not found"}), None, 20
    body = {"name": city, "main": {"temp": 21.5, "humidity": 50}, "weather": [{"main": "Clear"}], "dt": 1}
    return 200, json.dumps(body), None, 10


def seven_places(spark):
    places = read_table(spark, data_dir("sf0.001"), "locations").where("location_id <= 7")
    return places.withColumn("active", F.lit(True))


def test_poll_rounds_publish_once_and_keep_failures(spark, scratch):
    out = f"{scratch}/poll"
    query = start_poll_stream(spark, seven_places(spark), canned_fetch, out, f"{scratch}/ckpt",
                              "2026-03-15T06:00:00+00:00", pause_s=300, run_length_s=1500, speedup=600,
                              anchor_s=time.time())
    assert run_poll(query, 300, 1500, timeout_s=120) == 5
    answers = spark.read.parquet(f"{out}/answers")
    assert answers.count() == 35
    assert sorted(r.round_no for r in spark.read.parquet(f"{out}/answers_landed")
                  .select("round_no").distinct().collect()) == [0, 1, 2, 3, 4]
    assert answers.where("published").count() == 30
    failures = spark.read.parquet(f"{out}/fetch_failures").collect()
    assert len(failures) == 5 and all("SECRET" not in r.error and "appid=***" in r.error for r in failures)
    topic = spark.read.parquet(f"{out}/topic")
    assert topic.count() == 30 and topic.select("response_id").distinct().count() == 30


def test_overdue_rounds_follow_one_by_one(spark, scratch):
    """The query starts when three rounds are already due."""
    query = start_poll_stream(spark, seven_places(spark), canned_fetch, f"{scratch}/poll", f"{scratch}/ckpt", "2026-03-15T06:00:00+00:00",
                              pause_s=300, run_length_s=900, speedup=600, anchor_s=time.time() - 10)
    assert run_poll(query, 300, 900, timeout_s=120) == 3
    landed = spark.read.parquet(f"{scratch}/poll/answers_landed").select("batch_id", "round_no").distinct().collect()
    assert sorted((r.batch_id, r.round_no) for r in landed) == [(0, 0), (1, 1), (2, 2)]


def test_restart_carries_on_with_the_next_round(spark, scratch):
    out, ckpt, anchor = f"{scratch}/poll", f"{scratch}/ckpt", time.time()
    args = dict(pause_s=300, run_length_s=1800, speedup=600, anchor_s=anchor)
    first = start_poll_stream(spark, seven_places(spark), canned_fetch, out, ckpt, "2026-03-15T06:00:00+00:00", **args)
    run_poll(first, 300, 1800, timeout_s=120, stop_after_rounds=2)
    again = start_poll_stream(spark, seven_places(spark), canned_fetch, out, ckpt, "2026-03-15T06:00:00+00:00", **args)
    assert run_poll(again, 300, 1800, timeout_s=120) == 6
    landed = spark.read.parquet(f"{out}/answers_landed")
    assert landed.count() == 42 and landed.select("round_no", "location_id").distinct().count() == 42
    assert spark.read.parquet(f"{out}/topic").select("response_id").distinct().count() == 36


def test_no_file_of_a_poll_holds_the_key(spark, scratch):
    """The made-up key stands in a fetched error text; nothing that is written may hold it."""
    query = start_poll_stream(spark, seven_places(spark), canned_fetch, f"{scratch}/poll", f"{scratch}/ckpt",
                              "2026-03-15T06:00:00+00:00", pause_s=300, run_length_s=300, speedup=600, anchor_s=time.time())
    run_poll(query, 300, 300, timeout_s=120)
    for table in ("answers_landed", "answers", "fetch_failures", "topic"):
        rows = spark.read.parquet(f"{scratch}/poll/{table}")
        assert not any("SECRET" in str(value) for row in rows.collect() for value in row)
