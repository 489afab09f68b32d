"""Jobs of the collector: fetch results, failures, stamped payloads and polling plans.

The API answers of each polling round are stored in ``api_responses``; the
jobs read them in place of live HTTP calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import collect
from stratus.session import job_folder
from stratus.sources.tables import API_RESPONSES, LOCATIONS, read_table
from stratus.sources.topic import TopicSink, write_record_files

# Start of the polling run planned when none is given.
DEFAULT_POLL_START = "2026-03-15T06:00:00+00:00"


def _responses(spark, folder):
    return read_table(spark, folder, API_RESPONSES)


def _locations(spark, folder):
    return read_table(spark, folder, LOCATIONS)


def fetch_current_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer with its location, request key, status, body, masked error and fetch time."""
    return collect.fetch_results(_responses(spark, folder), _locations(spark, folder))


def fetch_failures(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Requests that raised or answered with something other than a JSON object.

    The failures are written to their own table under ``output`` and
    returned from there.
    """
    output = output or job_folder(spark, "fetch_failures")
    collect.fetch_failures(_responses(spark, folder)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def stamp_fetch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable body with the fetch time added as top-level ``timestamp``."""
    return collect.stamped_payloads(_responses(spark, folder))


def publish(payloads: DataFrame, topic_path: str, topic: str = collect.MESSAGE_TOPIC) -> DataFrame:
    """Writes the payloads as keyless records to the topic's Parquet form; returns them."""
    records = collect.topic_records(payloads, topic)
    write_record_files(records, topic_path)
    return payloads.sparkSession.read.parquet(topic_path)


def publish_messages(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """Encodes the stamped payloads as UTF-8 JSON records and publishes them without a key."""
    topic_path = topic_path or job_folder(spark, "message_topic")
    return publish(collect.stamped_payloads(_responses(spark, folder)), topic_path)


def collect_answers(responses: DataFrame, locations: DataFrame, output: str,
                    topic: str = collect.MESSAGE_TOPIC) -> DataFrame:
    """One collect step: publish usable payloads, store error rows, return every answer's row.

    The rows are computed once into ``output/answers``; the error rows go to
    ``output/fetch_failures`` and the published records to ``output/topic``,
    both from that one result.
    """
    spark = responses.sparkSession
    collect.collect_messages(responses, locations).write.mode("overwrite").parquet(f"{output}/answers")
    rows = spark.read.parquet(f"{output}/answers")
    rows.where(~F.col("published")).write.mode("append").parquet(f"{output}/fetch_failures")
    write_record_files(collect.topic_records(rows.where(F.col("published")), topic), f"{output}/topic")
    return rows


def collect_weather(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Turns every stored API answer into a topic message or an error row."""
    output = output or job_folder(spark, "collect_weather")
    return collect_answers(_responses(spark, folder), _locations(spark, folder), output)


def poll_rounds(spark: SparkSession, folder: str, start=DEFAULT_POLL_START,
                pause_s: int = collect.POLL_PAUSE_S, run_length_s: int = collect.RUN_LENGTH_S) -> DataFrame:
    """Every active location once per round, a round every 300 s, for 12 hours from ``start``."""
    return collect.poll_plan(_locations(spark, folder), start, pause_s, run_length_s)


def poll_coverage(spark: SparkSession, folder: str, pause_s: int = collect.POLL_PAUSE_S,
                  run_length_s: int = 30 * 24 * 3600) -> DataFrame:
    """How completely a finished polling run (by default 30 days) answered its plan, per active location."""
    return collect.poll_coverage(_locations(spark, folder), _responses(spark, folder), -(-run_length_s // pause_s))


def live_weather_poll(spark: SparkSession, folder: str, base_url: str, api_key: str, start=None,
                      output: str | None = None, pause_s: int = collect.POLL_PAUSE_S,
                      run_length_s: int = collect.RUN_LENGTH_S, max_parallel_requests: int = 8,
                      sink: TopicSink | None = None) -> DataFrame:
    """Polls the API for every active location every ``pause_s`` for ``run_length_s`` and publishes to ``sink``.

    Without a sink, records go to the topic files under ``output``. Needs network access to the API. Returns every answer's collect row.
    """
    from datetime import datetime, timezone

    from stratus.sources.http import http_fetcher
    from stratus.sources.poll_source import total_rounds
    from stratus.streaming.poll import run_poll, start_poll_stream

    output = output or job_folder(spark, "live_weather_poll")
    start = start or datetime.now(timezone.utc)
    query = start_poll_stream(spark, _locations(spark, folder), http_fetcher(base_url, api_key), output,
                              f"{output}/checkpoint", start, pause_s, run_length_s,
                              max_parallel_requests=max_parallel_requests, sink=sink)
    done, planned = run_poll(query, pause_s, run_length_s, timeout_s=run_length_s + 2 * pause_s), total_rounds(pause_s, run_length_s)
    if done < planned:
        raise TimeoutError(f"{done} of {planned} polling rounds were answered in time; their answers are in {output}")
    return spark.read.parquet(f"{output}/answers")
