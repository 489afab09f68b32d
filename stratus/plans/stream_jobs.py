"""Streaming jobs over the message topic and the stored API answers.

The Parquet form of the topic is read as a file stream. Each job drains
what the source holds (``availableNow``) and returns what it wrote; with a
broker, pass a Kafka stream to the same functions and a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.schema import OBSERVATION_COLUMNS
from stratus.session import job_folder
from stratus.sources.observation_table import read_observations_or_empty
from stratus.sources.parquet import read_stored
from stratus.sources.tables import API_RESPONSES, LOCATIONS, WEATHER_MESSAGES, read_table, stream_path
from stratus.sources.topic import read_published, read_record_files
from stratus.streaming.collect import ANSWERS_DDL, start_collect_stream
from stratus.streaming.ingest import COUNTS_DDL, PREVIEW_DDL, IngestStreamConfig, run_for, start_ingest_stream


def record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic table of ``folder`` read as a stream of records from the earliest offset."""
    return read_record_files(spark, stream_path(folder, WEATHER_MESSAGES), stream=True,
                             max_files_per_trigger=max_files_per_trigger)


def ingest_config(base: str, counts: bool = True, preview: bool = True, **options) -> IngestStreamConfig:
    """The ingest's tables and checkpoint under one folder; counts and previews only when asked for."""
    return IngestStreamConfig(table=f"{base}/weather_data", checkpoint=f"{base}/checkpoint",
                              quarantine=f"{base}/quarantine", seen_offsets=f"{base}/seen_offsets",
                              batch_counts=f"{base}/batch_counts" if counts else None,
                              preview=f"{base}/batch_preview" if preview else None, **options)


def run_ingest(records: DataFrame, config: IngestStreamConfig, **start_options) -> IngestStreamConfig:
    """Drains a record stream into the observation table and waits until it is done."""
    run_for(start_ingest_stream(records, config, **start_options))
    return config


def stream_ingest(spark: SparkSession, folder: str, output: str | None = None, counts: bool = True,
                  preview: bool = False, **options) -> IngestStreamConfig:
    base = output or job_folder(spark, "stream_ingest")
    return run_ingest(record_stream(spark, folder), ingest_config(base, counts=counts, preview=preview, **options))


def stream_ingest_observations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streams the topic into the observation table and returns the table's rows."""
    config = stream_ingest(spark, folder, output)
    return read_observations_or_empty(spark, config.table)


def stream_batch_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streams the topic and returns each micro-batch's id and observation row count."""
    config = stream_ingest(spark, folder, output)
    return read_stored(spark, config.batch_counts, COUNTS_DDL)


def batch_preview(spark: SparkSession, folder: str, output: str | None = None, in_order: bool = False) -> DataFrame:
    """Streams the topic and returns up to five stored rows of each micro-batch, with ``in_order`` the first ones."""
    config = stream_ingest(spark, folder, output, counts=False, preview=True, preview_in_order=in_order)
    return read_stored(spark, config.preview, PREVIEW_DDL).select("batch_id", *OBSERVATION_COLUMNS)


def answer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored API answers of ``folder`` as a stream."""
    return spark.readStream.schema(read_table(spark, folder, API_RESPONSES).schema).parquet(stream_path(folder, API_RESPONSES))


def collect_and_ingest(answers: DataFrame, locations: DataFrame, output: str, config: IngestStreamConfig,
                       records: DataFrame | None = None, seconds: float | None = None) -> bool:
    """Collector and ingest side by side: answers are published to ``output/topic``, and the ingest reads them there.

    ``records`` are further topic records to ingest. Ends when the collector has
    drained its answers, or after ``seconds``, and everything published is
    ingested; a failure of one stops both. Returns whether the answers were drained.
    """
    published = read_published(answers.sparkSession, f"{output}/topic")
    ingest = start_ingest_stream(published if records is None else records.unionByName(published), config, available_now=False)
    collector = None
    try:
        collector = start_collect_stream(answers, locations, output, f"{output}/checkpoint")
        drained = run_for(collector, seconds)
        ingest.processAllAvailable()
        return drained
    finally:
        for query in filter(None, (collector, ingest)):
            query.stop()


def collect_to_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Carries the stored API answers through the message topic into a new observation table."""
    base = output or job_folder(spark, "collect_to_table")
    # Every answer is published once, so its record needs no deduplication.
    config = ingest_config(f"{base}/ingest", preview=False, dedupe_key=None)
    collect_and_ingest(answer_stream(spark, folder), read_table(spark, folder, LOCATIONS), f"{base}/collect", config)
    return read_observations_or_empty(spark, config.table)


def stream_collect_weather(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streams the stored API answers through the collector and returns every answer's row."""
    base = output or job_folder(spark, "stream_collect")
    run_for(start_collect_stream(answer_stream(spark, folder), read_table(spark, folder, LOCATIONS), base, f"{base}/checkpoint"))
    rows = read_stored(spark, f"{base}/answers", ANSWERS_DDL)
    return rows.select("response_id", "location_id", "city", "country", "fetched_at", "published",
                       "payload", F.col("error"))
