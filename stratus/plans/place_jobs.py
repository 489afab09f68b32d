"""Jobs that describe places from the message topic: current conditions, daily summaries and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import places
from stratus.plans.stream_jobs import record_stream
from stratus.session import job_folder
from stratus.sources.tables import WEATHER_MESSAGES, read_table
from stratus.streaming.ingest import run_for
from stratus.streaming.places import read_version, start_alerts, start_current_conditions


def follow_current_conditions(records: DataFrame, output: str) -> DataFrame:
    """Drains a record stream into ``output/current_conditions`` and returns one row per place."""
    table = f"{output}/current_conditions"
    run_for(start_current_conditions(records, table, f"{output}/checkpoint"))
    return read_version(records.sparkSession, table, places.CURRENT_DDL).select(*places.PLACE, "timestamp", *places.CONDITIONS)


def current_conditions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The latest reading of every place, kept up to date from the topic's stream."""
    return follow_current_conditions(record_stream(spark, folder), output or job_folder(spark, "current_conditions"))


def daily_city_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Highs, lows and averages per place and local day, written as a table and returned from it."""
    output = output or f"{job_folder(spark, 'daily_city_summary')}/summary"
    summary = places.daily_summary(read_table(spark, folder, WEATHER_MESSAGES))
    summary.write.parquet(output)
    return spark.read.schema(summary.schema).parquet(output)


def follow_alerts(records: DataFrame, output: str, limits: places.AlertLimits = places.AlertLimits()) -> DataFrame:
    """Drains a record stream into the tables under ``output`` and returns one row per alert."""
    run_for(start_alerts(records, output, f"{output}/checkpoint", limits))
    return places.alerts(read_version(records.sparkSession, f"{output}/alerts", places.SPELL_DDL))


def extreme_weather_alerts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One alert per place and spell of extreme heat, cold or wind, raised from the topic's stream."""
    return follow_alerts(record_stream(spark, folder), output or job_folder(spark, "extreme_weather_alerts"))
