"""Quality checks of the stored observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import to_instant, utc_date
from stratus.operators import quality, summaries
from stratus.sources.tables import WEATHER_DATA, read_table

# Range checked by the windowed gate when none is given: one UTC day.
DEFAULT_GATE_FROM = "2026-03-15T00:00:00+00:00"
DEFAULT_GATE_TO = "2026-03-16T00:00:00+00:00"


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_DATA)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete and out-of-range rows over the whole table, and whether both are zero.

    Use ``quality.enforce_quality_gate`` on the result to fail a job.
    """
    return quality.quality_gate(_observations(spark, folder))


def quality_gate_window(spark: SparkSession, folder: str, start=DEFAULT_GATE_FROM,
                        end=DEFAULT_GATE_TO) -> DataFrame:
    """The gate over rows with start <= timestamp < end only."""
    return quality.quality_gate_between(_observations(spark, folder), to_instant(start), to_instant(end))


def quality_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Both quality counts per UTC date of the reading; a null time is a group of its own."""
    return quality.quality_counts_by(_observations(spark, folder), utc_date("timestamp"), "obs_date")


def quality_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Both quality counts per returned city name, compared exactly."""
    return quality.quality_counts_by(_observations(spark, folder), F.col("city"), "city")


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows missing city, temperature or humidity."""
    return quality.incomplete_rows(_observations(spark, folder))


def out_of_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with temperature or humidity outside its valid range."""
    return quality.out_of_range_rows(_observations(spark, folder))


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats in the stored table per city, since nothing downstream deduplicates."""
    return summaries.repeated_readings(_observations(spark, folder))
