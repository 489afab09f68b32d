"""Jobs over the message topic: ingest, classification, landing and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import derive
from stratus.functions.schema import DERIVED_COLUMNS, RECORD_KEY
from stratus.functions.time import to_date, utc_date
from stratus.operators import ingest, report, summaries
from stratus.plans.report_jobs import DEFAULT_AS_OF
from stratus.session import job_folder
from stratus.sources.observation_table import append_observations, read_batch, read_observations_or_empty
from stratus.sources.parquet import read_stored, replace_partitions
from stratus.sources.tables import WEATHER_MESSAGES, as_observations, read_table

LANDED_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value binary, landed_date date"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_MESSAGES)


def ingest_messages(records: DataFrame, table: str, quarantine: str | None = None) -> DataFrame:
    """Appends the observation rows of ``records`` to ``table`` as one batch and returns them.

    The rows are written once and read back from their batch, so the result
    costs no second parse. Records that give no row are written with their
    status and text to ``quarantine`` when one is given.
    """
    batch = append_observations(ingest.ingest_observations(records), table)
    if quarantine:
        rejected = ingest.classify_records(records).where(F.col("status") != F.lit(ingest.STORED))
        rejected.write.mode("append").parquet(quarantine)
    return read_batch(records.sparkSession, table, batch)


def ingest_observations(spark: SparkSession, folder: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Parses every distinct topic record into observation rows and appends them to ``table``.

    Returns the rows of this run. Without a table, a new one is made in the
    shared work folder; rejected records go to ``quarantine`` when given.
    """
    base = job_folder(spark, "ingest_observations")
    table = table or f"{base}/weather_data"
    quarantine = quarantine or f"{base}/rejected_messages"
    return ingest_messages(_records(spark, folder), table, quarantine)


def rows_beyond(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Ingested ``rows`` that ``stored`` lacks, each as often as it is missing, without their derived columns.

    These follow from the readings, so they need not be shuffled to compare rows.
    A stored row with other values there equals no ingested row.
    """
    same = F.col("comfort_index").eqNullSafe(derive.comfort_index()) & F.col("daylight_hours").eqNullSafe(derive.daylight_hours())
    return rows.drop(*DERIVED_COLUMNS).exceptAll(stored.where(same).drop(*DERIVED_COLUMNS))


def recover_lost_rows(records: DataFrame, table: str) -> DataFrame:
    """Appends the observation rows that ``records`` give and ``table`` lacks, and returns them.

    Rows are compared whole and with their number of copies: a row given a
    times and stored b times is appended a - b times. A second run finds none.
    """
    spark = records.sparkSession
    stored = as_observations(read_observations_or_empty(spark, table))
    batch = append_observations(rows_beyond(as_observations(ingest.ingest_observations(records)), stored), table)
    return read_batch(spark, table, batch)


def flatten_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 reading columns and condition count of every JSON-object record."""
    return ingest.flatten_messages(_records(spark, folder))


def explode_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record and weather condition, keyed by partition, offset and position."""
    return ingest.explode_conditions(_records(spark, folder))


def comfort_index(spark: SparkSession, folder: str) -> DataFrame:
    """Comfort tier of every observation row of the topic."""
    return ingest.comfort_rows(_records(spark, folder))


def daylight_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of daylight of every JSON-object record."""
    return ingest.daylight_rows(_records(spark, folder))


def comfort_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested observation rows per comfort tier."""
    return summaries.comfort_tier_counts(ingest.ingest_observations(_records(spark, folder)))


def daylight_range_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest and longest daylight per returned (city, country) over the ingested rows."""
    return summaries.daylight_range(ingest.ingest_observations(_records(spark, folder)))


def reading_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How old each city's readings were when fetched: counts per lag bucket and the largest lag."""
    return summaries.reading_lag(ingest.fetch_times(_records(spark, folder)))


def classify_records(records: DataFrame, quarantine: str) -> DataFrame:
    """Status of every distinct record; those that are not stored are written to ``quarantine``, by status."""
    classified = ingest.classify_records(records)
    replace_partitions(classified.where(F.col("status") != F.lit(ingest.STORED)), quarantine, ["status"])
    return classified


def classify_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Status and row count of every distinct record, with rejected records quarantined.

    The rejected records are written under ``output``, partitioned by status.
    """
    output = output or job_folder(spark, "classified_messages")
    classified = classify_records(_records(spark, folder), output)
    return classified.select("partition", "offset", "status", "rows", "value_text")


def dropped_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and observation rows per status: stored, and each reason for giving none."""
    return ingest.status_counts(ingest.classify_records(_records(spark, folder)))


def condition_share_from_messages(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                  tz: str = "UTC") -> DataFrame:
    """From raw records straight to the report's condition shares, in one job."""
    rows = ingest.ingest_observations(_records(spark, folder))
    return report.condition_share(report.condition_counts(report.slice_rows(rows, as_of, tz)))


def read_message_topic(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    """Every distinct record of the topic from ``starting``, its value decoded as text."""
    records = _records(spark, folder)
    if starting == "latest":
        records = records.limit(0)
    return ingest.decoded_records(records)


def land_records(records: DataFrame, landing: str, files_per_date: int | None = None) -> None:
    """Writes each distinct record once under ``landing``, partitioned by UTC broker date.

    A rerun over the same records replaces the dates it holds instead of
    adding copies. Values are kept byte for byte; nothing is parsed.
    """
    unique = ingest.distinct_records(records, RECORD_KEY)
    landed = unique.select("topic", "partition", "offset", "timestamp", "value",
                           utc_date("timestamp").alias("landed_date"))
    replace_partitions(landed, landing, ["landed_date"], files_per_partition=files_per_date, rebalance=True)


def land_raw_messages(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Lands the topic's records as date-partitioned files and returns them read back."""
    landing = landing or job_folder(spark, "landed_messages")
    land_records(_records(spark, folder), landing)
    return read_stored(spark, landing, LANDED_DDL)


def replay_landed(spark: SparkSession, landing: str, first=None, last=None) -> DataFrame:
    """Observation rows of the landed records, optionally of landed dates first..last only.

    Landed records are unique, so no deduplication is needed, and a date
    range prunes the partitions that are read.
    """
    landed = read_stored(spark, landing, LANDED_DDL)
    if first is not None:
        landed = landed.where(F.col("landed_date") >= F.lit(to_date(first)))
    if last is not None:
        landed = landed.where(F.col("landed_date") <= F.lit(to_date(last)))
    return ingest.observations(landed)


def replay_landed_messages(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Lands the topic when no landing folder is given, then rebuilds its rows from the files."""
    if landing is None:
        landing = job_folder(spark, "landed_messages")
        land_records(_records(spark, folder), landing)
    return replay_landed(spark, landing)
