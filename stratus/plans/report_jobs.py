"""Report views of the stored observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.schema import OBSERVATION_COLUMNS
from stratus.functions.time import DATE_COLUMN, report_date, utc_date
from stratus.operators import quality, report, summaries
from stratus.session import job_folder
from stratus.sources.observation_table import read_observations, read_table_rows
from stratus.sources.parquet import read_stored, replace_partitions
from stratus.sources.tables import WEATHER_DATA, as_observations, read_table, table_path

# Run time of a report when none is given; a scheduled run passes its own.
DEFAULT_AS_OF = "2026-03-16T12:00:00+00:00"
# Report dates rebuilt by a backfill when none are given.
DEFAULT_FIRST_DATE = "2026-03-01"
DEFAULT_LAST_DATE = "2026-03-30"
# Views written by the daily report, one table each under the output folder.
REPORT_VIEWS = ("condition_share", "temperature_series", "humidity_temperature_points",
                "wind_box_stats", "wind_outliers")


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table_rows(spark, table_path(folder, WEATHER_DATA))
    return read_table(spark, folder, WEATHER_DATA) if rows is None else rows.select(*OBSERVATION_COLUMNS, DATE_COLUMN)


def filter_report_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the report country and cities, all columns, no time filter."""
    return report.filter_report_scope(_observations(spark, folder))


def filter_report_window(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Stored rows inside the reporting hours of the day before ``as_of``."""
    return report.filter_report_window(_observations(spark, folder), as_of, tz)


def report_slice(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """The report slice: scope, window and report columns, with each row's position in its city."""
    return report.report_slice(_observations(spark, folder), as_of, tz)


def _slice(spark, folder, as_of, tz):
    return report.slice_rows(_observations(spark, folder), as_of, tz)


def condition_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Slice rows per weather condition."""
    return report.condition_counts(_slice(spark, folder, as_of, tz))


def condition_share(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Each condition's share of the slice and its rank: the data of the pie chart."""
    return report.condition_share(report.condition_counts(_slice(spark, folder, as_of, tz)))


def distinct_cities(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Cities present in the slice, with their row counts."""
    return report.distinct_cities(_slice(spark, folder, as_of, tz))


def temperature_series(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Time-ordered temperature points per city: the data of the line chart."""
    return report.temperature_series(report.report_slice(_observations(spark, folder), as_of, tz))


def humidity_temperature_points(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                tz: str = "UTC") -> DataFrame:
    """(city, temperature, humidity) points: the data of the scatter chart."""
    return report.humidity_temperature_points(_slice(spark, folder, as_of, tz))


def wind_box_stats(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Wind-speed box statistics per city of the slice: the data of the box plot."""
    return report.wind_box_stats(_slice(spark, folder, as_of, tz))


def wind_outliers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Slice readings beyond their city's box-plot fences."""
    rows = _slice(spark, folder, as_of, tz)
    return report.wind_outliers(rows, report.wind_box_stats(rows))


def wind_box_stats_history(spark: SparkSession, folder: str) -> DataFrame:
    """Exact wind-speed box statistics per returned (city, country) over the whole table."""
    return report.wind_box_stats(_observations(spark, folder), by=("city", "country"))


def backfill_condition_shares(spark: SparkSession, folder: str, first=DEFAULT_FIRST_DATE,
                              last=DEFAULT_LAST_DATE, tz: str = "UTC") -> DataFrame:
    """Condition shares of every report date from ``first`` to ``last``, in one pass."""
    rows = report.dated_slice_rows(_observations(spark, folder), first, last, tz)
    counts = report.condition_counts(rows, by=("report_date",))
    return report.condition_share(counts, by=("report_date",))


def backfill_wind_box_stats(spark: SparkSession, folder: str, first=DEFAULT_FIRST_DATE,
                            last=DEFAULT_LAST_DATE, tz: str = "UTC") -> DataFrame:
    """Wind box statistics per city of every report date from ``first`` to ``last``."""
    rows = report.dated_slice_rows(_observations(spark, folder), first, last, tz)
    return report.wind_box_stats(rows, by=("report_date", "city"))


def reading_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of temperature, humidity and wind speed per city."""
    return summaries.approximate_quartiles(_observations(spark, folder))


def scan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation row, read in parallel splits of the Parquet files."""
    return read_observations(spark, table_path(folder, WEATHER_DATA))


def write_observations_by_date(spark: SparkSession, folder: str, output: str | None = None,
                               files_per_date: int | None = None) -> DataFrame:
    """Stores the table partitioned by UTC reading date and returns the rows read back.

    A rerun replaces the dates it writes and leaves the others as they were.
    ``files_per_date`` sets the number of files per date; by default it follows their size.
    """
    output = output or job_folder(spark, "observations_by_date")
    rows = _observations(spark, folder).withColumn(DATE_COLUMN, utc_date("timestamp"))
    replace_partitions(rows, output, [DATE_COLUMN], files_per_partition=files_per_date, rebalance=True)
    return read_stored(spark, output, rows.schema)


def build_report_views(slice_rows: DataFrame, seq_rows: DataFrame) -> dict[str, DataFrame]:
    """The five report views of one slice."""
    stats = report.wind_box_stats(slice_rows)
    return {
        "condition_share": report.condition_share(report.condition_counts(slice_rows)),
        "temperature_series": report.temperature_series(seq_rows),
        "humidity_temperature_points": report.humidity_temperature_points(slice_rows),
        "wind_box_stats": stats,
        "wind_outliers": report.wind_outliers(slice_rows, stats),
    }


def write_date_partition(df: DataFrame, table: str, day) -> None:
    """Replaces partition ``report_date=day`` of ``table`` with ``df``, even when ``df`` is empty."""
    df.write.mode("overwrite").parquet(f"{table}/report_date={day.isoformat()}")


def write_daily_report(obs: DataFrame, output: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Runs the gate over ``obs``, then writes the day's five views under ``output``.

    Raises QualityGateError and writes nothing when the gate fails. Each view
    is a table partitioned by report_date; a rerun replaces that date only,
    also when the view has become empty. The slice is written first and the
    views are built from the stored slice, so they all see the same rows.
    Returns the slice rows with their report date.
    """
    quality.enforce_quality_gate(quality.quality_gate(obs))
    day = report_date(as_of, tz)
    spark = obs.sparkSession
    slice_path = f"{output}/report_slice"
    write_date_partition(report.slice_rows(obs, as_of, tz), slice_path, day)
    rows = spark.read.parquet(f"{slice_path}/report_date={day.isoformat()}").select(*report.REPORT_COLUMNS)
    seq_rows = report.position_within(rows, ["city"], "timestamp", report.TIE_COLUMNS)
    for name, view in build_report_views(rows, seq_rows).items():
        write_date_partition(view, f"{output}/{name}", day)
    return rows.select(F.lit(day).alias("report_date"), *report.REPORT_COLUMNS)


def quarantine_and_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC",
                          output: str | None = None) -> DataFrame:
    """Sets rows that fail the quality check aside, then builds the daily report from the others.

    One write stores both parts, ``place=quarantine`` and ``place=table``, so no
    row is in both or lost. Returns every row with its place and reason.
    """
    output = output or job_folder(spark, "quarantine_and_report")
    judged = quality.with_fault(as_observations(_observations(spark, folder)))
    placed = judged.withColumn("place", F.when(F.col("reason").isNull(), "table").otherwise("quarantine"))
    replace_partitions(placed, f"{output}/weather_data", ["place"])
    stored = spark.read.schema(placed.schema).parquet(f"{output}/weather_data")
    write_daily_report(as_observations(stored.where("place = 'table'")), f"{output}/report", as_of, tz)
    return stored.select("place", "reason", *OBSERVATION_COLUMNS)


def daily_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, tz: str = "UTC",
                 output: str | None = None) -> DataFrame:
    """The daily report over the stored table: gate first, then the views for the report date."""
    output = output or job_folder(spark, "daily_report")
    return write_daily_report(_observations(spark, folder), output, as_of, tz)
