"""The daily report: its slice of the observation table and the views built from it.

The slice holds one day's reporting hours, 06:00 to 18:00 after local
midnight, for one country and a list of cities, matched exactly as the API
returned them. The views are the data of the report's four charts:
condition shares, temperature series, humidity against temperature, and
wind-speed box statistics.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.time import day_window, local_date, local_midnight, on_dates, report_window, to_date
from stratus.operators.boxplot import box_outliers, box_stats
from stratus.operators.ranking import position_within

# Country code and city names of the report, compared exactly.
REPORT_COUNTRY = "AU"
REPORT_CITIES = ("Sydney", "Melbourne", "Brisbane", "Perth", "Adelaide", "Hobart", "Darwin")
# Columns of the report slice.
REPORT_COLUMNS = ("city", "temperature", "humidity", "wind_speed", "weather_main", "timestamp")
# Hours after local midnight at which the reporting hours start and end.
START_HOUR, END_HOUR = 6, 18
# Columns that order readings with equal timestamps, so positions are repeatable.
TIE_COLUMNS = ("temperature", "humidity", "wind_speed", "weather_main")


def filter_report_scope(obs: DataFrame, country: str = REPORT_COUNTRY, cities=REPORT_CITIES) -> DataFrame:
    """Rows of one country and a city list, compared exactly; nulls are dropped.

    ``cities`` is a sequence of names or a one-column DataFrame of names.
    """
    in_country = obs.where(F.col("country") == F.lit(country))
    if isinstance(cities, DataFrame):
        names = cities.select(F.col(cities.columns[0]).alias("_city")).where(F.col("_city").isNotNull())
        return in_country.join(names, in_country["city"] == names["_city"], "left_semi")
    return in_country.where(F.col("city").isin(list(cities)))


def filter_time_range(obs: DataFrame, lo, hi, ts: str = "timestamp") -> DataFrame:
    """Rows with lo <= ts <= hi; a null time is dropped."""
    dated = on_dates(obs, lo, hi) if ts == "timestamp" else obs
    return dated.where(F.col(ts).between(F.lit(lo), F.lit(hi)))


def filter_report_window(obs: DataFrame, as_of=None, tz: str = "UTC") -> DataFrame:
    """Rows inside the reporting hours of the day before ``as_of``, both ends included."""
    lo, hi = report_window(as_of, tz, START_HOUR, END_HOUR)
    return filter_time_range(obs, lo, hi)


def slice_rows(obs: DataFrame, as_of=None, tz: str = "UTC", country: str = REPORT_COUNTRY,
               cities=REPORT_CITIES) -> DataFrame:
    """The report columns of the rows in scope and window; repeated rows stay."""
    scoped = filter_report_scope(obs, country, cities)
    return filter_report_window(scoped, as_of, tz).select(*REPORT_COLUMNS)


def report_slice(obs: DataFrame, as_of=None, tz: str = "UTC", country: str = REPORT_COUNTRY,
                 cities=REPORT_CITIES) -> DataFrame:
    """The slice with ``seq``, each row's 1-based position in its city by time."""
    rows = slice_rows(obs, as_of, tz, country, cities)
    return position_within(rows, ["city"], "timestamp", TIE_COLUMNS)


def condition_counts(rows: DataFrame, by=()) -> DataFrame:
    """Rows per non-null weather condition, case-sensitive."""
    return rows.where(F.col("weather_main").isNotNull()) \
        .groupBy(*by, "weather_main").agg(F.count(F.lit(1)).alias("n"))


def condition_share(counts: DataFrame, by=()) -> DataFrame:
    """Each condition's percentage of all counted rows and its rank by count.

    Rank 1 is the most frequent; ties go to the condition that sorts first.
    The counts are few (one row per condition), so the windows are cheap.
    """
    scope = Window.partitionBy(*by)
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("weather_main").asc())
    return counts.select(*by, "weather_main", "n",
                         (F.col("n") * F.lit(100.0) / F.sum("n").over(scope)).alias("pct"),
                         F.row_number().over(order).cast("int").alias("rank"))


def distinct_cities(rows: DataFrame) -> DataFrame:
    """Each city present, with its number of rows."""
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"))


def temperature_series(seq_rows: DataFrame) -> DataFrame:
    """Time-ordered temperature points per city, one per slice row."""
    return seq_rows.select("city", "timestamp", "temperature", "seq")


def humidity_temperature_points(rows: DataFrame) -> DataFrame:
    """One point per row with both a usable temperature and a humidity."""
    usable = F.col("temperature").isNotNull() & ~F.isnan("temperature") & F.col("humidity").isNotNull()
    return rows.where(usable).select("city", "temperature", "humidity")


def wind_box_stats(rows: DataFrame, by=("city",)) -> DataFrame:
    """Box-plot statistics of wind speed per group."""
    return box_stats(rows, list(by), "wind_speed")


def wind_outliers(rows: DataFrame, stats: DataFrame, by=("city",), bounded_groups: bool = True) -> DataFrame:
    """Rows whose wind speed lies strictly beyond their group's fences."""
    found = box_outliers(rows, stats, list(by), "wind_speed", broadcast_fences=bounded_groups)
    return found.select(*by, "timestamp", "wind_speed", "weather_main")


def dated_slice_rows(obs: DataFrame, first, last, tz: str = "UTC", country: str = REPORT_COUNTRY,
                     cities=REPORT_CITIES) -> DataFrame:
    """Slice rows of every report date from ``first`` to ``last``, with ``report_date``.

    A reading belongs to the date on whose reporting hours it falls, so each
    row is in at most one date's slice. One pass serves the whole range.
    """
    first, last = to_date(first), to_date(last)
    lo, _ = day_window(first, tz, START_HOUR, END_HOUR)
    _, hi = day_window(last, tz, START_HOUR, END_HOUR)
    scoped = filter_time_range(filter_report_scope(obs, country, cities), lo, hi)
    dated = scoped.withColumn("report_date", local_date("timestamp", tz))
    start = F.unix_seconds(local_midnight("report_date", tz))
    secs = F.unix_seconds(F.col("timestamp"))
    inside = secs.between(start + START_HOUR * 3600, start + END_HOUR * 3600) \
        & F.col("report_date").between(F.lit(first), F.lit(last))
    return dated.where(inside).select("report_date", *REPORT_COLUMNS)


__all__ = [
    "REPORT_CITIES", "REPORT_COLUMNS", "REPORT_COUNTRY", "condition_counts",
    "condition_share", "dated_slice_rows", "distinct_cities", "filter_report_scope",
    "filter_report_window", "filter_time_range", "humidity_temperature_points", "report_slice",
    "slice_rows", "temperature_series", "wind_box_stats", "wind_outliers",
]
