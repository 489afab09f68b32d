"""Views per place: its latest reading, its local days, and its spells of extreme weather.

A place is a returned (city, country), compared exactly; a null country is a
value of its own. Places are uneven (one can hold a third of all readings), so
every view is grouped before rows of one place meet, or meets per place and day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.checks import VALID_RANGES
from stratus.functions.derive import comfort_index
from stratus.functions.schema import READING_COLUMNS
from stratus.functions.time import utc_date
from stratus.operators.ingest import condition_count, readings

PLACE = ("city", "country")
# What decides between readings of one place: the newest observation, then the latest record.
RECENCY = ("timestamp", "broker_time", "partition", "offset")
CONDITIONS = ("temperature", "humidity", "wind_speed", "weather_main", "comfort_index")
CURRENT_DDL = ("city string, country string, timestamp timestamp, broker_time timestamp, partition int, offset bigint, "
               "temperature double, humidity int, wind_speed double, weather_main string, comfort_index string")

HEAT, COLD, WIND = "heat", "cold", "wind"
SPELL_DDL = ("city string, country string, kind string, started_at timestamp, ended_at timestamp, readings bigint, "
             "severity double")


@dataclass(frozen=True)
class AlertLimits:
    """A reading is extreme from these values on (°C, °C, m/s); extreme readings up to ``gap_s`` apart are one spell."""

    heat: float = 30.0
    cold: float = 0.0
    wind: float = 10.8
    gap_s: int = 3 * 3600


def placed_readings(records: DataFrame) -> DataFrame:
    """Readings that give observation rows and have a city and a time, with their record's place in the topic."""
    rows = readings(records.withColumnRenamed("timestamp", "broker_time"), keep=["broker_time", "partition", "offset"])
    return rows.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull() & (condition_count() > 0))


def current_rows(rows: DataFrame) -> DataFrame:
    """Placed readings with the columns of the current conditions."""
    return rows.withColumns({"weather_main": F.get("weather", F.lit(0))["main"], "comfort_index": comfort_index()}) \
        .select(*PLACE, *RECENCY, *CONDITIONS)


def latest_per_place(rows: DataFrame) -> DataFrame:
    """The latest of ``rows`` (as from ``current_rows``) per place, taken whole."""
    return rows.groupBy(*PLACE).agg(F.max(F.struct(*RECENCY, *CONDITIONS)).alias("latest")).select(*PLACE, "latest.*")


def _within(name: str):
    low, high = VALID_RANGES[name]
    return F.when(F.col(name).between(low, high), F.col(name))


def daily_summary(records: DataFrame) -> DataFrame:
    """Highs, lows and averages per place and local calendar day.

    Readings that are equal in every column, such as resent bodies, count
    once. Nulls, NaN and values outside the valid ranges are skipped.
    """
    rows = readings(records, fields=["timezone"]).where("city is not null").select(*READING_COLUMNS, "timezone").distinct()
    day = F.floor((F.unix_seconds("timestamp") + F.col("timezone")) / F.lit(86400)).cast("int")
    wind = F.when(~F.isnan("wind_speed"), F.col("wind_speed"))
    return rows.groupBy(*PLACE, F.date_from_unix_date(day).alias("local_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(_within("temperature")).alias("temp_low"),
        F.max(_within("temperature")).alias("temp_high"), F.avg(_within("temperature")).alias("temp_mean"),
        F.avg(_within("humidity")).alias("humidity_mean"), F.max(wind).alias("wind_high"))


def extreme_readings(rows: DataFrame, limits: AlertLimits) -> DataFrame:
    """Extreme readings once per place, kind and time, with ``severity``: the value, negated for cold."""
    temperature, wind = _within("temperature"), F.col("wind_speed")
    case = lambda test, kind, severity: F.when(test, F.struct(F.lit(kind).alias("kind"), severity.alias("severity")))
    found = F.array_compact(F.array(case(temperature >= limits.heat, HEAT, temperature),
                                    case(temperature <= limits.cold, COLD, -temperature),
                                    case((wind >= limits.wind) & ~F.isnan(wind), WIND, wind)))
    return (rows.select(*PLACE, "timestamp", F.inline(found)).groupBy(*PLACE, "kind", "timestamp")
            .agg(F.max("severity").alias("severity")))


def joined_spells(spells: DataFrame, gap_s: int, *keys: str) -> DataFrame:
    """Disjoint spells joined where one starts at most ``gap_s`` after the one before it ended."""
    order = Window.partitionBy(*PLACE, "kind", *keys).orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    opens = spells.withColumn("opens", F.when(pause <= gap_s * 1_000_000, 0).otherwise(1))
    return (opens.withColumn("number", F.sum("opens").over(order)).groupBy(*PLACE, "kind", *keys, "number")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("readings").alias("readings"), F.max("severity").alias("severity")).drop("number"))


def daily_spells(extremes: DataFrame, limits: AlertLimits) -> DataFrame:
    """Spells within each UTC date: a bounded number per place, however many readings it has."""
    once = extremes.groupBy(*PLACE, "kind", "timestamp").agg(F.max("severity").alias("severity"))
    single = once.select(*PLACE, "kind", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"),
                         F.lit(1).cast("bigint").alias("readings"), "severity", utc_date("timestamp").alias("obs_date"))
    return joined_spells(single, limits.gap_s, "obs_date")


def alerts(spells: DataFrame) -> DataFrame:
    """Spells as alerts, with the highest value of each, for cold the lowest."""
    peak = F.when(F.col("kind") == COLD, -F.col("severity")).otherwise(F.col("severity"))
    return spells.select(*PLACE, "kind", "started_at", "ended_at", "readings", peak.alias("peak"))
