"""Whole-table summaries of observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.derive import COMFORT_LABELS

# Readings summarised by approximate quartiles, each read as a double.
QUANTILE_MEASURES = ("temperature", "humidity", "wind_speed")
# Relative rank error of the approximate quartiles is 1 / accuracy.
QUANTILE_ACCURACY = 10000


def comfort_tier_counts(obs: DataFrame) -> DataFrame:
    """Rows per comfort tier that occurs."""
    return obs.where(F.col("comfort_index").isin(COMFORT_LABELS)) \
        .groupBy("comfort_index").agg(F.count(F.lit(1)).alias("n"))


def daylight_range(obs: DataFrame, by=("city", "country")) -> DataFrame:
    """Row count and shortest and longest non-null daylight per group."""
    return obs.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.min("daylight_hours").alias("min_hours"),
                                F.max("daylight_hours").alias("max_hours"))


def approximate_quartiles(obs: DataFrame, by: str = "city", measures=QUANTILE_MEASURES,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each measure per group, nulls and NaN left out.

    The sketches are built per partition and merged, so no group's values
    are ever gathered in one place; n is exact.
    """
    pairs = ", ".join(f"'{m}', cast(`{m}` as double)" for m in measures)
    long = obs.select(by, F.expr(f"stack({len(measures)}, {pairs}) as (measure, value)"))
    usable = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = usable.groupBy(by, "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(by, "measure", "n", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


# Bounds of the lag buckets, in seconds: under an hour, under a day, older.
LAG_BUCKETS = ((3600, "under 1 h"), (86400, "1 h to 1 day"))
OLDER = "over 1 day"


def lag_bucket(seconds) -> F.Column:
    """Label of a lag in seconds; null when the lag is unknown."""
    expr = F.when(seconds.isNull(), F.lit(None).cast("string"))
    for bound, label in LAG_BUCKETS:
        expr = expr.when(seconds < bound, F.lit(label))
    return expr.otherwise(F.lit(OLDER))


def reading_lag(messages: DataFrame) -> DataFrame:
    """Per returned city: readings by how old they were when fetched, and the largest lag.

    ``messages`` holds one row per distinct record with ``city``, ``timestamp``
    (the observation time) and ``fetched_at``. A negative lag means the
    reading claims a time after its fetch.
    """
    lag = F.unix_seconds("fetched_at") - F.unix_seconds("timestamp")
    staged = messages.select("city", lag.alias("lag_s"))
    return staged.groupBy("city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag_bucket(F.col("lag_s")) == F.lit(LAG_BUCKETS[0][1])).alias("under_1h"),
        F.count_if(lag_bucket(F.col("lag_s")) == F.lit(LAG_BUCKETS[1][1])).alias("under_1d"),
        F.count_if(lag_bucket(F.col("lag_s")) == F.lit(OLDER)).alias("over_1d"),
        F.max("lag_s").alias("max_lag_s"))


def repeated_readings(obs: DataFrame) -> DataFrame:
    """Per returned city: rows that repeat an identical earlier row, and the largest repeat count."""
    groups = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.groupBy("city").agg(
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.max("_copies").alias("max_copies"),
        F.count(F.lit(1)).alias("distinct_rows"))
