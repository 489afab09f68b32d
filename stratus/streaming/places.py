"""Stored tables that follow the message topic: current conditions and extreme-weather alerts.

Each micro-batch writes a whole new version of its table into one of two
slots and leaves the version before it alone. A batch that runs again after
a restart starts from that earlier version, so it changes nothing twice, and
a reader always finds a complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions.time import utc_date
from stratus.operators import places
from stratus.sources.parquet import create_table, replace_partitions

VERSION_DDL = "batch_id bigint, slot int"


def write_version(rows: DataFrame, table: str, batch_id: int) -> None:
    """Stores ``rows`` as the table's version of this batch."""
    tagged = rows.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)})
    replace_partitions(tagged, table, ["slot"])


def read_version(spark: SparkSession, table: str, ddl: str, before: int | None = None) -> DataFrame:
    """The latest version of the table, or the latest that a batch earlier than ``before`` wrote."""
    rows = spark.read.schema(f"{ddl}, {VERSION_DDL}").parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last).cast("bigint")).drop("batch_id", "slot")


def start_current_conditions(records: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keeps the latest reading of every place in ``table``, until the source is drained.

    Late and resent messages never replace a newer reading, and copies of a
    record change nothing, so records need no deduplication.
    """
    create_table(records.sparkSession, table, f"{places.CURRENT_DDL}, {VERSION_DDL}", ["slot"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = places.latest_per_place(places.current_rows(places.placed_readings(batch)))
        stored = read_version(batch.sparkSession, table, places.CURRENT_DDL, before=batch_id)
        write_version(places.latest_per_place(stored.unionByName(new)), table, batch_id)

    return _start(records, handle, checkpoint)


def start_alerts(records: DataFrame, output: str, checkpoint: str,
                 limits: places.AlertLimits = places.AlertLimits()) -> StreamingQuery:
    """Keeps the alerts of every place in ``output/alerts``, until the source is drained.

    A batch stores its extreme readings by date, rebuilds the spells of these
    dates and joins spells across dates, so late readings start, extend or
    join alerts like timely ones.
    """
    spark = records.sparkSession
    extremes, spells = f"{output}/extremes", f"{output}/daily_spells"
    create_table(spark, f"{output}/alerts", f"{places.SPELL_DDL}, {VERSION_DDL}", ["slot"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = places.extreme_readings(places.placed_readings(batch), limits).withColumns(
            {"obs_date": utc_date("timestamp"), "batch_id": F.lit(batch_id).cast("bigint")})
        replace_partitions(new, extremes, ["obs_date", "batch_id"], rebalance=True)
        stored = batch.sparkSession.read.schema(new.schema).parquet(extremes).where(F.col("batch_id") <= batch_id)
        # The dates of one batch are few.
        dates = [r.obs_date for r in stored.where(F.col("batch_id") == batch_id).select("obs_date").distinct().collect()]
        if not dates:
            return
        days = places.daily_spells(stored.where(F.col("obs_date").isin(dates)), limits)
        replace_partitions(days, spells, ["obs_date"], rebalance=True)
        every_day = batch.sparkSession.read.schema(days.schema).parquet(spells)
        write_version(places.joined_spells(every_day.drop("obs_date"), limits.gap_s), f"{output}/alerts", batch_id)

    return _start(records, handle, checkpoint)


def _start(records: DataFrame, handle, checkpoint: str) -> StreamingQuery:
    return (records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(handle).trigger(availableNow=True).start())
