"""Jobs that write: reruns replace instead of doubling, and the report waits for the gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from stratus.plans import ingest_jobs, report_jobs
from stratus.sources.observation_table import append_observations
from stratus.sources.tables import read_table
from tests.compare import normalised
from tests.conftest import data_dir


def test_landing_twice_leaves_one_copy(spark, scratch):
    folder = data_dir("odd")
    first = ingest_jobs.land_raw_messages(spark, folder, f"{scratch}/landed").count()
    again = ingest_jobs.land_raw_messages(spark, folder, f"{scratch}/landed")
    distinct = read_table(spark, folder, "weather_messages").select("topic", "partition", "offset").distinct()
    assert first == again.count() == distinct.count()


def test_replay_of_landed_records_equals_ingest(spark, scratch):
    folder = data_dir("odd")
    replayed = ingest_jobs.replay_landed_messages(spark, folder, None)
    direct = ingest_jobs.ingest_observations(spark, folder)
    assert normalised(replayed.collect()) == normalised(direct.collect())


def test_partitioned_rewrite_keeps_other_dates(spark, scratch):
    folder = data_dir("sf0.001")
    out = f"{scratch}/by_date"
    total = report_jobs.write_observations_by_date(spark, folder, out).count()
    assert report_jobs.write_observations_by_date(spark, folder, out).count() == total
    assert spark.read.parquet(out).where(F.col("obs_date").isNull()).count() == \
        read_table(spark, folder, "weather_data").where(F.col("timestamp").isNull()).count()


def test_files_per_date_bounds_the_files(spark, scratch):
    import glob
    folder = data_dir("sf0.001")
    out = f"{scratch}/by_date"
    rows = report_jobs.write_observations_by_date(spark, folder, out, files_per_date=2)
    assert rows.count() == read_table(spark, folder, "weather_data").count()
    for day in glob.glob(f"{out}/obs_date=*"):
        assert len(glob.glob(f"{day}/*.parquet")) <= 2


def test_lost_rows_are_recovered_once(spark, scratch):
    records, table = read_table(spark, data_dir("odd"), "weather_messages"), f"{scratch}/table"
    every = ingest_jobs.recover_lost_rows(records, table)  # no table yet
    full = normalised(every.collect())
    assert full == normalised(ingest_jobs.ingest_observations(spark, data_dir("odd")).collect())
    assert ingest_jobs.recover_lost_rows(records, table).count() == 0
    part = f"{scratch}/part"
    append_observations(every.where("city = 'Sydney'"), part)
    assert normalised(ingest_jobs.recover_lost_rows(records, part).collect()) == \
        full - normalised(every.where("city = 'Sydney'").collect())


def test_rows_stored_with_other_derived_values_count_as_lost(spark, scratch):
    records, table = read_table(spark, data_dir("odd"), "weather_messages"), f"{scratch}/table"
    every = ingest_jobs.ingest_observations(spark, data_dir("odd"))
    # Made up for the test: some stored rows have another tier, some no daylight, and some are there twice.
    stored = every.withColumns({"comfort_index": F.when(F.col("city") == "Sydney", "Other").otherwise(F.col("comfort_index")),
                                "daylight_hours": F.when(F.col("humidity") % 5 == 0, None).otherwise(F.col("daylight_hours"))})
    stored = stored.union(stored.where("humidity is null or humidity % 2 = 0"))
    append_observations(stored, table)
    expected = normalised(every.collect()) - normalised(stored.collect())
    plan = ingest_jobs.rows_beyond(every, stored)._jdf.queryExecution().executedPlan().toString()
    (shuffle,) = [line for line in plan.splitlines() if "Exchange hashpartitioning(city" in line]
    assert "humidity" in shuffle and "comfort_index" not in shuffle and "daylight_hours" not in shuffle
    assert 0 < expected.total() < every.count()
    assert normalised(ingest_jobs.recover_lost_rows(records, table).collect()) == expected
