"""The streaming ingest stores every record's rows once, however batches are cut or fail."""

from __future__ import annotations

import pytest

from stratus.operators import ingest
from stratus.plans.stream_jobs import ingest_config, run_ingest
from stratus.sources.observation_table import read_observations, store_rows
from stratus.sources.tables import read_table
from stratus.sources.topic import read_record_files
from stratus.streaming.ingest import QUARANTINE
from tests.compare import normalised
from tests.conftest import data_dir


def split_source(spark, scratch, folder):
    """The topic table as one non-empty file per topic partition, written one after another.

    The file stream then runs one micro-batch per topic partition, in a fixed order.
    """
    path = f"{scratch}/source"
    records = read_table(spark, data_dir(folder), "weather_messages")
    for (part,) in sorted(records.select("partition").distinct().collect()):
        records.where(records["partition"] == part).coalesce(1).write.mode("append").parquet(path)
    return path


def expected(spark, folder):
    return normalised(ingest.ingest_observations(
        read_table(spark, data_dir(folder), "weather_messages")).collect())


def stored(spark, table):
    return normalised(read_observations(spark, table).collect())


def stream(spark, source):
    return read_record_files(spark, source, stream=True, max_files_per_trigger=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch(spark, scratch, folder):
    config = ingest_config(f"{scratch}/ingest")
    run_ingest(stream(spark, split_source(spark, scratch, folder)), config)
    assert stored(spark, config.table) == expected(spark, folder)
    counts = spark.read.parquet(config.batch_counts).collect()
    assert sum(r.rows for r in counts) == sum(expected(spark, folder).values())
    assert sorted(r.batch_id for r in counts) == list(range(len(counts)))


def test_restart_after_a_partial_write_stores_rows_once(spark, scratch):
    source = split_source(spark, scratch, "sf0.001")
    config = ingest_config(f"{scratch}/ingest")
    failed = {2}

    def crash_inside_batch_two(rows, table, batch):
        if batch.endswith("2") and failed:
            failed.clear()
            store_rows(rows.limit(2), table, batch)
            raise RuntimeError("executor lost during the write")
        store_rows(rows, table, batch)

    with pytest.raises(Exception):
        run_ingest(stream(spark, source), config, writer=crash_inside_batch_two)
    run_ingest(stream(spark, source), config)
    assert stored(spark, config.table) == expected(spark, "sf0.001")
    ids = sorted(r.batch_id for r in spark.read.parquet(config.batch_counts).collect())
    assert ids == list(range(len(ids)))


def test_quarantine_keeps_the_stream_going(spark, scratch):
    source = split_source(spark, scratch, "sf0.001")
    config = ingest_config(f"{scratch}/ingest", error_policy=QUARANTINE)

    def fail_batch_one(rows, table, batch):
        if batch.endswith("-000000000001"):
            raise RuntimeError("table unavailable")
        store_rows(rows, table, batch)

    run_ingest(stream(spark, source), config, writer=fail_batch_one)
    held = spark.read.parquet(config.quarantine)
    assert {r.batch_id for r in held.select("batch_id").distinct().collect()} == {1}
    assert held.where("error like '%table unavailable%'").count() == held.count() > 0
    both = stored(spark, config.table) + normalised(
        held.select(*read_observations(spark, config.table).columns).collect())
    assert both == expected(spark, "sf0.001")


def test_copies_in_different_batches_are_stored_once(spark, scratch):
    source = split_source(spark, scratch, "sf0.001")
    # The first file's records are delivered again, in batches of their own.
    records = read_table(spark, data_dir("sf0.001"), "weather_messages")
    records.where("partition = 0").coalesce(1).write.mode("append").parquet(source)
    config = ingest_config(f"{scratch}/ingest", preview=False)
    run_ingest(stream(spark, source), config)
    assert stored(spark, config.table) == expected(spark, "sf0.001")


def test_a_partly_stored_batch_is_quarantined_whole(spark, scratch):
    config = ingest_config(f"{scratch}/ingest", error_policy=QUARANTINE, preview=False)

    def fail_after_writing(rows, table, batch):
        if batch.endswith("-000000000002"):
            rows = rows.limit(3)  # part of the batch, then the failure
        store_rows(rows, table, batch)
        if batch[-1] in "12":
            raise RuntimeError("connection lost after the write")

    run_ingest(stream(spark, split_source(spark, scratch, "sf0.001")), config, writer=fail_after_writing)
    held = spark.read.parquet(config.quarantine)
    batches = {r.batch_id: r.rows for r in spark.read.parquet(config.batch_counts).collect()}
    assert {r.batch_id: r["count"] for r in held.groupBy("batch_id").count().collect()} == {i: batches[i] for i in (1, 2)}
    held = held.select(*read_observations(spark, config.table).columns)
    assert stored(spark, config.table) + normalised(held.collect()) == expected(spark, "sf0.001")


def test_raise_policy_stops_the_query(spark, scratch):
    config = ingest_config(f"{scratch}/ingest")

    def always_fail(rows, table, batch):
        raise RuntimeError("table unavailable")

    with pytest.raises(Exception, match="table unavailable"):
        run_ingest(stream(spark, split_source(spark, scratch, "sf0.001")), config, writer=always_fail)


def test_preview_rows_are_stored_rows(spark, scratch):
    config = ingest_config(f"{scratch}/ingest")
    run_ingest(stream(spark, split_source(spark, scratch, "sf0.001")), config)
    table = stored(spark, config.table)
    preview = spark.read.parquet(config.preview)
    counts = {r.batch_id: r.rows for r in spark.read.parquet(config.batch_counts).collect()}
    for batch_id, n in counts.items():
        rows = preview.where(f"batch_id = {batch_id}").drop("batch_id").collect()
        assert len(rows) == min(5, n)
    cols = read_observations(spark, config.table).columns
    assert all(table[row] > 0 for row in normalised(preview.select(*cols).collect()))


def test_ordered_preview_is_the_same_in_every_run(spark, scratch):
    from stratus.plans import stream_jobs
    first, again = (stream_jobs.batch_preview(spark, data_dir("odd"), f"{scratch}/{n}", in_order=True).collect() for n in "ab")
    assert len(first) == 5 and normalised(first) == normalised(again)
    rows = ingest.first_observations(read_table(spark, data_dir("odd"), "weather_messages"), 5)
    assert normalised(r[1:] for r in first) == normalised(rows.collect())
