"""Batches of the observation table are visible whole or not at all, also while they are merged."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.functions.schema import OBSERVATION_COLUMNS
from stratus.sources import observation_table as tables
from stratus.sources.tables import read_table
from stratus.streaming.offsets import BLOCK, SEEN_DDL, unseen_records
from tests.compare import normalised
from tests.conftest import data_dir

AS_OF = dt.date(2026, 3, 16)


def rows_of(df):
    return normalised(df.select(*OBSERVATION_COLUMNS).collect())


def filled(spark, table, batches=5):
    rows = read_table(spark, data_dir("sf0.001"), "weather_data")
    for number in range(batches):
        tables.write_batch(rows.where(f"pmod(hash(temperature, timestamp), {batches}) = {number}"), table, f"b{number}")
    return rows


def test_unfinished_and_repeated_batches(spark, scratch):
    rows = filled(spark, scratch)
    tables.write_batch(rows, scratch, "b1")  # delivered again
    tables.store_rows(rows, scratch, "b9")  # never finished
    assert rows_of(tables.read_observations(spark, scratch)) == rows_of(rows)
    assert tables.finish_batch(spark, scratch, "b9") == rows.count()
    assert rows_of(tables.read_observations(spark, scratch)) == rows_of(rows) + rows_of(rows)


def test_a_table_without_rows(spark, scratch):
    assert tables.read_observations_or_empty(spark, scratch + "/none").count() == 0
    tables.write_batch(read_table(spark, data_dir("sf0.001"), "weather_data").limit(0), scratch, "b0")
    assert tables.is_finished(spark, scratch, "b0")
    assert tables.read_observations(spark, scratch).columns == OBSERVATION_COLUMNS
    assert tables.read_observations(spark, scratch).count() == 0
    assert tables.compact_dates(spark, scratch, AS_OF).count() == 0


def test_compaction_keeps_rows_and_open_dates(spark, scratch, monkeypatch):
    rows = filled(spark, scratch)
    reader = tables.read_table_rows(spark, scratch)  # opened before the compaction
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables, "finish_batch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the switch")))
        tables.compact_dates(spark, scratch, AS_OF)
    assert rows_of(tables.read_observations(spark, scratch)) == rows_of(rows)
    report = {r.obs_date: r for r in tables.compact_dates(spark, scratch, AS_OF).collect()}
    counts = {r.d: r["count"] for r in rows.selectExpr("date(timestamp) as d").groupBy("d").count().collect()}
    assert {d: r.rows for d, r in report.items()} == {d: n for d, n in counts.items() if d is None or d < AS_OF}
    assert all(r.files_after == 1 <= r.files_before for r in report.values()) and max(r.files_before for r in report.values()) >= 5
    assert rows_of(tables.read_observations(spark, scratch)) == rows_of(reader) == rows_of(rows)
    again = tables.compact_dates(spark, scratch, AS_OF).collect()
    assert {(r.obs_date, r.rows, r.files_before, r.files_after) for r in again} == {(d, r.rows, 1, 1) for d, r in report.items()}
    tables.write_batch(rows.limit(7), scratch, "late")
    tables.compact_dates(spark, scratch, AS_OF)
    assert rows_of(tables.read_observations(spark, scratch)) == rows_of(rows) + rows_of(rows.limit(7))


def test_large_dates_keep_several_files(spark, scratch):
    rows = filled(spark, scratch)
    report = tables.compact_dates(spark, scratch, AS_OF, file_bytes=20_000).collect()
    assert all(r.files_after <= r.files_before for r in report) and any(1 < r.files_after < r.files_before for r in report)
    assert rows_of(tables.read_observations(spark, scratch)) == rows_of(rows)


def test_offsets_are_kept_as_ranges(spark, scratch):
    batches = [[1, 2, 3, 3, 70_000], [2, 4, 5, 70_001], [6, 10], [7, 8, 9, 1]]
    fresh = []
    for number, offsets in enumerate(batches + [batches[-1]]):
        number = min(number, len(batches) - 1)  # the last batch runs again
        records = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
        fresh.append(sorted(r.offset for r in unseen_records(records, scratch, number).collect()))
    assert fresh == [[1, 2, 3, 3, 70_000], [4, 5, 70_001], [6, 10], [7, 8, 9], [7, 8, 9]]
    ranges = spark.read.parquet(f"{scratch}/batch_id=3").collect()
    assert {(r["first"], r["last"]) for r in ranges} == {(1, 10), (70_000, 70_001)}


def test_offsets_with_gaps_are_held_against_their_own_block_only(spark, scratch):
    def batch(number, condition):
        records = spark.range(3 * BLOCK).where(condition).selectExpr("'t' as topic", "0 as partition", "id as offset")
        return [r.offset for r in unseen_records(records, scratch, number).orderBy("offset").collect()]

    assert batch(0, "id % 10 > 0") == [i for i in range(3 * BLOCK) if i % 10]
    assert batch(1, "true") == list(range(0, 3 * BLOCK, 10))
    ranges = {n: spark.read.parquet(f"{scratch}/batch_id={n}").collect() for n in (0, 1)}
    assert all(r["first"] // BLOCK == r["last"] // BLOCK for r in ranges[0])
    assert sorted((r["first"], r["last"]) for r in ranges[1]) == [(i * BLOCK, (i + 1) * BLOCK - 1) for i in range(3)]


def test_stored_ranges_may_span_blocks(spark, scratch):
    spark.createDataFrame([("t", 0, 5, 2 * BLOCK)], SEEN_DDL).write.parquet(f"{scratch}/batch_id=0")
    offsets = [4, 5, BLOCK, 2 * BLOCK, 2 * BLOCK + 1]
    records = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
    assert sorted(r.offset for r in unseen_records(records, scratch, 1).collect()) == [4, 2 * BLOCK + 1]
