"""Ranges of a parallel table read and the statements of a batch write; no database is started."""

from __future__ import annotations

from stratus.sources.jdbc import move_statements, range_predicates
from stratus.sources.tables import read_table
from tests.conftest import data_dir


def test_ranges_hold_every_row_once_and_similar_counts(spark):
    rows = read_table(spark, data_dir("sf0.001"), "weather_data").selectExpr("humidity").cache()
    parts = rows.where("humidity is not null").selectExpr("humidity", "ntile(4) over (order by humidity) as part")
    cuts = [str(r.cut) for r in parts.groupBy("part").agg({"humidity": "max"}).toDF("part", "cut").orderBy("part").collect()]
    counts = [rows.where(p).count() for p in range_predicates("humidity", cuts)]
    assert len(counts) == 4 and sum(counts) == rows.count() and max(counts) < 1.6 * min(counts)


def test_ranges_of_few_values():
    assert range_predicates("t", []) == range_predicates("t", ["5"]) == ["1 = 1"]
    assert range_predicates("t", ["5", "5", "5", "9"]) == ["t <= '5' OR t IS NULL", "t > '5'"]


def test_a_batch_is_replaced_before_its_rows_move_over():
    (delete, gone), (insert, moved) = move_statements("obs", "obs_staging", "batch", "b1")
    assert delete.startswith("DELETE FROM obs WHERE") and insert.startswith('INSERT INTO obs ("city"') and gone == moved == ["b1"]
