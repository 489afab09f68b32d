"""Parsing, flattening, exploding and classifying single messages."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from stratus.operators import ingest

BASE = {
    "coord": {"lon": 151.25, "lat": -33.75},
    "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}],
    "base": "stations",
    "main": {"temp": 22.5, "feels_like": 22.0, "temp_min": 20.0, "temp_max": 24.0, "pressure": 1015,
             "humidity": 50},
    "visibility": 10000, "wind": {"speed": 3.5, "deg": 120}, "clouds": {"all": 5},
    "dt": 1705298400,
    "sys": {"type": 1, "id": 1, "country": "AU", "sunrise": 1705258800, "sunset": 1705310100},
    "timezone": 39600, "id": 1000, "name": "Sydney", "cod": 200,
    "timestamp": 1705298460,
}


def variant(**changes):
    msg = copy.deepcopy(BASE)
    for path, value in changes.items():
        parts = path.split("__")
        target = msg
        for part in parts[:-1]:
            target = target[part]
        if value is KeyError:
            target.pop(parts[-1])
        else:
            target[parts[-1]] = value
    return json.dumps(msg)


def records(spark, texts):
    rows = [("new_weather_data", 0, i, dt.datetime(2024, 1, 15, 6, 1), 0, None,
             None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "timestamp_type int, key binary, value binary")


def rows_of(spark, text):
    return ingest.ingest_observations(records(spark, [text])).collect()


def test_base_message(spark):
    (row,) = rows_of(spark, json.dumps(BASE))
    assert row.city == "Sydney" and row.country == "AU"
    assert row.timestamp == dt.datetime(2024, 1, 15, 6, 0)
    assert row.comfort_index == "Very Comfortable"
    assert row.daylight_hours == 14.25
    assert (row.weather_main, row.weather_description, row.weather_icon) == ("Clear", "clear sky", "01d")


def test_two_conditions_give_two_rows(spark):
    two = BASE["weather"] + [{"id": 701, "main": "Mist", "description": "mist", "icon": "50d"}]
    rows = rows_of(spark, variant(weather=two))
    assert len(rows) == 2
    assert [r.weather_main for r in rows] == ["Clear", "Mist"] or sorted(r.weather_main for r in rows) == ["Clear", "Mist"]
    assert rows[0].temperature == rows[1].temperature


@pytest.mark.parametrize("weather", [[], None, KeyError])
def test_missing_conditions_give_no_row(spark, weather):
    assert rows_of(spark, variant(weather=weather)) == []


def test_null_condition_gives_one_row(spark):
    (row,) = rows_of(spark, variant(weather=[None]))
    assert row.weather_main is None and row.weather_description is None and row.weather_icon is None


def test_missing_wind(spark):
    (row,) = rows_of(spark, variant(wind=KeyError))
    assert row.wind_speed is None and row.wind_direction is None
    assert row.comfort_index == "Less Comfortable"


def test_extra_keys_are_ignored(spark):
    msg = json.loads(json.dumps(BASE))
    msg["rain"] = {"1h": 0.5}
    assert len(rows_of(spark, json.dumps(msg))) == 1


def test_fractional_humidity_nulls_only_itself(spark):
    (row,) = rows_of(spark, variant(main__humidity=50.5))
    assert row.humidity is None and row.temperature == 22.5
    assert row.comfort_index == "Less Comfortable"


def test_quoted_temperature_is_null_and_bare_nan_is_nan(spark):
    (quoted,) = rows_of(spark, variant(main__temp="22.5"))
    assert quoted.temperature is None
    text = json.dumps(BASE).replace('"temp": 22.5', '"temp": NaN')
    (nan,) = rows_of(spark, text)
    assert nan.temperature != nan.temperature
    assert nan.comfort_index == "Less Comfortable"


def test_missing_sunset_and_swapped_daylight(spark):
    (missing,) = rows_of(spark, variant(sys__sunset=KeyError))
    assert missing.daylight_hours is None
    (swapped,) = rows_of(spark, variant(sys__sunrise=1705310100, sys__sunset=1705258800))
    assert swapped.daylight_hours == -14.25


def test_epoch_outside_timestamp_range_is_null(spark):
    (row,) = rows_of(spark, variant(dt=99999999999999999))
    assert row.timestamp is None


@pytest.mark.parametrize("text", ['{"cod": "404", "message": "city not found"}', "junk", "", "[]",
                                  '{"coord": {"lon": 1.5', "<html><body>502</body></html>", None])
def test_bad_values_give_no_row_and_no_error(spark, text):
    assert rows_of(spark, text) == []


def test_copies_count_once_and_equal_bodies_at_new_offsets_twice(spark):
    text = json.dumps(BASE)
    recs = records(spark, [text, text]).unionByName(records(spark, [text]))
    assert ingest.ingest_observations(recs).count() == 2


def test_classification(spark):
    texts = [json.dumps(BASE), '{"cod": "404", "message": "city not found"}', '{"cod": 429}', "junk", "",
             "[]", variant(weather=[]), variant(weather=None), variant(weather=[None]),
             variant(cod="200"), variant(weather="Clear"), '{"cod": null, "weather": []}',
             variant(cod="404"), variant(weather=[], cod=200), '{"weather": []}']
    got = {r.offset: (r.status, r.rows) for r in ingest.classify_records(records(spark, texts)).collect()}
    assert got == {0: ("stored", 1), 1: ("error_body", 0), 2: ("error_body", 0), 3: ("not_json", 0),
                   4: ("not_json", 0), 5: ("not_json", 0), 6: ("no_conditions", 0),
                   7: ("no_conditions", 0), 8: ("stored", 1), 9: ("stored", 1),
                   10: ("no_conditions", 0), 11: ("error_body", 0), 12: ("stored", 1), 13: ("no_conditions", 0),
                   14: ("no_conditions", 0)}
    assert sum(rows for _, rows in got.values()) == ingest.ingest_observations(records(spark, texts)).count()


def test_flatten_keeps_objects_without_conditions(spark):
    texts = [json.dumps(BASE), variant(weather=[]), "junk", '{"cod": "404", "message": "x"}']
    got = {r.offset: r.n_conditions for r in ingest.flatten_messages(records(spark, texts)).collect()}
    assert got == {0: 1, 1: 0, 3: 0}


def test_ingest_keeps_one_parse_and_no_shuffle_before_the_dedupe(spark):
    plan = ingest.observations(records(spark, [json.dumps(BASE)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    physical = ingest.observations(records(spark, [json.dumps(BASE)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical


def test_records_are_dealt_to_tasks_before_they_are_parsed(spark):
    for read in (ingest.ingest_observations, ingest.flatten_messages, ingest.explode_conditions):
        plan = read(records(spark, [json.dumps(BASE)]))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning(topic" in plan.partition("Generate inline")[2]
        assert plan.count("Exchange ") == 1


def test_later_filters_do_not_copy_the_parse(spark):
    from stratus.operators import report
    rows = ingest.ingest_observations(records(spark, [json.dumps(BASE)]))
    sliced = report.slice_rows(rows, "2024-01-16T12:00:00+00:00")
    plan = sliced._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert [r.city for r in sliced.collect()] == ["Sydney"]


def test_cut_off_text_gives_no_row_even_with_whole_conditions(spark):
    text = json.dumps(BASE)
    cut = text[:text.index('"wind"') + 20]
    assert rows_of(spark, cut) == []
    assert ingest.flatten_messages(records(spark, [cut])).count() == 0


@pytest.mark.parametrize("text", ['{"weather": [{"main": "Clear"}]} junk', "{'weather': [{'main': 'Clear'}]}", '{"a": 1}, {"a": 2}',
                                  '{"weather": {"main": "Clear"}}', '{"a": 1}]'])
def test_text_beside_an_object_is_rejected_everywhere(spark, text):
    """Made-up values that hold an object but are not one, or whose weather is no array."""
    records = spark.createDataFrame([("t", 0, 0, bytearray(text.encode()))], "topic string, partition int, offset bigint, value binary")
    assert ingest.ingest_observations(records).count() == 0
    row = ingest.classify_records(records).first()
    assert row.rows == 0 and row.status == ("no_conditions" if text.endswith("}}") else "not_json")
