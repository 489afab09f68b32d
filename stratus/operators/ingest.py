"""Topic records to observation rows.

A record's value is parsed once with the message schema, its 17 reading
columns are lifted out, and one row is made per element of its weather
array. Comfort tier and daylight hours are derived on the way. The same
functions run on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.derive import comfort_index, daylight_hours
from stratus.functions.json import decode_utf8, one_object, top_level_fields
from stratus.functions.schema import (
    CONDITION_PATHS, CONDITIONS_ONLY_SCHEMA, EPOCH_COLUMNS, MESSAGE_SCHEMA, OBSERVATION_COLUMNS,
    READING_COLUMNS, READING_PATHS, RECORD_KEY,
)
from stratus.functions.time import epoch_to_timestamp

# Status of a topic record, in the order the tests are tried.
NOT_JSON = "not_json"
ERROR_BODY = "error_body"
NO_CONDITIONS = "no_conditions"
STORED = "stored"
RECORD_STATUSES = (NOT_JSON, STORED, ERROR_BODY, NO_CONDITIONS)
# API status code of a successful answer, as a number or as text.
OK_CODE = "200"


def distinct_records(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Each record once.

    A record delivered twice arrives as identical rows sharing topic,
    partition and offset, so whole-row ``distinct`` keeps one of each; unlike
    a dedupe on the key alone it runs as a hash aggregate, with no sort.
    """
    return records.distinct()


def distinct_readings(rows: DataFrame) -> DataFrame:
    """Parsed records each once; their rows hold the record key, so only copies merge."""
    return rows.distinct()


def _field(message: Column, path: str) -> Column:
    col = message
    for part in path.split("."):
        col = col.getField(part)
    return col


def reading_columns(message: Column) -> list[Column]:
    """The 17 reading columns of a parsed message, epochs turned into timestamps."""
    cols = []
    for name, path in READING_PATHS:
        value = _field(message, path)
        if name in EPOCH_COLUMNS:
            value = epoch_to_timestamp(value)
        cols.append(value.alias(name))
    return cols


def parsed_fields(records: DataFrame, keep=(), value: str = "value") -> DataFrame:
    """``keep`` columns and the top-level message fields of every record that is a JSON object.

    Records whose value is not one JSON object (empty, cut off, an array,
    junk) give no row, even where the reader kept the fields it saw before
    the text broke off or where other text follows the object.

    The fields come out of a generator over the one parsed struct. Filters
    written after this step cannot be pushed below a generator's output, so
    the optimizer cannot copy the parse into them: each value is parsed once,
    whatever is filtered later.
    """
    return records.select(*keep, F.inline(one_object(decode_utf8(value), MESSAGE_SCHEMA)))


def readings(records: DataFrame, keep=(), value: str = "value", fields=()) -> DataFrame:
    """``keep`` columns, top-level message ``fields``, the 17 reading columns and the weather array of each JSON-object record."""
    parsed = parsed_fields(records, keep, value)
    message = F.struct(*[F.col(f"`{name}`") for name in parsed.columns if name not in keep])
    return parsed.select(*keep, *fields, *reading_columns(message), F.col("weather"))


def condition_count(weather: Column | str = "weather") -> Column:
    """Length of the weather array; 0 when it is missing, null or empty."""
    weather = F.col(weather) if isinstance(weather, str) else weather
    return F.when(weather.isNull(), F.lit(0)).otherwise(F.size(weather))


def record_readings(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """The readings of every distinct record, with its ``key``.

    Records are dealt to the tasks by their key before they are parsed. Parsing is the
    costly part, and a file of small compressed records is often read by one
    task. Copies of a record meet in the same task, so merging them takes no further shuffle.
    """
    dealt = records.select(*key, "value").repartition(*key)
    return distinct_readings(readings(dealt, keep=list(key)))


def explode_readings(rows: DataFrame, keep=()) -> DataFrame:
    """One row per weather element, with its 0-based position and condition columns.

    A missing, null or empty array gives no row; a null element gives a row
    with null condition columns.
    """
    exploded = rows.select(*keep, *READING_COLUMNS,
                           F.posexplode_outer("weather").alias("position", "_condition"))
    return exploded.where(F.col("position").isNotNull()).select(
        *keep, "position", *READING_COLUMNS,
        *[F.col("_condition").getField(field).alias(name) for name, field in CONDITION_PATHS])


def with_derived(rows: DataFrame) -> DataFrame:
    """Adds comfort_index and daylight_hours to rows that have the reading columns."""
    return rows.withColumns({"comfort_index": comfort_index(), "daylight_hours": daylight_hours()})


def observations(records: DataFrame, value: str = "value") -> DataFrame:
    """The 22-column observation rows of raw records, without deduplication.

    Works on a stream as well as on a batch; nothing is kept between rows.
    """
    return with_derived(explode_readings(readings(records, value=value))).select(*OBSERVATION_COLUMNS)


def ingest_observations(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Observation rows of every distinct record of a topic table.

    Equal bodies at different offsets stay separate records.
    """
    narrow = record_readings(records, key)
    return with_derived(explode_readings(narrow)).select(*OBSERVATION_COLUMNS)


def flatten_messages(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per distinct JSON-object record: its reading columns and condition count."""
    flat = record_readings(records, key)
    return flat.select("partition", "offset", *READING_COLUMNS, condition_count("weather").alias("n_conditions"))


def explode_conditions(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per distinct record and weather element, keyed by partition, offset, position."""
    narrow = record_readings(records, key)
    return explode_readings(narrow, keep=["partition", "offset"])


def traced_observations(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Observation rows of every distinct record, with the partition, offset and position each came from."""
    return with_derived(explode_conditions(records, key)).select("partition", "offset", "position", *OBSERVATION_COLUMNS)


def first_observations(records: DataFrame, n: int, key=RECORD_KEY) -> DataFrame:
    """The first ``n`` observation rows by partition, offset and position."""
    rows = explode_conditions(records, key).orderBy("partition", "offset", "position").limit(n)
    return with_derived(rows).select(*OBSERVATION_COLUMNS)


def comfort_rows(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Comfort tier of every observation row, keyed by partition, offset, position."""
    rows = explode_conditions(records, key)
    return rows.select("partition", "offset", "position", "temperature", "humidity",
                       "wind_speed", comfort_index().alias("comfort_index"))


def daylight_rows(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Sunrise, sunset and daylight hours of every distinct JSON-object record."""
    flat = flatten_messages(records, key)
    return flat.select("partition", "offset", "sunrise", "sunset",
                       daylight_hours().alias("daylight_hours"))


_STATUS_FIELDS = T.StructType([T.StructField("cod", T.StringType()), *CONDITIONS_ONLY_SCHEMA.fields])


def classify_records(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Status, observation row count and text of every distinct record.

    Tried in order: not a JSON object; stored, with one row per weather element,
    whatever the message's ``cod`` says; an error body, whose ``cod`` is present
    but neither the number 200 nor the text "200"; else a message without
    conditions. A ``cod`` given as JSON null is told from a missing one by a full
    key parse, done only for texts without conditions that mention ``"cod"``.
    """
    text = distinct_records(records, key).select("topic", "partition", "offset", decode_utf8("value").alias("value_text"))
    parsed = text.withColumn("_message", one_object("value_text", _STATUS_FIELDS)[0])
    cod = F.col("_message.cod")
    names_cod = F.when(F.col("value_text").contains('"cod"'), F.map_contains_key(top_level_fields("value_text"), "cod"))
    n = condition_count("_message.weather")
    status = (F.when(F.col("_message").isNull(), F.lit(NOT_JSON))
              .when(n > 0, F.lit(STORED))
              .when(cod != OK_CODE, F.lit(ERROR_BODY))
              .when(cod.isNull() & F.coalesce(names_cod, F.lit(False)), F.lit(ERROR_BODY))
              .otherwise(F.lit(NO_CONDITIONS)))
    return parsed.select("topic", "partition", "offset", status.alias("status"), n.cast("int").alias("rows"), "value_text")


def status_counts(classified: DataFrame) -> DataFrame:
    """Records and observation rows per record status."""
    return classified.groupBy("status").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("rows").cast("bigint")).alias("rows"))


def decoded_records(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Every distinct record with its value decoded as UTF-8 text."""
    return distinct_records(records, key).select(
        "topic", "partition", "offset", "timestamp", decode_utf8("value").alias("value_text"))


def fetch_times(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """City, observation time and fetch time of every distinct JSON-object record.

    The collector stamps the fetch time as top-level ``timestamp`` in whole
    epoch seconds; the observation table does not keep it.
    """
    stamped = T.StructType([T.StructField("name", T.StringType()), T.StructField("dt", T.LongType()),
                            T.StructField("timestamp", T.LongType())])
    text = distinct_records(records, key).select(decode_utf8("value").alias("_text"))
    parsed = text.select(F.inline(one_object("_text", stamped)))
    return parsed.select(F.col("name").alias("city"), epoch_to_timestamp(F.col("dt")).alias("timestamp"),
                         epoch_to_timestamp(F.col("timestamp")).alias("fetched_at"))
