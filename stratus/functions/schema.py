"""Message and observation schemas.

The message schema is the declared shape of one API answer. Every field is
nullable. Keys that are not declared are ignored when a message is parsed,
and a value that does not fit its declared type nulls only that field.
"""

from __future__ import annotations

from pyspark.sql import types as T

CONDITION_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("weather", T.ArrayType(CONDITION_TYPE)),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
    ])),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.IntegerType()),
    ])),
    T.StructField("clouds", T.StructType([
        T.StructField("all", T.IntegerType()),
    ])),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([
        T.StructField("type", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.IntegerType()),
])

# Only the weather array, for jobs that need nothing else of a message.
CONDITIONS_ONLY_SCHEMA = T.StructType([T.StructField("weather", T.ArrayType(CONDITION_TYPE))])

# Reading columns of the observation table and the message path each comes
# from, in table order. Paths marked as epochs hold whole seconds since 1970.
READING_PATHS = [
    ("city", "name"),
    ("longitude", "coord.lon"),
    ("latitude", "coord.lat"),
    ("temperature", "main.temp"),
    ("feels_like", "main.feels_like"),
    ("temp_min", "main.temp_min"),
    ("temp_max", "main.temp_max"),
    ("pressure", "main.pressure"),
    ("humidity", "main.humidity"),
    ("visibility", "visibility"),
    ("wind_speed", "wind.speed"),
    ("wind_direction", "wind.deg"),
    ("cloudiness", "clouds.all"),
    ("timestamp", "dt"),
    ("sunrise", "sys.sunrise"),
    ("sunset", "sys.sunset"),
    ("country", "sys.country"),
]
EPOCH_COLUMNS = ("timestamp", "sunrise", "sunset")

# Condition columns and the field of a weather element each comes from.
CONDITION_PATHS = [
    ("weather_main", "main"),
    ("weather_description", "description"),
    ("weather_icon", "icon"),
]

READING_COLUMNS = [name for name, _ in READING_PATHS]
CONDITION_COLUMNS = [name for name, _ in CONDITION_PATHS]
DERIVED_COLUMNS = ["comfort_index", "daylight_hours"]
OBSERVATION_COLUMNS = READING_COLUMNS + CONDITION_COLUMNS + DERIVED_COLUMNS

OBSERVATION_DDL = (
    "city string, longitude double, latitude double, temperature double, feels_like double, "
    "temp_min double, temp_max double, pressure int, humidity int, visibility int, "
    "wind_speed double, wind_direction int, cloudiness int, timestamp timestamp, "
    "sunrise timestamp, sunset timestamp, country string, weather_main string, "
    "weather_description string, weather_icon string, comfort_index string, daylight_hours double"
)
_DDL_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "timestamp": T.TimestampType(), "binary": T.BinaryType(),
    "boolean": T.BooleanType(), "date": T.DateType(),
}


def schema_from_ddl(ddl: str) -> T.StructType:
    """A flat ``name type, ...`` list as a StructType, without a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _DDL_TYPES[type_name]))
    return T.StructType(fields)


OBSERVATION_SCHEMA = schema_from_ddl(OBSERVATION_DDL)

# Raw topic records as a message source delivers them.
RECORD_KEY = ("topic", "partition", "offset")
RECORD_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "timestamp_type int, key binary, value binary"
)
RECORD_SCHEMA = schema_from_ddl(RECORD_DDL)
