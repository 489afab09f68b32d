"""The stored tables of a warehouse folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.schema import OBSERVATION_SCHEMA

LOCATIONS = "locations"
API_RESPONSES = "api_responses"
WEATHER_MESSAGES = "weather_messages"
WEATHER_DATA = "weather_data"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Location of table ``name`` as a file-stream source path.

    A file stream needs a folder or a glob, so the last letter is written as
    a one-letter class: it matches the table's file or folder and nothing else.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def as_observations(df: DataFrame) -> DataFrame:
    """The 22 observation columns in table order, with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])
