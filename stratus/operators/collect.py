"""Polling plans and API answers to topic messages.

An API answer is published whenever its body is a JSON object, whatever the
HTTP status, stamped with the fetch time as top-level key ``timestamp``. A
request that raised, or a body of any other shape, becomes an error row
instead. API keys never reach an output: ``appid`` values are masked in
error texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.json import encode_utf8, is_json_object, one_object, with_top_level_key
from stratus.functions.masking import mask_api_key
from stratus.functions.time import to_instant

# Topic that carries the stamped answers.
MESSAGE_TOPIC = "new_weather_data"
# Top-level key that carries the fetch time in whole epoch seconds.
FETCH_TIME_KEY = "timestamp"
# Error text of an answer whose body is not a JSON object.
NOT_OBJECT_ERROR = "not a JSON object"
# Failure reasons.
RAISED, NOT_OBJECT = "raised", "not_object"
# Pause between polling rounds and length of a polling run, in seconds.
POLL_PAUSE_S = 300
RUN_LENGTH_S = 12 * 3600


def location_query(city: Column | str = "city", country: Column | str = "country") -> Column:
    """The request key ``city,country`` as stored; a null part is left out, both null give null."""
    city = F.col(city) if isinstance(city, str) else city
    country = F.col(country) if isinstance(country, str) else country
    return F.when(city.isNull() & country.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(",", city, country))


def fetch_time(requested_at: str = "requested_at") -> Column:
    """The request time truncated to whole seconds."""
    return F.date_trunc("second", F.col(requested_at))


def with_location(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Answers with the city and country of their location; unknown ids give nulls.

    The locations table is a dimension: the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides
    otherwise, where adaptive execution splits a hot location's partition.
    """
    places = locations.select(F.col("location_id").alias("_loc"), "city", "country")
    joined = responses.join(places, responses["location_id"] == places["_loc"], "left")
    return joined.drop("_loc")


def fetch_results(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Every answer with its location, request key, status, body, masked error and fetch time."""
    rows = with_location(responses, locations)
    return rows.select("response_id", "location_id", "city", "country",
                       location_query().alias("query"), "status", "body",
                       mask_api_key("error").alias("error"), "elapsed_ms",
                       fetch_time().alias("fetched_at"))


def is_usable(body: str = "body") -> Column:
    """True when the body is a JSON object, whatever the HTTP status."""
    return is_json_object(F.col(body))


_ELEMENTS = T.StructType([T.StructField("weather", T.ArrayType(T.StringType()))])


def has_conditions(body: Column) -> Column:
    """True when the body is a JSON object whose weather is an array with elements."""
    return F.coalesce(F.size(one_object(body, _ELEMENTS)[0]["weather"]) > 0, F.lit(False))


def fetch_failures(responses: DataFrame) -> DataFrame:
    """One row per request that raised or whose body is not a JSON object."""
    raised = F.col("status").isNull()
    failed = responses.where(raised | ~is_usable())
    return failed.select("response_id", "location_id", "status",
                         F.when(raised, F.lit(RAISED)).otherwise(F.lit(NOT_OBJECT)).alias("reason"),
                         F.when(raised, mask_api_key("error")).alias("error"))


def stamp_payload(body: str = "body", requested_at: str = "requested_at") -> Column:
    """The body with the fetch time in whole epoch seconds as top-level ``timestamp``."""
    return with_top_level_key(F.col(body), FETCH_TIME_KEY, F.unix_seconds(F.col(requested_at)))


def stamped_payloads(responses: DataFrame) -> DataFrame:
    """The stamped payload of every answer whose body is a JSON object."""
    return responses.where(is_usable()).select("response_id", stamp_payload().alias("payload"))


def collect_messages(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Every answer as a published payload or an error row, with its location and fetch time."""
    rows = with_location(responses, locations)
    published = F.col("status").isNotNull() & is_usable()
    error = (F.when(published, F.lit(None).cast("string"))
             .when(F.col("status").isNull(), mask_api_key("error"))
             .otherwise(F.lit(NOT_OBJECT_ERROR)))
    return rows.select("response_id", "location_id", "city", "country",
                       fetch_time().alias("fetched_at"), published.alias("published"),
                       F.when(published, stamp_payload()).alias("payload"), error.alias("error"))


def topic_records(payloads: DataFrame, topic: str = MESSAGE_TOPIC, *more: Column | str) -> DataFrame:
    """Payloads as keyless topic records carrying UTF-8 JSON values, and ``more`` columns."""
    return payloads.select("response_id", F.lit(topic).alias("topic"),
                           F.lit(None).cast("binary").alias("key"),
                           encode_utf8(F.col("payload")).alias("value"), *more)


def poll_coverage(locations: DataFrame, responses: DataFrame, rounds: int) -> DataFrame:
    """Per active location: rounds 0 to ``rounds - 1`` answered, failed and missed, and the longest run of unanswered ones.

    A round is answered if any of its responses carries weather conditions, and missed without a response.
    """
    usable = F.col("status").isNotNull() & has_conditions(F.col("body"))
    tried = (responses.where(F.col("round_no").between(0, rounds - 1)).groupBy("location_id", "round_no")
             .agg(F.bool_or(usable).alias("answered")))
    # A location has one row per round at most.
    before = Window.partitionBy("location_id").orderBy("round_no").rowsBetween(Window.unboundedPreceding, -1)
    answered_round = F.when(F.col("answered"), F.col("round_no"))
    pause = answered_round - F.coalesce(F.last(answered_round, ignorenulls=True).over(before), F.lit(-1)) - 1
    found = (tried.withColumn("pause", pause).groupBy("location_id").agg(
        F.count_if("answered").alias("answered"), F.count_if(~F.col("answered")).alias("failed"),
        F.greatest(F.max("pause"), rounds - 1 - F.coalesce(F.max(answered_round), F.lit(-1))).alias("gap")))
    none = F.lit(0).cast("bigint")
    return locations.where("active").select("location_id").join(found, "location_id", "left").select(
        "location_id", F.coalesce("answered", none).alias("answered"), F.coalesce("failed", none).alias("failed"),
        (rounds - F.coalesce("answered", none) - F.coalesce("failed", none)).alias("missed"),
        F.coalesce("gap", F.lit(rounds)).cast("bigint").alias("longest_gap"))


def poll_plan(locations: DataFrame, start, pause_s: int = POLL_PAUSE_S,
              run_length_s: int = RUN_LENGTH_S) -> DataFrame:
    """Every active location once per round, a round every ``pause_s`` seconds.

    Rounds r = 0, 1, ... while r * pause_s < run_length_s. Each location row
    generates its own rounds, so the plan needs no join and no shuffle.
    """
    start_s = int(to_instant(start).timestamp())
    rounds = -(-run_length_s // pause_s)
    active = locations.where(F.col("active"))
    planned = active.select("location_id", location_query().alias("query"),
                            F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round_no"))
    return planned.select(F.col("round_no").cast("int").alias("round_no"), "location_id", "query",
                          F.timestamp_seconds(F.lit(start_s) + F.col("round_no") * pause_s).alias("scheduled_at"))
