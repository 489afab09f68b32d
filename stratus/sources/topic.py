"""The message topic, read and written through Kafka or as Parquet records.

Both forms carry the columns of a Kafka record: topic, partition, offset,
timestamp, timestamp_type, key and value. The Parquet form stands in for the
broker where none is reachable and serves replays of landed records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.schema import RECORD_SCHEMA
from stratus.sources.parquet import create_table, read_partition, replace_partitions

# Publishes the records of one micro-batch, given with its id.
TopicSink = Callable[[DataFrame, int], None]
# Records as a collector stores them, one folder per micro-batch.
PUBLISHED_DDL = ("response_id bigint, topic string, key binary, value binary, location_id bigint, timestamp timestamp, "
                 "batch_id bigint")

# Header that names the API response a record carries.
RESPONSE_HEADER = "response-id"
EARLIEST, LATEST = "earliest", "latest"


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = EARLIEST,
               stream: bool = False, max_offsets_per_trigger: int | None = None, headers: bool = False) -> DataFrame:
    """Records of a Kafka topic from ``starting``, with their ``headers`` if asked; needs the Spark Kafka connector."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting)
              .option("includeHeaders", str(headers).lower()))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_record_files(spark: SparkSession, path: str, starting: str = EARLIEST, stream: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Records stored as Parquet at ``path``, as a batch or as a stream of new files.

    A batch read from ``latest`` returns no record, since nothing is added
    after it starts. A stream from ``latest`` needs a broker.
    """
    if not stream:
        records = spark.read.schema(RECORD_SCHEMA).parquet(path)
        return records.limit(0) if starting == LATEST else records
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if starting == LATEST:
        raise ValueError("a stream from the latest offsets needs a Kafka source")
    return reader.parquet(path)


def response_headers(response_id: Column) -> Column:
    """The headers of a record that carries this API response."""
    return F.array(F.struct(F.lit(RESPONSE_HEADER).alias("key"), response_id.cast("string").cast("binary").alias("value")))


def by_response(records: DataFrame) -> DataFrame:
    """Records with ``headers`` as topic records that are known by the response they carry.

    A response published twice is then one record delivered twice, however far
    apart the copies lie, and the ingest stores it once. Its id stands as offset in a
    partition of its own. Records without the header keep their place in the topic.
    """
    header = F.filter("headers", lambda h: h["key"] == RESPONSE_HEADER)
    response = F.get(header, F.lit(0))["value"].cast("string").cast("bigint")
    return records.withColumns({"partition": F.when(response.isNull(), F.col("partition")).otherwise(-1),
                                "offset": F.coalesce(response, "offset")}).drop("headers")


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publishes ``key`` and ``value`` of each record to a Kafka topic, with a header for its ``response_id`` if it has one."""
    headers = [response_headers(F.col("response_id")).alias("headers")] if "response_id" in records.columns else []
    (records.select("key", "value", *headers).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def kafka_sink(servers: str, topic: str) -> TopicSink:
    """A sink that publishes to a Kafka topic.

    A batch that runs again after a failure is published again; ``by_response`` lets the reader tell the copies.
    """
    return lambda records, batch_id: write_kafka(records, servers, topic)


def file_sink(path: str) -> TopicSink:
    """A sink that stores each batch once: its folder appears whole, and a batch that has one is left as it is."""

    def publish(records: DataFrame, batch_id: int) -> None:
        if read_partition(records.sparkSession, f"{path}/batch_id={batch_id}", records.schema) is None:
            replace_partitions(records.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])

    return publish


def read_published(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the records that ``file_sink`` stores at ``path``, in the shape of topic records.

    They are known by the response they carry. The reader may start before the sink.
    """
    create_table(spark, path, PUBLISHED_DDL, ["batch_id"])
    reader = spark.readStream.schema(PUBLISHED_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return by_response(reader.parquet(path).select(
        "topic", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "timestamp", F.lit(0).alias("timestamp_type"),
        "key", "value", response_headers(F.col("response_id")).alias("headers")))


def write_record_files(records: DataFrame, path: str) -> None:
    """Appends records to the Parquet form of the topic."""
    records.write.mode("append").parquet(path)
