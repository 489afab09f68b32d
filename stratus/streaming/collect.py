"""Streaming collector: API answers, as they arrive, to topic records and error rows.

Every micro-batch writes its answers and error rows as partitions named by
the batch id, so a batch rerun after a restart replaces its own output, and
hands its records to a topic sink. The sink for files publishes a batch once:
each payload reaches the topic once, and no round is skipped or repeated.
Failures are rows, never a reason to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import collect
from stratus.sources.parquet import read_partition, replace_partitions
from stratus.sources.topic import TopicSink, file_sink

# Every answer's row as ``answers`` and ``fetch_failures`` hold it.
ANSWERS_DDL = ("response_id bigint, location_id bigint, city string, country string, fetched_at timestamp, published boolean, "
               "payload string, error string, batch_id bigint")


def collect_batch_handler(locations: DataFrame, output: str, topic: str = collect.MESSAGE_TOPIC,
                          sink: TopicSink | None = None):
    """foreachBatch function: one collect step per micro-batch of answers, published to ``sink`` (default: ``output/topic``)."""
    publish = sink or file_sink(f"{output}/topic")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint")
        rows = collect.collect_messages(batch_df, locations)
        replace_partitions(rows.withColumn("batch_id", tag), f"{output}/answers", ["batch_id"])
        stored = read_partition(batch_df.sparkSession, f"{output}/answers/batch_id={batch_id}", rows.schema)
        if stored is None:  # a batch without answers
            return
        failures = stored.where(~F.col("published")).withColumn("batch_id", tag)
        replace_partitions(failures, f"{output}/fetch_failures", ["batch_id"])
        publish(collect.topic_records(stored.where("published"), topic, "location_id", F.col("fetched_at").alias("timestamp")), batch_id)

    return handle


def start_collect_stream(answers: DataFrame, locations: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         sink: TopicSink | None = None) -> StreamingQuery:
    """Starts the collector over a stream of API answers."""
    writer = (answers.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(collect_batch_handler(locations, output, sink=sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
