"""Streaming ingest of the message topic into the observation table.

Each micro-batch is parsed and exploded by the same transforms as the batch
ingest and added to the table as a batch of its own, named by the batch id.
Spark's checkpoint records the source offsets and the committed batches; a
batch that was cut off by a stop or a failure runs again under the same id
after a restart. Its rows become visible only when all are stored, so every
record's rows are stored once, and a failed batch leaves none behind.

Copies of a record delivered twice share its key. Within a micro-batch they
are merged; across batches, records whose offsets an earlier batch has seen
are left out. A Kafka source reads each offset once per query and needs neither.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions.schema import OBSERVATION_DDL, RECORD_KEY
from stratus.operators.ingest import first_observations, ingest_observations, observations, traced_observations
from stratus.sources.observation_table import finish_batch, is_finished, read_batch, store_rows
from stratus.sources.parquet import read_partition
from stratus.sources.tables import as_observations
from stratus.streaming.offsets import unseen_records

RAISE, QUARANTINE = "raise", "quarantine"
# Run length of a continuous ingest when none is given, in seconds.
RUN_LENGTH_S = 12 * 3600
# Quarantined rows, counts and previews, as read back from the folders of all batches.
HELD_DDL = f"{OBSERVATION_DDL}, error string, batch_id bigint"
COUNTS_DDL = "batch_id bigint, rows bigint"
PREVIEW_DDL = f"batch_id bigint, {OBSERVATION_DDL}"


@dataclass
class IngestStreamConfig:
    """Where a streaming ingest writes, and how it treats failures.

    table: observation table, one partition per batch.
    checkpoint: the query's checkpoint folder; reuse it to resume.
    error_policy: ``raise`` stops the query at the first failed write;
        ``quarantine`` saves the failed batch whole and goes on.
    quarantine: table of failed batches, one folder each, with batch_id and error text.
    batch_counts: table of (batch_id, rows), one row per micro-batch.
    preview: table of up to ``preview_rows`` stored rows per batch.
    preview_in_order: preview the first rows by partition, offset and
        position, the same in every run, at the cost of a second parse.
    dedupe_key: columns that identify a record; copies within a batch are
        dropped. None for sources whose every row is its own record.
    seen_offsets: where the offsets seen so far are kept; with it, copies in
        later batches are dropped too.
    trace: store each row's topic partition, offset and position with it.
    batch_prefix: prefix of the batch ids in the table, one per query.
    """

    table: str
    checkpoint: str
    error_policy: str = RAISE
    quarantine: str | None = None
    batch_counts: str | None = None
    preview: str | None = None
    preview_rows: int = 5
    preview_in_order: bool = False
    dedupe_key: tuple | None = RECORD_KEY
    seen_offsets: str | None = None
    trace: bool = False
    batch_prefix: str = "stream"


def batch_name(prefix: str, batch_id: int) -> str:
    """Partition value of micro-batch ``batch_id`` in the observation table."""
    return f"{prefix}-{batch_id:012d}"


def batch_handler(config: IngestStreamConfig, writer: Callable[[DataFrame, str, str], int | None] = store_rows):
    """The foreachBatch function of the ingest: write, count, preview, quarantine.

    ``writer`` stores the data files of a batch. Whatever it stored before a
    failure stays invisible, and a quarantined batch has its rows in the quarantine alone.
    A writer to another kind of table returns the number of rows it has made visible there.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = batch_name(config.batch_prefix, batch_id)
        if config.dedupe_key and config.seen_offsets:
            batch_df = unseen_records(batch_df, config.seen_offsets, batch_id)
        if config.trace:
            rows = traced_observations(batch_df)
        else:
            rows = ingest_observations(batch_df, config.dedupe_key) if config.dedupe_key else observations(batch_df)
        held_path = f"{config.quarantine}/batch_id={batch_id}" if config.quarantine and config.error_policy == QUARANTINE else None
        held = read_partition(spark, held_path, HELD_DDL) if held_path else None
        # A batch that was going to the quarantine before a restart goes there again.
        error = None if held is None else (held.select("error").first() or ["stopped before its rows were quarantined"])[0]
        if is_finished(spark, config.table, batch):
            error, produced = None, read_batch(spark, config.table, batch).count()
        elif error is None:
            try:
                produced = writer(rows, config.table, batch)
                if produced is None:
                    produced = finish_batch(spark, config.table, batch)
            except Exception as err:
                if not held_path:
                    raise
                error = str(err)
        if error is not None:
            as_observations(rows).withColumn("error", F.lit(error)).write.mode("overwrite").parquet(held_path)
            produced = read_partition(spark, held_path, HELD_DDL).count()
        if config.batch_counts:
            counts = spark.createDataFrame([(produced,)], "rows bigint")
            counts.write.mode("overwrite").parquet(f"{config.batch_counts}/batch_id={batch_id}")
        if config.preview and config.preview_rows > 0 and produced and error is None:
            sample = (first_observations(batch_df, config.preview_rows) if config.preview_in_order
                      else read_batch(spark, config.table, batch).limit(config.preview_rows))
            sample.write.mode("overwrite").parquet(f"{config.preview}/batch_id={batch_id}")

    return handle


def start_ingest_stream(records: DataFrame, config: IngestStreamConfig, available_now: bool = True,
                        processing_time: str | None = None,
                        writer: Callable[[DataFrame, str, str], int | None] = store_rows,
                        query_name: str | None = None) -> StreamingQuery:
    """Starts the ingest over a stream of topic records.

    ``available_now`` drains what the source holds and stops; otherwise the
    query runs on ``processing_time`` triggers until stopped.
    """
    writer_stream = (records.writeStream.outputMode("append")
                     .option("checkpointLocation", config.checkpoint)
                     .foreachBatch(batch_handler(config, writer)))
    if query_name:
        writer_stream = writer_stream.queryName(query_name)
    if available_now:
        writer_stream = writer_stream.trigger(availableNow=True)
    elif processing_time:
        writer_stream = writer_stream.trigger(processingTime=processing_time)
    return writer_stream.start()


def run_for(query: StreamingQuery, seconds: float | None = None) -> bool:
    """Waits until the query ends, at most ``seconds`` if given, and re-raises its failure.

    A query that is still running then is stopped. Returns whether it ended by
    itself: for a query that drains its source, whether the source was drained.
    """
    if seconds is None:
        query.awaitTermination()
        ended = True
    else:
        ended = query.awaitTermination(seconds)
    if not ended:
        query.stop()
    failure = query.exception()
    if failure is not None:
        raise failure
    return ended
