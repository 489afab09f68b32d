"""The live collector: poll every active location once per round and publish the answers.

Rounds come from the polling-round source, one per micro-batch. A micro-batch
plans its round against the active locations, fetches the answers on the
executors and lands them under its batch id before anything is published.
A polled answer cannot be fetched again, so a batch that runs again after
a restart reuses its landed answers instead of calling the API a second
time; publishing then replaces the batch's own topic and error partitions.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.collect import POLL_PAUSE_S, RUN_LENGTH_S, location_query
from stratus.sources.http import Fetch, fetch_answers
from stratus.sources.parquet import read_partition, replace_partitions
from stratus.sources.poll_source import round_stream, total_rounds
from stratus.sources.topic import TopicSink
from stratus.streaming.collect import collect_batch_handler

LANDED_DDL = ("response_id bigint, location_id bigint, round_no int, requested_at timestamp, status int, body string, "
              "error string, elapsed_ms int")


def landed_answers(spark, output: str, batch_id: int) -> DataFrame | None:
    """The answers batch ``batch_id`` landed earlier, or None."""
    return read_partition(spark, f"{output}/answers_landed/batch_id={batch_id}", LANDED_DDL)


def poll_batch_handler(locations: DataFrame, fetch: Fetch, output: str,
                       max_parallel_requests: int | None = None, sink: TopicSink | None = None):
    """foreachBatch function of the live collector."""
    publish = collect_batch_handler(locations, output, sink=sink)

    def handle(rounds: DataFrame, batch_id: int) -> None:
        spark = rounds.sparkSession
        answers = landed_answers(spark, output, batch_id)
        if answers is None:
            # One number per micro-batch.
            due = rounds.select("round_no", F.unix_seconds("scheduled_at").alias("at")).collect()
            if not due:
                return
            planned = locations.where(F.col("active")).select(
                "location_id", location_query().alias("query"),
                F.explode(F.array(*[F.struct(F.lit(r["round_no"]).alias("round_no"), F.lit(r["at"]).cast("bigint").alias("at")) for r in due])).alias("due"))
            # Unique over all runs, and consecutive within a round.
            planned = planned.select((F.shiftleft("due.at", 32) + F.col("location_id")).alias("response_id"),
                                     "due.round_no", "location_id", "query")
            fetched = fetch_answers(planned, fetch, max_parallel_requests)
            replace_partitions(fetched.withColumn("batch_id", F.lit(batch_id)),
                               f"{output}/answers_landed", ["batch_id"])
            answers = landed_answers(spark, output, batch_id)
        if answers is not None:  # none without an active location
            publish(answers, batch_id)

    return handle


def start_poll_stream(spark, locations: DataFrame, fetch: Fetch, output: str, checkpoint: str, start,
                      pause_s: int = POLL_PAUSE_S, run_length_s: int = RUN_LENGTH_S, speedup: float = 1.0,
                      anchor_s: float | None = None, max_parallel_requests: int | None = None,
                      sink: TopicSink | None = None) -> StreamingQuery:
    """Starts polling, one round per micro-batch. Triggers are shorter than the pause, so that overdue rounds catch up."""
    rounds = round_stream(spark, start, pause_s, run_length_s, speedup, anchor_s)
    trigger_s = max(pause_s / speedup / 10, 0.1)
    return (rounds.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(poll_batch_handler(locations, fetch, output, max_parallel_requests, sink))
            .trigger(processingTime=f"{trigger_s} seconds").start())


_ROUND_OFFSET = re.compile(r"""["']?round["']?\s*[:=]\s*(\d+)""")


def rounds_done(query: StreamingQuery) -> int:
    """Rounds the query has processed, read from the end offset of its last progress report."""
    progress = query.lastProgress
    if not progress or not progress.get("sources"):
        return 0
    found = _ROUND_OFFSET.search(str(progress["sources"][0].get("endOffset")))
    return int(found.group(1)) if found else 0


def run_poll(query: StreamingQuery, pause_s: int = POLL_PAUSE_S, run_length_s: int = RUN_LENGTH_S,
             timeout_s: float | None = None, stop_after_rounds: int | None = None) -> int:
    """Waits until every round of the run (or ``stop_after_rounds``) is processed, then stops."""
    target = stop_after_rounds or total_rounds(pause_s, run_length_s)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while query.isActive and rounds_done(query) < target:
        if deadline is not None and time.monotonic() > deadline:
            break
        time.sleep(0.2)
    done = rounds_done(query)
    query.stop()
    failure = query.exception()
    if failure is not None:
        raise failure
    return done
