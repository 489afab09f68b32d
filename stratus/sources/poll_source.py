"""Polling rounds as a streaming source.

Round r is due at start + r * pause, up to the run length. Every micro-batch
holds one round: after a delay, the overdue rounds follow in batches of their
own. The offset is the number of the next round, so a query restarted from its
checkpoint carries on there and never repeats or skips one. ``speedup``
compresses the schedule for trial runs.
"""

from __future__ import annotations

import math
import time
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from stratus.functions.time import to_instant

SOURCE_NAME = "stratus_poll_rounds"


class PollRoundsReader(SimpleDataSourceStreamReader):
    def __init__(self, options: dict):
        self.start_s = to_instant(options["start"]).timestamp()
        self.pause_s = float(options.get("pause_s", 300))
        self.rounds = int(math.ceil(float(options.get("run_length_s", 43200)) / self.pause_s))
        self.speedup = float(options.get("speedup", 1))
        self.anchor_s = float(options.get("anchor_s", self.start_s))

    def _due(self) -> int:
        elapsed = (time.time() - self.anchor_s) * self.speedup
        if elapsed < 0:
            return 0
        return min(self.rounds, int(elapsed // self.pause_s) + 1)

    def initialOffset(self) -> dict:
        return {"round": 0}

    def read(self, start: dict):
        """The next round if it is due, and the offset after it."""
        end = {"round": start["round"] + (start["round"] < self._due())}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter([(r, datetime.fromtimestamp(self.start_s + r * self.pause_s, tz=timezone.utc))
                     for r in range(start["round"], end["round"])])


class PollRoundsSource(DataSource):
    """Options: start (ISO instant), pause_s, run_length_s, speedup, anchor_s (wall clock of round 0)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "round_no int, scheduled_at timestamp"

    def simpleStreamReader(self, schema):
        return PollRoundsReader(self.options)


def round_stream(spark, start, pause_s: int = 300, run_length_s: int = 43200, speedup: float = 1.0,
                 anchor_s: float | None = None):
    """The stream of polling rounds: round_no and scheduled_at, one round per pause."""
    spark.dataSource.register(PollRoundsSource)
    reader = (spark.readStream.format(SOURCE_NAME).option("start", to_instant(start).isoformat())
              .option("pause_s", pause_s).option("run_length_s", run_length_s).option("speedup", speedup))
    if anchor_s is not None:
        reader = reader.option("anchor_s", anchor_s)
    return reader.load()


def total_rounds(pause_s: int = 300, run_length_s: int = 43200) -> int:
    """Rounds r with r * pause_s < run_length_s."""
    return int(math.ceil(run_length_s / pause_s))
