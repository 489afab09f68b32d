"""Which records a stream has seen, kept as ranges of offsets per topic partition.

Offsets of a partition follow each other, so the ranges are few beside the
records: one per block of offsets, and one more per gap that no record has filled yet.
No range crosses a block, so the records of a busy partition, and the ranges they are
held against, are dealt to many tasks. Each batch stores all ranges up
to and including its own and reads those of the batch before it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.sources.parquet import read_stored

SEEN_DDL = "topic string, partition int, first bigint, last bigint"
PARTITION = ["topic", "partition"]
BLOCK = 1 << 12  # offsets a block; a record is compared with the ranges of its own block only


def block_of(offset: str):
    """Number of the block that holds ``offset``."""
    return F.floor(F.col(offset) / BLOCK)


def in_blocks(ranges: DataFrame) -> DataFrame:
    """Ranges cut where a block ends, with their ``block``."""
    cut = ranges.withColumn("block", F.explode(F.sequence(block_of("first"), block_of("last"))))
    return cut.withColumns({"first": F.greatest("first", F.col("block") * BLOCK),
                            "last": F.least("last", F.col("block") * BLOCK + (BLOCK - 1))})


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (``first``, ``last``) that touch or overlap as one, within each block."""
    keys = [*PARTITION, "block"]
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    numbered = starts.withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def record_ranges(records: DataFrame) -> DataFrame:
    """The offset ranges of a batch's records."""
    offsets = records.select(*PARTITION, F.col("offset").alias("first"), F.col("offset").alias("last"))
    return merged_ranges(offsets.withColumn("block", block_of("first")))


def unseen_records(records: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """Records that no earlier batch had. The ranges up to this batch are stored in ``seen``.

    A batch that runs again replaces its own ranges and is not held against itself.
    """
    spark = records.sparkSession
    earlier = in_blocks(read_stored(spark, f"{seen}/batch_id={batch_id - 1}", SEEN_DDL))
    ranges = merged_ranges(earlier.unionByName(record_ranges(records))).drop("block")
    ranges.coalesce(1).write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
    known = earlier.select(*[F.col(name).alias(f"seen_{name}") for name in earlier.columns])
    same_block = [F.col(name) == F.col(f"seen_{name}") for name in PARTITION] + [block_of("offset") == F.col("seen_block")]
    return records.join(known, [*same_block, F.col("offset").between(F.col("seen_first"), F.col("seen_last"))], "left_anti")
