"""Connected components of a link table, found with joins; nothing is gathered on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import job_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``): the smallest node reachable from it.

    Every pass links each node to the smallest node that it or its neighbours
    know, alternating between larger and smaller neighbours, until each node
    is linked to its root alone. A component collapses to a star in a
    logarithmic number of passes. Each pass is written to the shared work
    folder, so that a lost executor costs no more than that pass.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "components")
    step = 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        df.write.parquet(f"{folder}/{step}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{step}")

    # Links point from the larger node a to the smaller node b.
    links = stored(links.where("a is not null and b is not null and a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours move to the smallest node known here.
        large = (both.where("b > a").join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = stored(large)
        # Smaller neighbours, and the node itself, move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small)
        # Unchanged links mean that only stars are left.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
