"""Parquet sinks: appends, and partitions that a rerun replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def replace_partitions(df: DataFrame, path: str, partition_cols, max_records_per_file: int | None = None,
                       files_per_partition: int | None = None, rebalance: bool = False) -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Files are staged and moved into place when the job commits, so an
    attempt that fails part-way leaves no visible rows, and a rerun replaces
    its partitions instead of adding copies. Other partitions stay untouched.

    By default every task writes one file per partition value it holds: no
    shuffle, but many small files if tasks hold many values. ``rebalance``
    brings equal values together first; adaptive execution joins small values
    and splits large ones. With ``files_per_partition``, rows are shuffled by
    partition value and a hash salt into that many files per value instead.
    """
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in partition_cols], salt)
    elif rebalance:
        df = df.hint("rebalance", *partition_cols)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def create_table(spark: SparkSession, path: str, schema: T.StructType | str, partition_cols) -> None:
    """Makes an empty partitioned table at ``path``; an existing one keeps its rows."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_cols).parquet(path)


def read_partition(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The rows in one partition's folder, or None if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows at ``path``, read with the declared schema; none if nothing was ever written there.

    A partitioned write without rows leaves no file to take a schema from, and a job may have had nothing to write.
    """
    found = read_partition(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found
