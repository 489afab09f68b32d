"""The observation table in a relational database over JDBC.

Reads split the table into ranges that hold about the same number of rows,
one query per range; the database tells where to cut. Every row is in exactly one range.
Streaming writes go to a staging table first and are moved over in one
transaction, so no reader sees a batch missing or half written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.schema import OBSERVATION_COLUMNS
from stratus.sources.tables import as_observations


def jdbc_options(url: str, table: str, properties: dict | None) -> dict[str, str]:
    return {"url": url, "dbtable": table, **{key: str(value) for key, value in (properties or {}).items()}}


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000, max_connections: int = 8) -> None:
    """Appends observation rows; the table is created from the schema when missing."""
    (as_observations(rows).write.format("jdbc").mode("append").options(**jdbc_options(url, table, properties))
     .option("batchsize", batch_size).option("numPartitions", max_connections).save())


def cut_query(table: str, column: str, ranges: int) -> str:
    """SQL for the last value of each of ``ranges`` parts of the table with equal row counts."""
    parts = f"SELECT {column} AS value, NTILE({ranges}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL"
    return f"(SELECT CAST(MAX(value) AS VARCHAR(64)) AS cut FROM ({parts}) parts GROUP BY part) cuts"


def range_predicates(column: str, cuts: list[str]) -> list[str]:
    """Conditions that split the rows after each cut; rows without a value go to the first range.

    ``cuts`` are in order. A value that fills several parts gives equal cuts, which count once.
    """
    inner = [f"'{cut}'" for cut in dict.fromkeys(cuts[:-1])]
    if not inner:
        return ["1 = 1"]
    between = [f"{column} > {low} AND {column} <= {high}" for low, high in zip(inner, inner[1:])]
    return [f"{column} <= {inner[0]} OR {column} IS NULL", *between, f"{column} > {inner[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              split_column: str = "timestamp", num_partitions: int = 8) -> DataFrame:
    """The whole table, read in up to ``num_partitions`` parallel ranges of ``split_column`` with similar row counts."""
    cuts = spark.read.format("jdbc").options(**jdbc_options(url, cut_query(table, split_column, num_partitions), properties)).load()
    kind = spark.read.format("jdbc").options(**jdbc_options(url, table, properties)).load().schema[split_column].dataType
    ordered = [r["cut"] for r in cuts.orderBy(F.col("cut").cast(kind)).collect()]  # one per range
    return spark.read.jdbc(url, table, predicates=range_predicates(split_column, ordered),
                           properties={key: str(value) for key, value in (properties or {}).items()})


def run_transaction(spark: SparkSession, url: str, statements: list[tuple[str, list[str]]], properties: dict | None = None) -> list[int]:
    """Runs the statements with their parameters as one transaction; returns the rows each changed."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        changed = []
        for sql, params in statements:
            statement = conn.prepareStatement(sql)
            for i, value in enumerate(params, start=1):
                statement.setString(i, value)
            changed.append(statement.executeUpdate())
        conn.commit()
        return changed
    finally:
        conn.close()  # without the commit, nothing has changed


def move_statements(table: str, staging: str, batch_column: str, batch: str) -> list[tuple[str, list[str]]]:
    """Puts the staged rows in place of what an earlier attempt of the batch left in the table."""
    columns = ", ".join(f'"{name}"' for name in [*OBSERVATION_COLUMNS, batch_column])
    return [(f'DELETE FROM {table} WHERE "{batch_column}" = ?', [batch]),
            (f'INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE "{batch_column}" = ?', [batch])]


def jdbc_batch_writer(url: str, properties: dict | None = None, batch_column: str = "batch",
                      batch_size: int = 10000, max_connections: int = 8):
    """A streaming writer for a JDBC table with the observation columns and ``batch_column``.

    The batch is written to ``<table>_staging``, which is made anew each time, and
    then moved in one transaction. A batch that runs again replaces its
    earlier rows in the same way. Returns the number of rows stored.
    """

    def write(rows: DataFrame, table: str, batch: str) -> int:
        staging = f"{table}_staging"
        (as_observations(rows).withColumn(batch_column, F.lit(batch)).write.format("jdbc").mode("overwrite")
         .options(**jdbc_options(url, staging, properties))
         .option("batchsize", batch_size).option("numPartitions", max_connections).save())
        return run_transaction(rows.sparkSession, url, move_statements(table, staging, batch_column, batch), properties)[1]

    return write
