"""The observation table: batches of rows, each visible as a whole or not at all.

A table folder has two parts. ``rows`` holds the data files, by batch and by the
readings' UTC date. ``batches`` holds one small file per finished batch with its
dates and row counts. Readers take the dates that these files name and nothing
else, so a batch that is still being written, or failed, has no visible rows. A
compaction is a batch too: its file also names the batches it replaces, and
readers pass from the old files to the new ones in one step. One compaction runs at a time.

Plain Parquet folders of observation rows are read as they are.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.derive import comfort_index, daylight_hours
from stratus.functions.schema import DERIVED_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_DDL, OBSERVATION_SCHEMA
from stratus.functions.time import DATE_COLUMN, utc_date
from stratus.sources.parquet import read_partition, read_stored

BATCH_COLUMN = "batch"
# Where a row came from; null in tables that do not keep it.
TRACE_DDL = {"partition": "int", "offset": "bigint", "position": "int"}
STORED_DDL = ", ".join([OBSERVATION_DDL, *(f"{name} {kind}" for name, kind in TRACE_DDL.items()), f"{BATCH_COLUMN} string", f"{DATE_COLUMN} date"])
BATCHES_DDL = f"{DATE_COLUMN} date, rows bigint, replaces array<string>, {BATCH_COLUMN} string"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
FILE_BYTES = 128 << 20


def rows_path(table: str, batch: str) -> str:
    return f"{table}/rows/{BATCH_COLUMN}={batch}"


def batch_file(table: str, batch: str) -> str:
    return f"{table}/batches/{BATCH_COLUMN}={batch}"


def is_finished(spark: SparkSession, table: str, batch: str) -> bool:
    """Whether the batch's rows are visible."""
    found = read_partition(spark, batch_file(table, batch), BATCHES_DDL)
    return found is not None and not found.isEmpty()


def store_rows(rows: DataFrame, table: str, batch: str) -> None:
    """Writes the data files of a batch, in place of those of an earlier attempt; nothing is visible yet.

    Rows of a date are brought together first, so that a batch has few files; adaptive execution splits large dates.
    Rows that come without the derived columns get them after that.
    """
    derived = not set(DERIVED_COLUMNS) & set(rows.columns)
    trace = [F.col(name).cast(kind) for name, kind in TRACE_DDL.items() if name in rows.columns]
    columns = [F.col(f.name).cast(f.dataType) for f in OBSERVATION_SCHEMA.fields if not (derived and f.name in DERIVED_COLUMNS)]
    dated = rows.select(*columns, *trace, utc_date("timestamp").alias(DATE_COLUMN)).hint("rebalance", DATE_COLUMN)
    if derived:
        dated = dated.withColumns({"comfort_index": comfort_index(), "daylight_hours": daylight_hours()})
    dated.write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(rows_path(table, batch))


def finish_batch(spark: SparkSession, table: str, batch: str, replaces: dict[date | None, list[str]] | None = None) -> int:
    """Makes a stored batch visible and returns its number of rows, which the data files' footers tell."""
    stored = read_stored(spark, rows_path(table, batch), f"{OBSERVATION_DDL}, {DATE_COLUMN} date")
    counts = [(r[DATE_COLUMN], r["n"]) for r in stored.groupBy(DATE_COLUMN).agg(F.count("*").alias("n")).collect()]
    lines = [(day, n, (replaces or {}).get(day)) for day, n in counts] or [(None, 0, None)]
    # One file, so that it appears whole.
    log = spark.createDataFrame(lines, f"{DATE_COLUMN} date, rows bigint, replaces array<string>")
    log.coalesce(1).write.mode("overwrite").parquet(batch_file(table, batch))
    return sum(n for _, n in counts)


def write_batch(rows: DataFrame, table: str, batch: str) -> None:
    """Adds observation rows as batch ``batch``. A batch that is there already is left as it is, so each is stored once."""
    if not is_finished(rows.sparkSession, table, batch):
        store_rows(rows, table, batch)
        finish_batch(rows.sparkSession, table, batch)


def append_observations(rows: DataFrame, table: str) -> str:
    """Appends observation rows to the table at ``table`` as a new batch; returns its id.

    All 22 columns keep their declared names and types; nothing is
    deduplicated, updated or deleted.
    """
    batch = f"run-{uuid.uuid4().hex}"
    write_batch(rows, table, batch)
    return batch


def visible_dates(log: DataFrame) -> list[tuple[str, date | None]]:
    """Batch and date of everything a reader sees, from the rows of ``batches``."""
    gone = log.select(F.explode("replaces").alias("old"), F.col(DATE_COLUMN).alias("old_date"))
    live = log.where("rows > 0").join(gone, (log[BATCH_COLUMN] == gone["old"]) & log[DATE_COLUMN].eqNullSafe(gone["old_date"]), "left_anti")
    return sorted(((r[BATCH_COLUMN], r[DATE_COLUMN]) for r in live.select(BATCH_COLUMN, DATE_COLUMN).collect()), key=str)


def read_dates(spark: SparkSession, table: str, places: list[tuple[str, date | None]]) -> DataFrame:
    """The rows of the given batches and dates, with both as columns."""
    if not places:
        return spark.createDataFrame([], STORED_DDL)
    paths = [f"{rows_path(table, batch)}/{DATE_COLUMN}={day.isoformat() if day else NO_DATE}" for batch, day in places]
    return spark.read.schema(STORED_DDL).option("basePath", f"{table}/rows").parquet(*paths)


def read_table_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """The visible rows with ``batch``, ``obs_date`` and, where stored, their trace; None if no batch was ever finished.

    A scan skips the files of batches and dates that it filters out.
    """
    log = read_partition(spark, f"{table}/batches", BATCHES_DDL)
    return None if log is None else read_dates(spark, table, visible_dates(log))


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The 22 columns of an observation table, or of a plain Parquet folder or file of them."""
    rows = read_table_rows(spark, path)
    return (spark.read.parquet(path) if rows is None else rows).select(*OBSERVATION_COLUMNS)


def read_rows_or_empty(spark: SparkSession, table: str) -> DataFrame:
    """The visible rows as ``read_table_rows`` gives them; a table to which no batch was ever written has none."""
    rows = read_table_rows(spark, table)
    return spark.createDataFrame([], STORED_DDL) if rows is None else rows


def read_observations_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The 22 columns of ``read_rows_or_empty``."""
    return read_rows_or_empty(spark, path).select(*OBSERVATION_COLUMNS)


def read_batch(spark: SparkSession, table: str, batch: str) -> DataFrame:
    """The observation rows that one batch brought."""
    return read_stored(spark, rows_path(table, batch), OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)


def date_files(rows: DataFrame) -> DataFrame:
    """Per date: number of rows and data files, their bytes, and a sum over all rows that any lost or doubled row changes."""
    files = rows.groupBy(DATE_COLUMN, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*OBSERVATION_COLUMNS).cast("decimal(38,0)")).alias("digest"))
    return files.groupBy(DATE_COLUMN).agg(F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"),
                                          F.sum("digest").alias("digest"))


def compact_dates(spark: SparkSession, table: str, before: date, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merges the data files of every date before ``before``, and of rows without a time, into files of ``file_bytes``.

    Returns ``obs_date``, ``rows``, ``files_before`` and ``files_after`` per such
    date. Other dates are not read. Dates whose files cannot become fewer stay as
    they are. Readers see the old files until the new ones are complete and
    checked, and each row once at any time. The old files are left in place for readers that still use them.
    """
    log = read_partition(spark, f"{table}/batches", BATCHES_DDL)
    places = [] if log is None else [p for p in visible_dates(log) if p[1] is None or p[1] < before]
    old = {r[DATE_COLUMN]: r for r in date_files(read_dates(spark, table, places)).collect()} if places else {}
    wanted = {day: max(1, -(-r["bytes"] // file_bytes)) for day, r in old.items()}
    merge = {day: n for day, n in wanted.items() if n < old[day]["files"]}
    new = {}
    if merge:
        batch = f"compact-{uuid.uuid4().hex}"
        replaced = {day: [b for b, d in places if d == day] for day in merge}
        files = spark.createDataFrame(list(merge.items()), "day date, n_files bigint")
        rows = read_dates(spark, table, [p for p in places if p[1] in merge])
        # The place of a row in its file is the same on every attempt.
        dealt = rows.select(*OBSERVATION_COLUMNS, *TRACE_DDL, DATE_COLUMN, F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
        dealt = dealt.join(F.broadcast(files), dealt[DATE_COLUMN].eqNullSafe(files["day"]))  # one row per date
        part = F.pmod(F.xxhash64("place"), F.col("n_files"))
        (dealt.repartition(sum(merge.values()), DATE_COLUMN, part).drop("place", "day", "n_files")
         .write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(rows_path(table, batch)))
        new = {r[DATE_COLUMN]: r for r in date_files(read_dates(spark, table, [(batch, day) for day in merge])).collect()}
        wrong = [day for day in merge if day not in new or (new[day]["rows"], new[day]["digest"]) != (old[day]["rows"], old[day]["digest"])]
        if wrong:
            raise RuntimeError(f"rows of {wrong} changed while they were merged; the table keeps its files")
        finish_batch(spark, table, batch, replaced)
    report = [(day, r["rows"], r["files"], new.get(day, r)["files"]) for day, r in old.items()]
    return spark.createDataFrame(report, f"{DATE_COLUMN} date, rows bigint, files_before bigint, files_after bigint")
