"""Loading the raw view/download log into the clean event table.

The clean table is parquet partitioned by event day. Loads are merges on event_id: a batch
only appends events whose id is not in the table yet, looking only at the day partitions the
batch touches (a redelivered copy carries the same ts, hence the same day). Replaying a batch
or a whole run therefore adds nothing, and a restart resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.operators.events import EVENT_COLUMNS, is_valid_event, quarantined_events
from exposurelab.sources.schemas import SCHEMAS

DAY = "event_day"
COMMITS = "_batches"


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date(F.col("ts")))


def write_clean_table(events: DataFrame, table_path: str, quarantine_path: str | None = None) -> None:
    """Validate, deduplicate and write a whole log as a new clean table (day partitions)."""
    clean = events.where(is_valid_event()).dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)
    with_day(clean).write.mode("errorifexists").partitionBy(DAY).parquet(table_path)
    if quarantine_path:
        quarantined_events(events).write.mode("errorifexists").parquet(quarantine_path)


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table with its declared columns (the day partition column dropped)."""
    schema = SCHEMAS["metric_events"] + f", {DAY} DATE"
    return spark.read.schema(schema).parquet(table_path).select(*EVENT_COLUMNS)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def committed(spark: SparkSession, table_path: str, batch_id: str) -> bool:
    return _table_exists(spark, os.path.join(table_path, COMMITS, f"{batch_id}.done"))


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: str | None = None, quarantine_path: str | None = None) -> int:
    """Append the new valid events of one batch to the clean table; returns rows appended.

    Copies inside the batch are dropped, then events already in the table are removed with an
    anti-join restricted to the batch's days. When `batch_id` is given, a marker is written
    after the append so a restart skips the batch; without the marker a rerun is still safe,
    because the anti-join removes what the interrupted attempt appended.
    """
    if batch_id is not None and committed(spark, table_path, batch_id):
        return 0
    valid = with_day(batch.where(is_valid_event()).dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)).persist()
    try:
        if _table_exists(spark, table_path):
            days = [r[0] for r in valid.select(DAY).distinct().collect()]
            existing = (
                spark.read.schema(SCHEMAS["metric_events"] + f", {DAY} DATE")
                .parquet(table_path)
                .where(F.col(DAY).isin(days))
                .select("event_id", DAY)
            )
            new = valid.join(existing, ["event_id", DAY], "left_anti")
        else:
            new = valid
        new = new.persist()
        n = new.count()
        if n:
            # One file per day and batch: later merges open every file of the days they touch.
            new.repartition(DAY).write.mode("append").partitionBy(DAY).parquet(table_path)
        new.unpersist()
        if quarantine_path:
            quarantined_events(batch).write.mode("append").parquet(quarantine_path)
        if batch_id is not None:
            _mark(spark, os.path.join(table_path, COMMITS, f"{batch_id}.done"))
        return n
    finally:
        valid.unpersist()


def arrival_batches(spark: SparkSession, events_path: str, batch_rows: int) -> list[tuple[str, DataFrame]]:
    """Split a stored log into batches of consecutive rows in arrival (file) order.

    Files are cut into blocks of `batch_rows` rows, and small blocks that follow each other share a
    batch up to that size. Ids name a batch's first and last block; only block sizes reach the driver.
    """
    df = spark.read.schema(SCHEMAS["metric_events"]).parquet(events_path).select(
        *EVENT_COLUMNS,
        F.col("_metadata.file_name").alias("_file"),
        F.floor(F.col("_metadata.row_index") / F.lit(batch_rows)).alias("_block"),
    )
    batches, held = [], 0
    for file, block, size in sorted(tuple(r) for r in df.groupBy("_file", "_block").count().collect()):
        if batches and held + size <= batch_rows:
            batches[-1].append((file, block))
            held += size
        else:
            batches.append([(file, block)])
            held = size
    return [(_batch_id(blocks), df.where(_within(blocks[0], blocks[-1])).select(*EVENT_COLUMNS)) for blocks in batches]


def _batch_id(blocks: list[tuple[str, int]]) -> str:
    names = [f"{os.path.splitext(file)[0]}-{block:08d}" for file, block in blocks]
    return names[0] if len(names) == 1 else f"{names[0]}--{names[-1]}"


def _within(first: tuple[str, int], last: tuple[str, int]) -> F.Column:
    """Rows from one block to another; the plain test on file names spares reading the other files."""
    place, of = F.struct("_file", "_block"), lambda block: F.struct(F.lit(block[0]).alias("_file"), F.lit(block[1]).cast("bigint").alias("_block"))
    return F.col("_file").between(first[0], last[0]) & (place >= of(first)) & (place <= of(last))
