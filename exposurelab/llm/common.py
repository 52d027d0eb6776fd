"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.session import scratch_path

# White space between words: space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and return the written table.

    This cuts the lineage: a lost executor rereads files instead of repeating the work, and the
    planner knows the table's true size when it chooses how to join it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` bears it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_bucket(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo `modulus`: a fixed split of labelled rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label, part) for about `rows` of the labelled documents, chosen and split by a hash of the id.

    A document labelled more than once counts once, with its larger label.
    """
    once = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    total = max(once.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = once.where(place < int(1_000_000 * min(1.0, rows / total)) + 1).withColumn("part", place % 5)
    # At most about `rows` short rows, so every task can hold them.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "part")
