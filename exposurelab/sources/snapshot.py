"""Copying the application tables into the lake with their declared schemas."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelab.sources.schemas import APPLICATION_TABLES, SCHEMAS
from exposurelab.sources.tables import read_table

CURRENT = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def current_snapshot(spark: SparkSession, lake_dir: str) -> str | None:
    """Folder of the snapshot that currently replaces all earlier ones, if any."""
    name = _read_text(spark, os.path.join(lake_dir, CURRENT))
    return os.path.join(lake_dir, name) if name else None


def take_snapshot(spark: SparkSession, source_dir: str, lake_dir: str, tables=APPLICATION_TABLES) -> tuple[str, DataFrame]:
    """Copy each table (declared schema, rows and values unchanged) into a new snapshot folder.

    The snapshot becomes current only after every table is written and its row count checked
    against the source; the pointer file then replaces the earlier snapshot for readers.
    Returns the snapshot folder and a summary with rows and distinct first-column values.
    """
    folder_name = f"snapshot-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(lake_dir, folder_name)
    summaries = []
    for name in tables:
        src = read_table(spark, source_dir, name)
        path = os.path.join(folder, name)
        src.write.mode("errorifexists").parquet(path)
        copy = spark.read.schema(SCHEMAS[name]).parquet(path)
        key = copy.columns[0]
        summary = copy.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_keys"))
        src_rows = src.count()
        got = summary.first()
        if got["rows"] != src_rows:
            raise RuntimeError(f"snapshot of {name}: {got['rows']} rows written, {src_rows} in the source")
        summaries.append((name, int(got["rows"]), int(got["distinct_keys"])))
    _write_text(spark, os.path.join(lake_dir, CURRENT), folder_name)
    result = spark.createDataFrame(summaries, "table_name STRING, rows BIGINT, distinct_keys BIGINT")
    return folder, result


def read_snapshot_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    folder = current_snapshot(spark, lake_dir)
    if folder is None:
        raise FileNotFoundError(f"no snapshot under {lake_dir}")
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, name))
