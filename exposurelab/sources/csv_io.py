"""Headed CSV hand-off files: written with NULL as NA, read back with declared column types.

CSV is only used at the edges (files analysts open or other tools read); between stages the
library keeps DataFrames or parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exposurelab.session import checkpoint_dir, scratch_path

NULL_TEXT = "NA"
# Microsecond timestamps with an explicit offset, so a round trip loses nothing.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# The same for both directions, so that text with outer spaces, quotes or line breaks survives.
OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_headed_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write `df` as a headed CSV folder at `path`; refuses to overwrite an existing path."""
    df.write.mode("errorifexists").partitionBy(*partition_by).options(**OPTIONS).csv(path)
    return path


def read_headed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headed CSV with its declared types and NA as NULL.

    Fields may hold line breaks, so each file is read by one task; files should be of moderate size.
    """
    return spark.read.schema(schema).options(**OPTIONS, multiLine=True, mode="FAILFAST").csv(path)


def export_folder(spark: SparkSession, name: str, export_dir: str | None = None) -> str:
    """Where an exported file goes: under `export_dir` if given, else a fresh folder in the
    session's shared checkpoint folder (never an existing path)."""
    if export_dir:
        return os.path.join(export_dir, name)
    return scratch_path(spark, f"exports/{name}-{uuid.uuid4().hex[:12]}")


def export_csv(df: DataFrame, name: str, export_dir: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as a headed CSV and return its rows unchanged.

    The rows are computed once into the checkpoint folder; the file and the result come from there.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    write_headed_csv(rows, export_folder(df.sparkSession, name, export_dir), partition_by)
    return rows


def through_csv(df: DataFrame, name: str, export_dir: str | None = None) -> DataFrame:
    """Write `df` as a headed CSV, read it back with its declared types as a check, and return the computed rows.

    A text that equals NA reads back as NULL, so the result never comes from the file.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    path = write_headed_csv(rows, export_folder(df.sparkSession, name, export_dir))
    written, expected = read_headed_csv(df.sparkSession, path, df.schema).count(), rows.count()
    if written != expected:
        raise ValueError(f"{path} holds {written} rows instead of {expected}")
    return rows
