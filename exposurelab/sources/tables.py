"""Reading the raw tables of a study from a folder of parquet files."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from exposurelab.session import configure
from exposurelab.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with the table's declared schema.

    Column pruning and filter pushdown reach the parquet scan, so callers select and filter
    freely afterwards.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy handles to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        # All instants are UTC; day and hour buckets must not depend on the machine's zone.
        configure(spark)
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def metric_events(self) -> DataFrame:
        return self._read("metric_events")

    @cached_property
    def preprint(self) -> DataFrame:
        return self._read("preprint")

    @cached_property
    def preprint_log(self) -> DataFrame:
        return self._read("preprint_log")

    @cached_property
    def preprint_contributor(self) -> DataFrame:
        return self._read("preprint_contributor")

    @cached_property
    def guid_registry(self) -> DataFrame:
        return self._read("guid_registry")

    @cached_property
    def preprint_provider(self) -> DataFrame:
        return self._read("preprint_provider")

    @cached_property
    def bucket_responses(self) -> DataFrame:
        return self._read("bucket_responses")
