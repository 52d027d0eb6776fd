"""Spark session helpers."""

from __future__ import annotations

import contextlib
import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "exposurelab", shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the library relies on.

    UTC session time zone (all instants in the data are UTC), adaptive execution with skew-join
    splitting (one item can hold a large share of all events) and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # Python workers import this package for the few vectorised (pandas) steps; on a cluster ship
    # it with --py-files instead.
    package_parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    builder = builder.config("spark.executorEnv.PYTHONPATH", package_parent)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that matter for correctness to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in spark.checkpoint.dir; a fresh local folder only when unset.

    On a cluster the setting points at shared storage and is used as is. Only a session that
    leaves it unset (a test or a laptop) gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="exposurelab-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for tables written between stages."""
    return os.path.join(checkpoint_dir(spark), name)


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Use `n` shuffle partitions inside the block (restored afterwards).

    Iterative fits shuffle the same small tables every pass; sizing those shuffles to the data
    avoids hundreds of empty tasks per pass.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
