"""Streaming maintenance ends with the same tables as the batch jobs, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from exposurelab.plans import jobs
from exposurelab.sources import ingest
from tests.conftest import data_dir

TABLES = ("preprint", "preprint_log", "preprint_contributor", "guid_registry", "preprint_provider")


@pytest.fixture(scope="module")
def split_log():
    """The odd-rows log cut into arrival-order files, as a feed would deliver it."""
    src = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(os.path.join(src, "metric_events.parquet"))
    n = table.num_rows
    cuts = [0, n // 5, n // 2, (3 * n) // 4, n]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(a, b - a), os.path.join(folder, f"metric_events_{i:02d}.parquet"))
    # The last file repeats rows of the first one: a replayed delivery.
    pq.write_table(table.slice(0, 300), os.path.join(folder, "metric_events_99.parquet"))
    for t in TABLES:
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder, src


def test_a_backlog_of_small_files_costs_few_batches_and_files(spark, tmp_path):
    # Invented events: two of each id, spread over six files and two days.
    ids = [k // 2 for k in range(600)]
    rows = [(i, "view", f"g{i % 5}", dt.datetime(2020, 6, 1 + i % 2, 12), "v", None, True) for i in ids]
    columns = dict(zip(("event_id", "kind", "guid", "ts", "visitor_id", "user_id", "coi_shown"), zip(*rows)))
    table = pa.table({**columns, "user_id": pa.array(columns["user_id"], pa.string()), "ts": pa.array(columns["ts"], pa.timestamp("us", "UTC"))})
    log = tmp_path / "metric_events.parquet"
    log.mkdir()
    for k in range(6):
        pq.write_table(table.slice(100 * k - 5 * (k > 0), 100 + 5 * (k > 0)), log / f"part-{k}.parquet")
    for t in TABLES:
        os.symlink(os.path.join(data_dir("odd"), f"{t}.parquet"), tmp_path / f"{t}.parquet")

    assert jobs.streaming_event_dedup(spark, str(tmp_path), root=str(tmp_path / "stream")).count() == 300
    assert len([f for f in os.listdir(tmp_path / "stream" / "_commits") if f.endswith(".json") and not f.startswith(".")]) == 1
    assert jobs.incremental_event_ingest(spark, str(tmp_path), table_dir=str(tmp_path / "clean")).count() == 300
    assert [len(list(day.glob("*.parquet"))) for day in (tmp_path / "clean").glob("event_day=*")] == [1, 1]
    assert len(ingest.arrival_batches(spark, str(log), 250)) == 3
