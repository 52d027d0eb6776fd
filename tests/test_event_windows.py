"""How events are dealt out when they meet their items' windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from exposurelab.config import DEFAULT
from exposurelab.operators.events import events_in_windows
from exposurelab.sources.schemas import SCHEMAS


def test_events_of_one_item_are_spread_over_tasks(spark):
    published = DEFAULT.experiment_start + dt.timedelta(days=1)
    # Invented visits; every tenth one is delivered twice.
    rows = [(k, "view", "item", published + dt.timedelta(minutes=k), f"v{k % 90}" if k % 7 else None, None, True) for k in range(1000)]
    events = spark.createDataFrame(rows + rows[::10], SCHEMAS["metric_events"])
    items = spark.createDataFrame([("item", published)], "guid string, date_published timestamp")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        touches = events_in_windows(events, items, DEFAULT, dedupe=False)
        held = [r["count"] for r in touches.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == 1100 and max(held) < 600
        assert events_in_windows(events, items, DEFAULT).count() == 1000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
