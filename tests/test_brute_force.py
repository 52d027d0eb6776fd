"""Queries without reference SQL, checked against brute-force Python, round trips or their laws."""

from __future__ import annotations

import collections
import json
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from exposurelab.plans import jobs
from exposurelab.sources import csv_io, ingest
from exposurelab.sources.tables import Tables
from tests.conftest import data_dir, duck_for, spark_rows

FOLDER = "odd"


@pytest.fixture(scope="module")
def src():
    return data_dir(FOLDER)


@pytest.fixture(scope="module")
def duck(src):
    return duck_for(src)


def test_identity_components_match_union_find(spark, src, duck):
    rows = duck.execute("SELECT visitor_id, user_id FROM metric_events").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for v, u in rows:
        for node in ((f"visitor:{v}" if v is not None else None), (f"account:{u}" if u is not None else None)):
            if node is not None:
                parent.setdefault(node, node)
        if v is not None and u is not None:
            union(f"visitor:{v}", f"account:{u}")
    members = collections.defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = sorted((n.split(":", 1)[0], n.split(":", 1)[1], min(m)) for m in members.values() for n in m)
    got = sorted(tuple(r) for r in jobs.identity_components(spark, src).collect())
    assert got == want


def _walk(body, shape):
    tree = json.loads(body)["aggregations"]
    out = []
    if shape == "visitor_arm_time":
        for v in tree.get("by_visitor", {}).get("buckets", []):
            for a in v.get("condition", {}).get("buckets", []):
                for t in a.get("per_time", {}).get("buckets", []):
                    out.append((str(v["key"]), a.get("key_as_string"), t.get("key_as_string"), t["doc_count"]))
    elif shape == "account_visitor":
        for u in tree.get("by_account", {}).get("buckets", []):
            for v in u.get("by_visitor", {}).get("buckets", []):
                out.append((str(u["key"]), str(v["key"]), None, v["doc_count"]))
    elif shape == "time":
        for t in tree.get("per_time", {}).get("buckets", []):
            out.append((None, None, t.get("key_as_string"), t["doc_count"]))
    return out


def test_flatten_matches_json_walk(spark, src, duck):
    want, errors = [], {}
    for rid, guid, kind, shape, unit, body in duck.execute(
        "SELECT response_id, guid, kind, shape, time_unit, body FROM bucket_responses"
    ).fetchall():
        if body is None:
            errors[rid] = "null_body"
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            errors[rid] = "not_json"
            continue
        if not isinstance(obj, dict):
            errors[rid] = "not_json"
        elif "aggregations" not in obj:
            errors[rid] = "no_aggregations"
        else:
            for k1, k2, start, n in _walk(body, shape):
                want.append((rid, k1, k2, start, n))
    got = [
        (r.response_id, r.key1, r.key2, r.bucket_start.strftime("%Y-%m-%d %H:%M:%S") if r.bucket_start else None, r.doc_count)
        for r in jobs.flatten_bucket_responses(spark, src).collect()
    ]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r.response_id: r.reason for r in jobs.quarantine_bucket_errors(spark, src).collect()} == errors


def test_reconciliation_matches_direct_count(spark, src, duck):
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    leaves = [
        (r.response_id, r.guid, r.kind, r.time_unit, r.bucket_start, r.doc_count)
        for r in jobs.flatten_bucket_responses(spark, src).where(F.col("shape") == "time").collect()
    ]
    got = sorted((r.response_id, r.bucket_start, r.archived, r.recomputed) for r in jobs.bucket_response_reconciliation(spark, src).collect())
    want = []
    for rid, guid, kind, unit, start, archived in leaves:
        n = duck.execute(
            "SELECT count(DISTINCT event_id) FROM metric_events WHERE guid = ? AND kind = ? "
            "AND date_trunc('second', ts AT TIME ZONE 'UTC') >= ? "
            "AND date_trunc('second', ts AT TIME ZONE 'UTC') < ? + to_seconds(?)",
            [guid, kind, start, start, units[unit]],
        ).fetchone()[0]
        want.append((rid, start, archived, n))
    assert got == sorted(want)


def test_approx_unique_visitors_within_bounds(spark, src, duck):
    exact = {
        (g, d): n
        for g, d, n in duck.execute(
            "SELECT guid, CAST(ts AS DATE), count(DISTINCT visitor_id) FROM metric_events "
            "WHERE guid IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    got = {(r.guid, r.day): r.visitors for r in jobs.approx_unique_visitors_per_item(spark, src).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 100 else 0.05 * n)


def test_unique_visitor_sketch_within_bounds(spark, src, duck):
    from exposurelab.operators.reports import approx_unique_visitors

    exact = {
        (g, d): n
        for g, d, n in duck.execute(
            "SELECT guid, CAST(ts AS DATE), count(DISTINCT visitor_id) FROM metric_events "
            "WHERE guid IS NOT NULL AND visitor_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    sketch = approx_unique_visitors(Tables(spark, src).metric_events, relative_error=0.01)
    got = {(r.guid, r.day): r.visitors for r in sketch.collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 100 else 0.05 * n)


def test_approx_quantiles_within_rank_bounds(spark):
    src = data_dir("sf0.01")
    times = collections.defaultdict(list)
    for r in jobs.time_to_download(spark, src).collect():
        times[r.coi_shown].append(r.seconds)
    for r in jobs.approx_time_to_download_quantiles(spark, src).collect():
        vals = sorted(times[r.coi_shown])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = vals[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= v <= hi


def test_top_visitors_with_small_cap_matches_full_ranking(spark, src, duck):
    from exposurelab.operators.histograms import top_visitors

    windowed = jobs._study(spark, src).windowed_events
    full = {(r.kind, r.guid, r.visitor_id): (r.event_count, r.rank) for r in top_visitors(windowed, n=10**9, salts=4).collect()}
    capped = {(r.kind, r.guid, r.visitor_id): (r.event_count, r.rank) for r in top_visitors(windowed, n=3, salts=4).collect()}
    assert capped == {k: v for k, v in full.items() if v[1] <= 3}


def test_blind_frame_keeps_value_counts(spark):
    src = data_dir("sf0.01")
    frame = jobs.model_frame(spark, src)
    blind = jobs.blind_model_frame(spark, src, seed=7)
    again = jobs.blind_model_frame(spark, src, seed=7)
    assert spark_rows(blind) == spark_rows(again)
    assert blind.count() == frame.count()
    arm = collections.Counter(r[0] for r in frame.select("coi_shown").collect())
    assert collections.Counter(r[0] for r in blind.select("random_coi_shown").collect()) == arm
    items = frame.groupBy("guid").agg(F.first("has_coi").alias("h"))
    blind_items = blind.groupBy("guid").agg(F.countDistinct("random_has_coi").alias("k"), F.first("random_has_coi").alias("h"))
    assert blind_items.where(F.col("k") > 1).count() == 0
    assert collections.Counter(r.h for r in items.collect()) == collections.Counter(r.h for r in blind_items.collect())


def test_csv_round_trip_keeps_types_and_nulls(spark):
    df = jobs.exposure_table(spark, data_dir("sf0.01"))
    src = jobs._study(spark, data_dir("sf0.01")).exposures
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in src.schema]
    assert spark_rows(df) == spark_rows(src)


def test_incremental_ingest_is_idempotent(spark, src):
    root = tempfile.mkdtemp(prefix="ingest-")
    table = os.path.join(root, "clean")
    path = os.path.join(src, "metric_events.parquet")
    batches = ingest.arrival_batches(spark, path, batch_rows=7000)
    assert len(batches) > 2
    # First run stops after two batches; a partial append of the third (without its marker)
    # simulates a crash inside a batch.
    for bid, b in batches[:2]:
        ingest.merge_batch(spark, b, table, batch_id=bid)
    ingest.merge_batch(spark, batches[2][1].limit(100), table)
    for bid, b in batches:
        ingest.merge_batch(spark, b, table, batch_id=bid)
    # Replays of any batch add nothing.
    ingest.merge_batch(spark, batches[0][1], table)
    ingest.merge_batch(spark, batches[1][1], table, batch_id=batches[1][0])
    assert spark_rows(ingest.read_clean_table(spark, table)) == spark_rows(jobs.ingest_metric_events(spark, src))


def test_snapshot_copies_rows(spark, src):
    lake = tempfile.mkdtemp(prefix="lake-")
    summary = {r.table_name: (r.rows, r.distinct_keys) for r in jobs.application_snapshot(spark, src, lake_dir=lake).collect()}
    t = Tables(spark, src)
    assert summary["preprint_log"][0] == t.preprint_log.count()
    from exposurelab.sources.snapshot import read_snapshot_table

    assert spark_rows(read_snapshot_table(spark, lake, "preprint")) == spark_rows(t.preprint)


@pytest.mark.parametrize("strict", [False, True])
def test_download_totals(spark, strict):
    import datetime as dt

    from exposurelab.operators.exposure import downloads_up_to

    base = dt.datetime(2020, 4, 22, 10, 0, 0)

    def at(seconds):
        return base + dt.timedelta(seconds=seconds)

    # Counts in several hours, a probe on a count's own second, a probe before any count, a
    # repeated probe, and an item with probes but no downloads.
    counts = spark.createDataFrame(
        [("a", at(5), 2), ("a", at(3600), 1), ("a", at(3605), 4), ("a", at(7300), 1), ("b", at(10), 3)],
        "guid STRING, sec TIMESTAMP, n BIGINT",
    )
    probes = spark.createDataFrame(
        [("a", at(0)), ("a", at(5)), ("a", at(3605)), ("a", at(3605)), ("a", at(9000)), ("b", at(10)), ("c", at(1))],
        "guid STRING, t TIMESTAMP",
    )
    rows = [tuple(r) for r in counts.collect()]
    want = set()
    for g, t in {tuple(r) for r in probes.collect()}:
        want.add((g, t, sum(n for cg, s, n in rows if cg == g and (s < t if strict else s <= t))))
    got = {tuple(r) for r in downloads_up_to(probes, counts, strict=strict).collect()}
    assert {(g, t, n or 0) for g, t, n in got} == want
