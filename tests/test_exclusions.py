"""Exclusion counts, drill-down windows and late changes against plain Python over the odd tables and invented rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from exposurelab.config import DEFAULT
from exposurelab.models.design import design_matrix
from exposurelab.operators import exposure, histograms
from exposurelab.plans import jobs
from exposurelab.plans.study import Study
from tests.conftest import data_dir, spark_rows

DENIED = ["abcde"]


@pytest.fixture(scope="module")
def study(spark):
    return Study.load(spark, data_dir("odd"), denylist=DENIED)


def test_exclusion_flow_counts_the_tables_of_every_stage(spark, study):
    cfg = study.cfg
    pairs = study.view_download_pairs
    viewed = exposure.apply_order_rule(pairs)
    others = exposure.drop_contributors(viewed, study.item_contributors)
    stages = [
        pairs, viewed, others, exposure.drop_denylisted(others, cfg.denylist), study.retained_exposures, study.exposures,
        study.model_frame, design_matrix(study.model_frame),
    ]
    want = []
    for step, (name, rows) in enumerate(zip(exposure.STAGES, stages), 1):
        counts = rows.agg(F.count("*"), F.count_distinct("participant_id"), F.count_distinct("guid")).first()
        want.append((step, name, *counts))
    got = [tuple(r) for r in jobs.exclusion_flow(spark, data_dir("odd"), denylist=DENIED).orderBy("step").collect()]
    assert got == want and want[0][2] > want[-1][2] > 0


def test_exclusion_flow_by_hand(spark):
    second = lambda n: dt.datetime(2020, 5, 1, 0, 0, n)
    # Invented exposures; each comment names the last stage that the row reaches.
    pairs = [
        ("a", "p1", True, None, second(1)),  # touched
        ("a", "p2", True, second(5), second(4)),  # touched
        ("a", "p3", True, second(1), None),  # viewed_first: wrote the item
        ("a", "p4", True, second(1), None),  # not_contributor: denied
        ("a", "p5", True, second(2), None),  # not_denied: the other arm came first
        ("a", "p5", False, second(1), second(1)),  # with_attributes: p5 has two exposures
        ("b", "p5", False, second(1), None),  # with_attributes
        ("c", "p6", False, second(1), None),  # earliest_arm: c has no attributes
        ("b", "p6", None, second(1), None),  # single_viewers: no arm
        ("b", "p7", True, second(1), second(9)),  # model_input
    ]
    schema = "guid string, participant_id string, coi_shown boolean, earliest_view timestamp, earliest_download timestamp"
    contributors = spark.createDataFrame([("a", "p3"), ("a", "p3"), ("b", None)], "preprint_guid string, user_guid string")
    horizon = spark.createDataFrame([("a", True), ("b", False)], "guid string, has_coi boolean")
    flow = exposure.exclusion_flow(spark.createDataFrame(pairs, schema), contributors, ["p4"], horizon).orderBy("step")
    assert [tuple(r)[2:] for r in flow.collect()] == [(10, 7, 3), (8, 5, 3), (7, 4, 3), (6, 3, 3), (5, 3, 3), (4, 3, 2), (2, 2, 1), (1, 1, 1)]
    empty = exposure.exclusion_flow(spark.createDataFrame([], schema), contributors, ["p4"], horizon)
    assert sorted(tuple(r) for r in empty.collect()) == [(k, name, 0, 0, 0) for k, name in enumerate(exposure.STAGES, 1)]


def test_drilldown_windows_match_brute_force(spark, study):
    firsts, downloads = defaultdict(list), set()
    for r in study.windowed_touches.select("kind", "guid", "sec", "visitor_id", "user_id", "coi_shown").collect():
        if r.coi_shown is not None and r.visitor_id is None and r.user_id is not None:
            firsts["account", r.kind, r.guid, r.user_id, r.coi_shown].append(r.sec)
        if r.coi_shown is not None and r.visitor_id is not None and r.kind == "view":
            firsts["visitor", r.kind, r.guid, r.visitor_id, r.coi_shown].append(r.sec)
        if r.kind == "download":
            downloads.add((r.guid, r.sec))
    hour, minute = lambda t: t.replace(minute=0, second=0), lambda t: t.replace(second=0)
    want = {(*k[:3], "hour", hour(min(v))) for k, v in firsts.items() if k[0] == "account"}
    want |= {(*k[:3], "minute", minute(min(v))) for k, v in firsts.items() if k[0] == "visitor"}
    want |= {("anyone", "download", g, "hour", hour(t)) for g, t in downloads} | {("anyone", "download", g, "minute", minute(t)) for g, t in downloads}
    got = jobs.drilldown_windows(spark, data_dir("odd")).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert {r[0] for r in want} == {"account", "visitor", "anyone"}
    assert all(r.lt - r.gte == (dt.timedelta(hours=1) if r.unit == "hour" else dt.timedelta(minutes=1)) for r in got)


def test_drilldown_finds_every_first_touch_and_notices_broken_windows(spark, study):
    right = jobs.exposure_drilldown_consistency(spark, data_dir("odd")).collect()
    assert right and all(r.equal == r.touches and not r.later and not r.missing for r in right)
    windows = histograms.active_windows(study.windowed_touches, "hour")
    late = windows.withColumn("gte", F.col("gte") + F.expr("INTERVAL 30 MINUTES"))
    broken = histograms.drilldown_consistency(study.windowed_touches, late).collect()
    assert sum(r.touches for r in broken) == sum(r.touches for r in right)
    assert sum(r.later for r in broken) + sum(r.missing for r in broken) > 0
    assert all(r.equal + r.later + r.missing == r.touches for r in broken)


def test_late_changes_by_hand(spark):
    day = lambda n: dt.datetime(2020, 5, 1) + dt.timedelta(days=n)
    # Invented items: a changed twice within the horizon, b too late, c before publication, d without exposures.
    history = [("a", day(0), day(3)), ("a", day(0), day(2)), ("a", day(0), day(2)), ("b", day(0), day(15)), ("c", day(5), day(5)), ("d", day(0), day(14)), (None, day(0), day(1))]
    exposures = [("a", "p", True, day(1), True), ("a", "q", None, day(2), None), ("a", "r", False, day(4), True), ("b", "p", True, day(1), True)]
    at_view = [("a", "p", True, False), ("a", "q", None, None), ("a", "r", False, None), ("b", "p", True, False)]
    got = exposure.late_change_impact(
        spark.createDataFrame(history, "guid string, date_published timestamp, log_date timestamp"),
        spark.createDataFrame(exposures, "guid string, participant_id string, coi_shown boolean, earliest_view timestamp, has_coi boolean"),
        spark.createDataFrame(at_view, "guid string, participant_id string, coi_shown boolean, has_coi_at_view boolean"),
        DEFAULT,
    )
    assert spark_rows(got) == [("a", day(2), 3, 1, 2), ("d", day(14), 0, 0, 0)]
    assert jobs.late_change_impact(spark, data_dir("odd")).count() > 0
