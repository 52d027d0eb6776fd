"""Hand-worked fixtures: small invented tables whose exposure table and guardrails were derived by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from exposurelab.config import StudyConfig
from exposurelab.operators import events, exposure, guardrails, identity

HISTORY = "guid STRING, pp_provider STRING, pp_num BIGINT, machine_state STRING, date_withdrawn TIMESTAMP, date_published TIMESTAMP, modified TIMESTAMP, log_date TIMESTAMP, log_action STRING, log_value STRING, has_coi BOOLEAN, article_doi STRING"


def ts(text):
    return dt.datetime.fromisoformat(text)


def history_rows():
    def row(guid, prov, num, pub, log, value, has, doi):
        return (guid, prov, num, "accepted", None, ts(pub), ts("2020-06-01 00:00:00"), ts(log) if log else None,
                "has_coi_updated" if log else None, value, has, doi)

    return [
        row("pa", "prov1", 1, "2020-05-01 10:30:00", None, None, True, "10.0/a"),
        row("pb", "prov2", 2, "2020-05-01 12:00:00", "2020-05-01 11:00:00", "true", True, None),
        row("pb", "prov2", 2, "2020-05-01 12:00:00", "2020-05-03 09:00:00", "false", True, None),
        row("pb", "prov2", 2, "2020-05-01 12:00:00", "2020-05-20 09:00:00", "true", True, None),
        row("pc", "prov1", 3, "2020-05-01 12:00:00", "2020-05-20 09:00:00", "true", False, None),
        row("pc", "prov1", 3, "2020-05-01 12:00:00", "2020-05-21 09:00:00", "false", False, None),
    ]


# Invented events; the comment on each row says what it exercises.
EVENTS = [
    (1, "view", "pa", "2020-05-01 11:00:00", "c1", None, True),  # plain conversion
    (2, "view", "pa", "2020-05-01 11:05:00", "c1", None, True),  # repeat view is ignored
    (3, "download", "pa", "2020-05-01 11:10:00", "c1", None, True),
    (4, "download", "pa", "2020-05-01 11:20:00", "c2", None, False),  # download before view: row excluded
    (5, "view", "pa", "2020-05-01 11:30:00", "c2", None, False),
    (6, "download", "pa", "2020-05-01 11:40:00", "c3", None, True),  # download without view: excluded
    (7, "download", "pa", "2020-05-01 12:00:00.100", "c4", None, False),  # same second as the view
    (8, "view", "pa", "2020-05-01 12:00:00.900", "c4", None, False),
    (9, "view", "pa", "2020-05-01 13:00:00", "c5", "u_author", True),  # contributor of pa: excluded
    (10, "view", "pb", "2020-05-01 13:10:00", "c5", None, True),  # stitched to u_author, kept on pb
    (11, "view", "pa", "2020-05-01 13:20:00", None, "u_staff", True),  # denylisted
    (12, "view", "pa", "2020-05-01 14:00:00", "c6", None, True),  # first arm wins
    (13, "view", "pa", "2020-05-01 14:10:00", "c6", None, False),
    (14, "download", "pa", "2020-05-01 14:20:00", "c6", None, False),  # other arm: not credited
    (15, "download", "pa", "2020-05-01 14:30:00", None, None, None),  # no identity: totals only
    (16, "view", "pa", "2020-05-01 15:00:00", None, "u7", False),  # account without visitor id
    (17, "view", "pb", "2020-05-01 15:10:00", None, "u7", False),  # second item
    (18, "view", "pc", "2020-05-01 15:20:00", "c8", None, True),  # pc has no state inside the horizon
    (19, "view", "pa", "2020-05-16 00:00:00", "c9", None, True),  # outside the window
    (20, "view", "pb", "2020-05-01 16:00:00", "c10", None, True),  # two first views in one second
    (21, "view", "pb", "2020-05-01 16:00:00", "c11", None, False),
    (22, "download", "pb", "2020-05-01 16:00:00", "c10", None, True),
    (23, "view", "pb", "2020-05-01 17:00:00", "c12", None, True),
    (3, "download", "pa", "2020-05-01 11:10:00", "c1", None, True),  # redelivered copy of event 3
]

EXPECTED = {
    ("pa", "c1", True): ("2020-05-01 11:00:00", 1, True, 0),
    ("pa", "c4", False): ("2020-05-01 12:00:00", 1, True, 4),
    ("pa", "c6", True): ("2020-05-01 14:00:00", 0, True, 4),
    ("pa", "u7", False): ("2020-05-01 15:00:00", 0, True, 6),
    ("pb", "u_author", True): ("2020-05-01 13:10:00", 0, False, 0),
    ("pb", "u7", False): ("2020-05-01 15:10:00", 0, False, 0),
    ("pb", "c10", True): ("2020-05-01 16:00:00", 1, False, 1),
    ("pb", "c11", False): ("2020-05-01 16:00:00", 0, False, 1),
    ("pb", "c12", True): ("2020-05-01 17:00:00", 0, False, 1),
}


@pytest.fixture(scope="module")
def pipeline(spark):
    cfg = StudyConfig(denylist=("u_staff",))
    history = spark.createDataFrame(history_rows(), HISTORY)
    items = history.select("guid", "date_published").distinct()
    ev = spark.createDataFrame(
        [(i, k, g, ts(t), v, u, a) for i, k, g, t, v, u, a in EVENTS],
        "event_id BIGINT, kind STRING, guid STRING, ts TIMESTAMP, visitor_id STRING, user_id STRING, coi_shown BOOLEAN",
    )
    contributors = spark.createDataFrame([("pa", "u_author")], "preprint_guid STRING, user_guid STRING")
    windowed = events.events_in_windows(ev, items, cfg, dedupe=True)
    touches = events.events_in_windows(ev, items, cfg, dedupe=False)
    ft = identity.first_touch(touches, events.identity_map(ev, cfg))
    pairs = identity.view_download_pairs(ft)
    retained = exposure.retained_exposures(pairs, contributors, cfg.denylist)
    horizon = exposure.attribute_at_horizon(history, cfg)
    table = exposure.exposure_table(retained, horizon, windowed)
    return cfg, pairs, contributors, table


def test_exposure_table(pipeline):
    _, _, _, table = pipeline
    got = {
        (r.guid, r.participant_id, r.coi_shown): (str(r.earliest_view), r.download, r.has_coi, r.cum_downloads)
        for r in table.collect()
    }
    assert got == EXPECTED


def test_multi_arm_audit(pipeline):
    cfg, pairs, contributors, _ = pipeline
    rows = [tuple(r) for r in exposure.multi_arm_audit(pairs, contributors, cfg.denylist).collect()]
    assert rows == [("pa", "c6", 2)]


def test_exposures_per_participant(pipeline):
    _, _, _, table = pipeline
    rows = sorted(tuple(r) for r in exposure.exposures_per_participant(table).collect())
    assert rows == [(1, 7, 87.5), (2, 1, 12.5)]


def test_model_frame(pipeline):
    cfg, _, _, table = pipeline
    frame = exposure.model_frame(table, cfg)
    rows = frame.collect()
    assert len(rows) == 7
    assert sum(r.download_scaled_mean for r in rows) == pytest.approx(0.0, abs=1e-12)


COUNTS = [
    (2020, "a", "pre_exp", "finished", 80), (2020, "a", "pre_exp", "not_finished", 20),
    (2020, "a", "during_exp", "finished", 90), (2020, "a", "during_exp", "not_finished", 60),
    (2020, "b", "pre_exp", "finished", 10), (2020, "b", "during_exp", "finished", 6),
    (2020, "b", "during_exp", "not_finished", 2), (2020, "c", "during_exp", "finished", 5),
    (2019, "a", "pre_exp", "finished", 50), (2019, "a", "during_exp", "finished", 70),
    (2019, "d", "pre_exp", "finished", 9),
]


def test_guardrail_reports(spark):
    counts = spark.createDataFrame(COUNTS, "year INT, provider STRING, timeframe STRING, pp_submit_finished STRING, num_pps BIGINT")
    shift = {r.provider: (r.perc_diff, r.raw_diff) for r in guardrails.abandonment_shift(counts, 2020).collect()}
    assert shift["a"][0] == pytest.approx(0.2) and shift["a"][1] == 40
    assert shift["b"][0] == pytest.approx(0.25) and shift["b"][1] == 2
    assert shift["c"] == (None, None)
    yoy = {tuple(r)[0]: tuple(r)[1:] for r in guardrails.year_over_year_shift(counts, 2020).collect()}
    assert yoy == {"a": (50, 20), "b": (-2, None), "c": (None, None)}
