"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each constant is a complete query over the raw tables registered as views under their own
names. Tests run them next to the Spark jobs and compare the rows; they are statements of the
expected result, written independently of the DataFrame code, not a second implementation path.
Timestamps are compared as UTC wall-clock values.
"""

# Study calendar (UTC): baseline start, experiment start, enrolment end, experiment end.
_B = "TIMESTAMP '2020-03-17 20:37:53.449468'"
_S = "TIMESTAMP '2020-04-21 20:37:53.449468'"
_N = "TIMESTAMP '2020-05-11 20:37:53.449468'"
_X = "TIMESTAMP '2020-05-26 20:37:53.449468'"
_B19 = "TIMESTAMP '2019-03-17 20:37:53.449468'"
_S19 = "TIMESTAMP '2019-04-21 20:37:53.449468'"
_X19 = "TIMESTAMP '2019-05-26 20:37:53.449468'"

_BOOL = "CASE WHEN lower(trim({v})) IN ('true', 't') THEN TRUE WHEN lower(trim({v})) IN ('false', 'f') THEN FALSE END"

_ITEMS = f"""
items AS (
  SELECT id, provider_id, created AT TIME ZONE 'UTC' AS created, modified AT TIME ZONE 'UTC' AS modified,
         machine_state, date_published AT TIME ZONE 'UTC' AS date_published,
         date_withdrawn AT TIME ZONE 'UTC' AS date_withdrawn, has_coi, article_doi, spam_status,
         ever_public, is_published
  FROM preprint
),
elig_pp AS (
  SELECT * FROM items
  WHERE date_published BETWEEN {_S} AND {_N}
    AND provider_id IS NOT NULL AND provider_id <> 7
    AND (spam_status IS NULL OR spam_status <> 2)
    AND has_coi IS NOT NULL AND ever_public IS TRUE AND is_published IS TRUE
),
elig AS (
  SELECT g._id AS guid, p.date_published
  FROM elig_pp p JOIN guid_registry g ON g.object_id = p.id AND g.content_type_id = 47
)"""

_HISTORY = f"""
logs AS (
  SELECT id, preprint_id, action, created AT TIME ZONE 'UTC' AS created,
         CASE WHEN json_valid(params) THEN json_extract_string(params, '$.value') END AS log_value
  FROM preprint_log
),
hist_rows AS (
  SELECT preprint_id, created AS log_date, action AS log_action, log_value,
         count(*) OVER (PARTITION BY preprint_id) AS n
  FROM logs WHERE action = 'has_coi_updated' AND created >= {_S}
),
history AS (
  SELECT g._id AS guid, pr._id AS pp_provider, p.id AS pp_num, p.machine_state, p.date_withdrawn,
         p.date_published, p.modified, h.log_date, h.log_action, h.log_value, p.has_coi, p.article_doi
  FROM elig_pp p
  LEFT JOIN guid_registry g ON g.object_id = p.id AND g.content_type_id = 47
  LEFT JOIN preprint_provider pr ON pr.id = p.provider_id
  LEFT JOIN (SELECT * FROM hist_rows WHERE n >= 2) h ON h.preprint_id = p.id
)"""

_EV = """
ev AS (
  SELECT DISTINCT event_id, kind, guid, ts AT TIME ZONE 'UTC' AS ts, visitor_id, user_id, coi_shown
  FROM metric_events
)"""

_EVENTS = _EV + """,
win AS (
  SELECT e.*, date_trunc('second', e.ts) AS sec
  FROM ev e JOIN elig i ON e.guid = i.guid
  WHERE date_trunc('second', e.ts) >= date_trunc('second', i.date_published)
    AND date_trunc('second', e.ts) < date_trunc('second', i.date_published) + INTERVAL 14 DAY
)"""

_IDMAP = """
idmap AS (
  SELECT DISTINCT kind, user_id, visitor_id FROM ev
  WHERE user_id IS NOT NULL AND visitor_id IS NOT NULL
    AND date_trunc('second', ts) BETWEEN TIMESTAMP '2020-04-21 20:37:53' AND TIMESTAMP '2020-05-26 20:37:53'
)"""

_FIRST_TOUCH = """
touches AS (
  SELECT w.kind, w.guid, coalesce(m.user_id, w.visitor_id) AS participant_id, w.coi_shown, w.sec
  FROM win w LEFT JOIN idmap m ON m.kind = w.kind AND m.visitor_id = w.visitor_id
  WHERE w.visitor_id IS NOT NULL AND w.coi_shown IS NOT NULL
  UNION ALL
  SELECT kind, guid, user_id, coi_shown, sec FROM win
  WHERE visitor_id IS NULL AND user_id IS NOT NULL AND coi_shown IS NOT NULL
),
first_touch AS (
  SELECT kind, guid, participant_id, coi_shown, min(sec) AS earliest
  FROM touches GROUP BY ALL
)"""

_CONTRIB = f"""
contrib AS (
  SELECT g._id AS preprint_guid, c.user_guid
  FROM items p
  LEFT JOIN guid_registry g ON g.object_id = p.id AND g.content_type_id = 47
  LEFT JOIN (SELECT pc.preprint_id, ug._id AS user_guid FROM preprint_contributor pc
             LEFT JOIN guid_registry ug ON ug.object_id = pc.user_id AND ug.content_type_id = 18) c
    ON c.preprint_id = p.id
  WHERE p.date_published BETWEEN {_S} AND {_N} AND (p.spam_status IS NULL OR p.spam_status <> 2)
    AND p.provider_id IS NOT NULL AND p.provider_id <> 7
)"""

_PAIRS = """
v AS (SELECT guid, participant_id, coi_shown, earliest AS earliest_view FROM first_touch WHERE kind = 'view'),
d AS (SELECT guid, participant_id, coi_shown, earliest AS earliest_download FROM first_touch WHERE kind = 'download'),
ordered AS (
  SELECT v.guid, v.participant_id, v.coi_shown, v.earliest_view, d.earliest_download,
         CASE WHEN d.earliest_download IS NOT NULL THEN TRUE END AS download_after_view,
         CAST(CASE WHEN d.earliest_download IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS download
  FROM v LEFT JOIN d USING (guid, participant_id, coi_shown)
  WHERE d.earliest_download IS NULL OR d.earliest_download >= v.earliest_view
),
excluded AS (
  SELECT * FROM ordered o
  WHERE NOT EXISTS (SELECT 1 FROM contrib c WHERE c.preprint_guid = o.guid AND c.user_guid = o.participant_id)
),
retained AS (
  SELECT guid, participant_id, coi_shown, earliest_view, earliest_download, download_after_view, download
  FROM (SELECT *, min(earliest_view) OVER (PARTITION BY guid, participant_id) AS m FROM excluded)
  WHERE earliest_view = m
)"""

_HORIZON = f"""
hz_rows AS (
  SELECT guid, pp_provider, machine_state, date_withdrawn, date_published, modified, log_date, article_doi,
         date_published + INTERVAL 14 DAY AS max_log_date,
         CASE WHEN log_date IS NULL THEN NULL WHEN log_date <= date_published THEN 'before_pub' ELSE 'after_pub' END
           AS statement_changed,
         CASE WHEN log_date IS NULL THEN has_coi ELSE {_BOOL.format(v='log_value')} END AS has_coi,
         log_date AS last_change
  FROM history
  WHERE guid IS NOT NULL AND (log_date IS NULL OR log_date <= date_published + INTERVAL 14 DAY)
),
horizon AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY guid ORDER BY log_date DESC NULLS LAST, has_coi DESC NULLS LAST) AS r
    FROM hz_rows) WHERE r = 1
)"""

_EXPOSURES = """
exposures AS (
  SELECT r.guid, r.participant_id, r.coi_shown, r.earliest_view, r.earliest_download, r.download_after_view,
         r.download, h.pp_provider, h.machine_state, h.date_withdrawn, h.date_published, h.modified, h.log_date,
         h.article_doi, h.max_log_date, h.statement_changed, h.has_coi, h.last_change,
         CAST((SELECT count(*) FROM win w WHERE w.kind = 'download' AND w.guid = r.guid
                 AND w.sec <= r.earliest_view) AS BIGINT) AS cum_downloads
  FROM retained r JOIN horizon h USING (guid)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ELIGIBLE_ITEMS = _with(_ITEMS) + "\nSELECT guid, date_published FROM elig"

ELIGIBLE_ITEM_HISTORY = _with(_ITEMS, _HISTORY) + "\nSELECT * FROM history"

ITEM_CONTRIBUTORS = _with(_ITEMS, _CONTRIB) + "\nSELECT preprint_guid, user_guid FROM contrib"

IDENTITY_MAP = _with(_EV, _IDMAP) + "\nSELECT kind, user_id, visitor_id FROM idmap"

FIRST_TOUCH = _with(_ITEMS, _EVENTS, _IDMAP, _FIRST_TOUCH) + "\nSELECT * FROM first_touch"

RETAINED_EXPOSURES = _with(_ITEMS, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS) + "\nSELECT * FROM retained"

ATTRIBUTE_AT_HORIZON = _with(_ITEMS, _HISTORY, _HORIZON) + "\nSELECT * FROM horizon"

EXPOSURE_TABLE = (
    _with(_ITEMS, _HISTORY, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS, _HORIZON, _EXPOSURES)
    + "\nSELECT * FROM exposures"
)

PRIOR_DOWNLOADS_STRICT = (
    _with(_ITEMS, _HISTORY, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS, _HORIZON)
    + """
SELECT r.guid, r.participant_id, r.coi_shown,
       CAST((SELECT count(*) FROM win w WHERE w.kind = 'download' AND w.guid = r.guid
               AND w.sec < r.earliest_view) AS BIGINT) AS cum_downloads_before
FROM retained r JOIN horizon h USING (guid)"""
)

MODEL_FRAME = (
    _with(_ITEMS, _HISTORY, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS, _HORIZON, _EXPOSURES)
    + """,
single AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY participant_id) AS n FROM exposures) WHERE n = 1
)
SELECT guid, participant_id, pp_provider, coi_shown, has_coi, article_doi IS NOT NULL AS pp_published, download,
       cum_downloads, cum_downloads / 100.0 - avg(cum_downloads / 100.0) OVER () AS download_scaled_mean
FROM single"""
)

MULTI_ARM_AUDIT = (
    _with(_ITEMS, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS)
    + "\nSELECT guid, participant_id, count(*) AS n FROM excluded GROUP BY ALL HAVING count(*) > 1"
)

CONTRIBUTOR_SELF_VIEWS = (
    _with(_ITEMS, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS)
    + """
SELECT * FROM ordered o
WHERE EXISTS (SELECT 1 FROM contrib c WHERE c.preprint_guid = o.guid AND c.user_guid = o.participant_id)"""
)

EXPOSURES_PER_PARTICIPANT = (
    _with(_ITEMS, _HISTORY, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS, _HORIZON, _EXPOSURES)
    + """,
per AS (SELECT participant_id, count(*) AS n_rows FROM exposures GROUP BY 1)
SELECT n_rows, count(*) AS participants,
       round_even(100.0 * count(*) / (SELECT count(*) FROM per), 2) AS percent
FROM per GROUP BY 1"""
)


def _histogram(keys: str, where: str, unit: str, name: str) -> str:
    return _with(_ITEMS, _EVENTS) + (
        f"\nSELECT {keys}, date_trunc('{unit}', sec) AS date, count(*) AS {name} FROM win WHERE {where} GROUP BY ALL"
    )


_VISITOR = ("kind, guid, visitor_id, coi_shown", "visitor_id IS NOT NULL AND coi_shown IS NOT NULL")
_ACCOUNT = ("kind, guid, user_id, coi_shown", "visitor_id IS NULL AND user_id IS NOT NULL AND coi_shown IS NOT NULL")
_DOWNLOADS = ("guid", "kind = 'download'")

VISITOR_ACTIVITY_PER_HOUR = _histogram(*_VISITOR, "hour", "event_count")
VISITOR_ACTIVITY_PER_MINUTE = _histogram(*_VISITOR, "minute", "event_count")
VISITOR_ACTIVITY_PER_SECOND = _histogram(*_VISITOR, "second", "event_count")
ACCOUNT_ACTIVITY_PER_HOUR = _histogram(*_ACCOUNT, "hour", "event_count")
ACCOUNT_ACTIVITY_PER_SECOND = _histogram(*_ACCOUNT, "second", "event_count")
ITEM_DOWNLOADS_PER_HOUR = _histogram(*_DOWNLOADS, "hour", "download_count")
ITEM_DOWNLOADS_PER_MINUTE = _histogram(*_DOWNLOADS, "minute", "download_count")
ITEM_DOWNLOADS_PER_SECOND = _histogram(*_DOWNLOADS, "second", "download_count")

DENSE_DOWNLOAD_HISTOGRAM = _with(_ITEMS, _EVENTS) + """,
counts AS (SELECT guid, date_trunc('hour', sec) AS date, count(*) AS n FROM win WHERE kind = 'download' GROUP BY ALL),
grid AS (
  SELECT guid, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS date FROM counts GROUP BY guid
)
SELECT g.guid, g.date, CAST(coalesce(c.n, 0) AS BIGINT) AS download_count
FROM grid g LEFT JOIN counts c USING (guid, date)"""

TOP_VISITORS_PER_ITEM = _with(_ITEMS, _EVENTS) + """
SELECT * FROM (
  SELECT kind, guid, visitor_id, count(*) AS event_count,
         CAST(row_number() OVER (PARTITION BY kind, guid ORDER BY count(*) DESC, visitor_id) AS INTEGER) AS rank
  FROM win WHERE visitor_id IS NOT NULL GROUP BY kind, guid, visitor_id
) WHERE rank <= 5000"""

ACTIVE_WINDOWS = _with(_ITEMS, _EVENTS) + """
SELECT DISTINCT kind, guid, date_trunc('hour', f) AS gte, date_trunc('hour', f) + INTERVAL 1 HOUR AS lt
FROM (SELECT kind, guid, visitor_id, coi_shown, min(sec) AS f FROM win
      WHERE visitor_id IS NOT NULL AND coi_shown IS NOT NULL GROUP BY ALL)"""

ITEM_WINDOW_TOTALS = _with(_ITEMS, _EVENTS) + """
SELECT i.guid,
       CAST(count(*) FILTER (WHERE w.kind = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE w.kind = 'download') AS BIGINT) AS downloads,
       CAST(count(DISTINCT w.visitor_id) AS BIGINT) AS visitors
FROM elig i LEFT JOIN win w USING (guid) GROUP BY i.guid"""

OBSERVATION_WINDOWS = _with(_ITEMS) + """
SELECT guid, CAST(d AS INTEGER) AS day,
       date_trunc('second', date_published) + d * INTERVAL 1 DAY AS gte,
       date_trunc('second', date_published) + (d + 1) * INTERVAL 1 DAY AS lt,
       strftime(date_trunc('second', date_published) + d * INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%S') AS gte_text
FROM elig, range(14) t(d)"""

_COUNTS_YEAR = """
SELECT {year} AS year, pr._id AS provider,
       CASE WHEN p.created < {s} THEN 'pre_exp' ELSE 'during_exp' END AS timeframe,
       CASE WHEN p.machine_state = 'initial' THEN 'not_finished' ELSE 'finished' END AS pp_submit_finished,
       count(*) AS num_pps
FROM items p LEFT JOIN preprint_provider pr ON pr.id = p.provider_id
WHERE p.created BETWEEN {b} AND {x} AND p.provider_id IS NOT NULL AND p.provider_id <> 7
GROUP BY ALL"""

SUBMISSION_COUNTS = (
    _with(_ITEMS)
    + _COUNTS_YEAR.format(year=2020, s=_S, b=_B, x=_X)
    + "\nUNION ALL"
    + _COUNTS_YEAR.format(year=2019, s=_S19, b=_B19, x=_X19)
)

ABANDONMENT_FUNNEL = _with(_ITEMS) + f"""
SELECT a.action, CASE WHEN p.created < {_S} THEN 'pre_exp' ELSE 'during_exp' END AS timeframe, count(*) AS num_pps
FROM items p
LEFT JOIN (SELECT DISTINCT preprint_id, action FROM preprint_log
           WHERE (created AT TIME ZONE 'UTC') >= {_B}) a ON a.preprint_id = p.id
WHERE p.created BETWEEN {_B} AND {_X} AND p.provider_id IS NOT NULL AND p.provider_id <> 7
  AND p.machine_state = 'initial'
GROUP BY ALL"""

UNFINISHED_BY_ATTRIBUTE = _with(_ITEMS) + f"""
SELECT has_coi, count(*) AS num_pp FROM items
WHERE created BETWEEN {_S} AND {_X} AND provider_id IS NOT NULL AND provider_id <> 7 AND machine_state = 'initial'
GROUP BY 1"""

ATTRIBUTE_CHANGE_AUDIT_ROWS = f"""
audit AS (
  SELECT DISTINCT *, CASE WHEN log_date IS NULL THEN NULL WHEN log_date <= date_published THEN 'before_pub'
                     ELSE 'after_pub' END AS statement_changed
  FROM (SELECT *, count(*) OVER (PARTITION BY guid) AS n FROM history)
  WHERE n > 1 AND (log_date IS NULL OR log_date < TIMESTAMP '2020-05-11 20:37:53')
)"""

ATTRIBUTE_CHANGE_AUDIT = _with(_ITEMS, _HISTORY, ATTRIBUTE_CHANGE_AUDIT_ROWS) + """
SELECT guid, statement_changed, count(*) AS n FROM audit GROUP BY ALL"""

ITEMS_CHANGED_IN_BOTH_PHASES = _with(_ITEMS, _HISTORY, ATTRIBUTE_CHANGE_AUDIT_ROWS) + f""",
last AS (
  SELECT * FROM (SELECT *, max(log_date) OVER (PARTITION BY guid, statement_changed) AS m FROM audit
                 WHERE log_date IS NOT NULL) WHERE log_date = m
)
SELECT guid, statement_changed, log_date, date_published, {_BOOL.format(v='log_value')} AS coi_statement_state
FROM (SELECT *, count(*) OVER (PARTITION BY guid) AS k FROM last) WHERE k > 1"""

_EXPOSURE_CHAIN = (_ITEMS, _HISTORY, _EVENTS, _IDMAP, _FIRST_TOUCH, _CONTRIB, _PAIRS, _HORIZON, _EXPOSURES)

_YEAR_COUNTS = _with(_ITEMS) + ",\ncounts AS (" + _COUNTS_YEAR.format(year=2020, s=_S, b=_B, x=_X) + "\nUNION ALL" + _COUNTS_YEAR.format(
    year=2019, s=_S19, b=_B19, x=_X19
) + "\n)"

ABANDONMENT_SHIFT = _YEAR_COUNTS + """,
per AS (
  SELECT provider, timeframe,
         sum(CASE WHEN pp_submit_finished = 'not_finished' THEN num_pps ELSE 0 END) AS u, sum(num_pps) AS t
  FROM counts WHERE year = 2020 GROUP BY ALL
)
SELECT provider,
       max(CASE WHEN timeframe = 'during_exp' THEN u / t END) - max(CASE WHEN timeframe = 'pre_exp' THEN u / t END) AS perc_diff,
       CAST(max(CASE WHEN timeframe = 'during_exp' THEN u END) - max(CASE WHEN timeframe = 'pre_exp' THEN u END) AS BIGINT) AS raw_diff
FROM per GROUP BY provider"""

YEAR_OVER_YEAR_SHIFT = _YEAR_COUNTS + """,
per AS (
  SELECT year, provider,
         CAST(sum(CASE WHEN timeframe = 'during_exp' THEN num_pps END) - sum(CASE WHEN timeframe = 'pre_exp' THEN num_pps END) AS BIGINT) AS d
  FROM counts GROUP BY ALL
)
SELECT a.provider, a.d AS during_pre_diff_2020, b.d AS during_pre_diff_2019
FROM (SELECT * FROM per WHERE year = 2020) a
LEFT JOIN (SELECT * FROM per WHERE year = 2019) b ON a.provider IS NOT DISTINCT FROM b.provider"""

PROVIDER_ARM_CONVERSION = _with(*_EXPOSURE_CHAIN) + """
SELECT pp_provider, coi_shown, count(*) AS exposures, CAST(sum(download) AS BIGINT) AS downloads,
       sum(download) / count(*) AS rate
FROM exposures GROUP BY ALL"""

CONVERSION_BY_DAYS_SINCE_PUBLICATION = _with(*_EXPOSURE_CHAIN) + """
SELECT CAST(floor((epoch(earliest_view) - epoch(date_trunc('second', date_published))) / 86400) AS INTEGER) AS day,
       coi_shown, count(*) AS exposures, CAST(sum(download) AS BIGINT) AS downloads
FROM exposures GROUP BY ALL"""

TIME_TO_DOWNLOAD = _with(*_EXPOSURE_CHAIN) + """
SELECT guid, participant_id, coi_shown, CAST(epoch(earliest_download) - epoch(earliest_view) AS BIGINT) AS seconds
FROM exposures WHERE download = 1"""

ARM_BALANCE = _with(*_EXPOSURE_CHAIN) + """,
per AS (SELECT coi_shown, count(DISTINCT participant_id) AS participants FROM exposures GROUP BY 1),
tot AS (SELECT sum(participants) AS n FROM per)
SELECT coi_shown, participants, participants / n AS share,
       (SELECT sum((participants - n / 2.0) ^ 2 / (n / 2.0)) FROM per) AS chi_square
FROM per, tot"""

PARTICIPANT_ITEM_SEQUENCES = _with(_ITEMS, _EVENTS, _IDMAP, _FIRST_TOUCH) + """,
per AS (SELECT participant_id, guid, min(earliest) AS f FROM first_touch WHERE kind = 'view' GROUP BY ALL)
SELECT participant_id, list(guid ORDER BY f, guid) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM per GROUP BY participant_id"""

ENRICHED_EVENTS = _with(_ITEMS, _EV) + """
SELECT e.event_id, e.kind, e.guid, g.object_id AS preprint_id, pr._id AS pp_provider, p.date_published,
       CAST(epoch(date_trunc('second', e.ts)) - epoch(date_trunc('second', p.date_published)) AS BIGINT)
         AS seconds_since_publication
FROM ev e
LEFT JOIN guid_registry g ON g._id = e.guid AND g.content_type_id = 47
LEFT JOIN items p ON p.id = g.object_id
LEFT JOIN preprint_provider pr ON pr.id = p.provider_id"""

EVENT_QUALITY_REPORT = _with(_EV) + """,
d AS (SELECT *, CAST(ts AS DATE) AS day FROM ev),
flags AS (
  SELECT day, 'no_item' AS reason FROM d WHERE guid IS NULL
  UNION ALL SELECT day, 'not_an_item' FROM d
    WHERE guid IS NOT NULL AND guid NOT IN (SELECT _id FROM guid_registry WHERE content_type_id = 47)
  UNION ALL SELECT day, 'no_arm' FROM d WHERE coi_shown IS NULL
  UNION ALL SELECT day, 'no_identity' FROM d WHERE visitor_id IS NULL AND user_id IS NULL
  UNION ALL SELECT day, 'download_without_view' FROM d x
    WHERE kind = 'download' AND guid IS NOT NULL AND visitor_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM d v WHERE v.kind = 'view' AND v.guid = x.guid AND v.visitor_id = x.visitor_id)
),
copies AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) - count(DISTINCT event_id) AS rows
  FROM metric_events GROUP BY 1
)
SELECT day, reason, count(*) AS rows FROM flags GROUP BY ALL
UNION ALL SELECT day, 'redelivered', CAST(rows AS BIGINT) FROM copies WHERE rows > 0"""

_CHANGES = f"""
changes AS (
  SELECT id, preprint_id, created AT TIME ZONE 'UTC' AS created,
         {_BOOL.format(v="CASE WHEN json_valid(params) THEN json_extract_string(params, '$.value') END")} AS value
  FROM preprint_log WHERE action = 'has_coi_updated'
)"""

COI_CHANGE_LOG = _with(_CHANGES) + "\nSELECT id, preprint_id, created, value FROM changes"

ITEM_ATTRIBUTE_HISTORY = _with(_CHANGES) + """
SELECT id, preprint_id, created AS valid_from,
       lead(created) OVER (PARTITION BY preprint_id ORDER BY created, id) AS valid_to, value
FROM changes"""

ATTRIBUTE_AT_VIEW = _with(*_EXPOSURE_CHAIN, _CHANGES) + """,
resolved AS (
  SELECT x.guid, x.participant_id, x.coi_shown, x.earliest_view, g.object_id AS preprint_id
  FROM exposures x LEFT JOIN guid_registry g ON g._id = x.guid AND g.content_type_id = 47
),
latest AS (
  SELECT r.guid, r.participant_id, r.coi_shown,
         arg_max_null(c.value, (c.created, c.id)) AS v, count(c.id) AS k
  FROM resolved r LEFT JOIN changes c ON c.preprint_id = r.preprint_id AND c.created <= r.earliest_view
  GROUP BY ALL
)
SELECT l.guid, l.participant_id, l.coi_shown,
       CASE WHEN l.k > 0 THEN l.v ELSE p.has_coi END AS has_coi_at_view,
       CASE WHEN l.k > 0 THEN 'log' ELSE 'current' END AS source
FROM latest l
LEFT JOIN resolved r USING (guid, participant_id, coi_shown)
LEFT JOIN items p ON p.id = r.preprint_id"""

QUARANTINE_BUCKET_ERRORS = """
SELECT response_id, guid,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN json_extract(body, '$.aggregations') IS NULL THEN 'no_aggregations' END AS reason
FROM bucket_responses
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR json_extract(body, '$.aggregations') IS NULL"""

INGEST_METRIC_EVENTS = """
SELECT DISTINCT event_id, kind, guid, ts AT TIME ZONE 'UTC' AS ts, visitor_id, user_id, coi_shown
FROM metric_events WHERE guid IS NOT NULL AND kind IN ('view', 'download')"""

_SINGLE = """,
single AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY participant_id) AS n FROM exposures) WHERE n = 1
),
frame AS (
  SELECT guid, participant_id, pp_provider, coi_shown, has_coi, article_doi IS NOT NULL AS pp_published, download,
         cum_downloads, cum_downloads / 100.0 - avg(cum_downloads / 100.0) OVER () AS download_scaled_mean
  FROM single
),
design AS (
  SELECT participant_id, guid, pp_provider, download, 1.0 AS intercept,
         CASE WHEN pp_published THEN 1.0 ELSE 0.0 END AS pp_published, download_scaled_mean,
         CASE WHEN coi_shown THEN 1.0 ELSE 0.0 END AS coi_shown, CASE WHEN has_coi THEN 1.0 ELSE 0.0 END AS has_coi,
         CASE WHEN coi_shown AND has_coi THEN 1.0 ELSE 0.0 END AS coi_shown_has_coi
  FROM frame WHERE coi_shown IS NOT NULL AND has_coi IS NOT NULL
)"""

DESIGN_MATRIX = _with(*_EXPOSURE_CHAIN) + _SINGLE + "\nSELECT * FROM design"

ARM_ATTRIBUTE_CELLS = _with(*_EXPOSURE_CHAIN) + _SINGLE + """
SELECT coi_shown, has_coi, CAST(sum(download) AS BIGINT) AS successes, count(*) AS trials, sum(download) / count(*) AS rate
FROM design GROUP BY ALL"""

STREAMING_ITEM_ACTIVITY = _with(_EV) + """
SELECT guid, kind, date_trunc('hour', date_trunc('second', ts)) AS hour, count(*) AS events
FROM ev WHERE guid IS NOT NULL AND kind IN ('view', 'download') GROUP BY ALL"""

STREAMING_EXPOSURE_TABLE = _with(*_EXPOSURE_CHAIN) + """
SELECT guid, participant_id, coi_shown, earliest_view, download, has_coi, cum_downloads FROM exposures"""

QUERIES = {
    "eligible_items": ELIGIBLE_ITEMS,
    "eligible_item_history": ELIGIBLE_ITEM_HISTORY,
    "item_contributors": ITEM_CONTRIBUTORS,
    "identity_map": IDENTITY_MAP,
    "first_touch": FIRST_TOUCH,
    "retained_exposures": RETAINED_EXPOSURES,
    "attribute_at_horizon": ATTRIBUTE_AT_HORIZON,
    "exposure_table": EXPOSURE_TABLE,
    "prior_downloads_strict": PRIOR_DOWNLOADS_STRICT,
    "model_frame": MODEL_FRAME,
    "multi_arm_audit": MULTI_ARM_AUDIT,
    "contributor_self_views": CONTRIBUTOR_SELF_VIEWS,
    "exposures_per_participant": EXPOSURES_PER_PARTICIPANT,
    "visitor_activity_per_hour": VISITOR_ACTIVITY_PER_HOUR,
    "visitor_activity_per_minute": VISITOR_ACTIVITY_PER_MINUTE,
    "visitor_activity_per_second": VISITOR_ACTIVITY_PER_SECOND,
    "account_activity_per_hour": ACCOUNT_ACTIVITY_PER_HOUR,
    "account_activity_per_second": ACCOUNT_ACTIVITY_PER_SECOND,
    "item_downloads_per_hour": ITEM_DOWNLOADS_PER_HOUR,
    "item_downloads_per_minute": ITEM_DOWNLOADS_PER_MINUTE,
    "item_downloads_per_second": ITEM_DOWNLOADS_PER_SECOND,
    "dense_download_histogram": DENSE_DOWNLOAD_HISTOGRAM,
    "top_visitors_per_item": TOP_VISITORS_PER_ITEM,
    "active_windows": ACTIVE_WINDOWS,
    "item_window_totals": ITEM_WINDOW_TOTALS,
    "observation_windows": OBSERVATION_WINDOWS,
    "submission_counts": SUBMISSION_COUNTS,
    "abandonment_funnel": ABANDONMENT_FUNNEL,
    "unfinished_by_attribute": UNFINISHED_BY_ATTRIBUTE,
    "attribute_change_audit": ATTRIBUTE_CHANGE_AUDIT,
    "items_changed_in_both_phases": ITEMS_CHANGED_IN_BOTH_PHASES,
    "abandonment_shift": ABANDONMENT_SHIFT,
    "year_over_year_shift": YEAR_OVER_YEAR_SHIFT,
    "provider_arm_conversion": PROVIDER_ARM_CONVERSION,
    "conversion_by_days_since_publication": CONVERSION_BY_DAYS_SINCE_PUBLICATION,
    "time_to_download": TIME_TO_DOWNLOAD,
    "arm_balance": ARM_BALANCE,
    "participant_item_sequences": PARTICIPANT_ITEM_SEQUENCES,
    "enriched_events": ENRICHED_EVENTS,
    "event_quality_report": EVENT_QUALITY_REPORT,
    "coi_change_log": COI_CHANGE_LOG,
    "item_attribute_history": ITEM_ATTRIBUTE_HISTORY,
    "attribute_at_view": ATTRIBUTE_AT_VIEW,
    "quarantine_bucket_errors": QUARANTINE_BUCKET_ERRORS,
    "ingest_metric_events": INGEST_METRIC_EVENTS,
    "incremental_event_ingest": INGEST_METRIC_EVENTS,
    "design_matrix": DESIGN_MATRIX,
    "arm_attribute_cells": ARM_ATTRIBUTE_CELLS,
    "streaming_event_dedup": INGEST_METRIC_EVENTS,
    "streaming_item_activity": STREAMING_ITEM_ACTIVITY,
    "streaming_first_touch": FIRST_TOUCH,
    "streaming_exposure_table": STREAMING_EXPOSURE_TABLE,
    "study_run": MODEL_FRAME,
}
