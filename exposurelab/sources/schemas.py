"""Declared schemas of the raw tables.

Every table is read with its schema stated rather than inferred, so a type drift in the source
fails loudly at the scan instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Hosting services.
    "preprint_provider": "id BIGINT, _id STRING, name STRING",
    # One row per item.
    "preprint": (
        "id BIGINT, provider_id BIGINT, created TIMESTAMP, modified TIMESTAMP, machine_state STRING, "
        "date_published TIMESTAMP, date_withdrawn TIMESTAMP, has_coi BOOLEAN, article_doi STRING, "
        "spam_status INT, ever_public BOOLEAN, is_published BOOLEAN"
    ),
    # Item action log; params is a JSON object.
    "preprint_log": "id BIGINT, preprint_id BIGINT, action STRING, created TIMESTAMP, params STRING",
    # Authorship.
    "preprint_contributor": "id BIGINT, preprint_id BIGINT, user_id BIGINT, bibliographic BOOLEAN, _order INT",
    # Public ids of items, accounts and other objects.
    "guid_registry": "_id STRING, object_id BIGINT, content_type_id INT",
    # View and download log.
    "metric_events": (
        "event_id BIGINT, kind STRING, guid STRING, ts TIMESTAMP, visitor_id STRING, user_id STRING, "
        "coi_shown BOOLEAN"
    ),
    # Archived nested aggregation replies.
    "bucket_responses": (
        "response_id BIGINT, guid STRING, kind STRING, shape STRING, time_unit STRING, "
        "window_start TIMESTAMP, window_end TIMESTAMP, body STRING"
    ),
}

APPLICATION_TABLES = ("preprint", "preprint_log", "preprint_contributor", "guid_registry", "preprint_provider")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])
