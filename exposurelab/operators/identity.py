"""Identity stitching: visitor ids to accounts, first touches, and linked identity components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOUCH_COLUMNS = ("kind", "guid", "visitor_id", "user_id", "coi_shown", "sec")


def _stitched_touches(windowed: DataFrame, pairs: DataFrame, by_kind: bool) -> DataFrame:
    """(kind, guid, participant_id, coi_shown, earliest) before the final minimum.

    Visitor events are reduced to one row per (kind, guid, visitor, arm) before the stitching
    join, so the join sees first touches rather than raw events. A visitor id paired with several
    accounts yields one row per account; one with none keeps its own id.
    """
    ev = windowed.select(*TOUCH_COLUMNS)
    visitor_firsts = (
        ev.where(F.col("visitor_id").isNotNull() & F.col("coi_shown").isNotNull())
        .groupBy("kind", "guid", "visitor_id", "coi_shown")
        .agg(F.min("sec").alias("earliest"))
    )
    keys = ["kind", "visitor_id"] if by_kind else ["visitor_id"]
    stitched = visitor_firsts.join(pairs.select(*keys, "user_id"), keys, "left").select(
        "kind", "guid", F.coalesce("user_id", "visitor_id").alias("participant_id"), "coi_shown", "earliest"
    )
    account_only = (
        ev.where(F.col("visitor_id").isNull() & F.col("user_id").isNotNull() & F.col("coi_shown").isNotNull())
        .groupBy("kind", "guid", F.col("user_id").alias("participant_id"), "coi_shown")
        .agg(F.min("sec").alias("earliest"))
    )
    return stitched.unionByName(account_only)


def shared_pairs(idmap: DataFrame) -> DataFrame:
    """Distinct (user_id, visitor_id) pairs over both event kinds."""
    return idmap.select("user_id", "visitor_id").distinct()


def first_touch(windowed: DataFrame, idmap: DataFrame, shared: bool = False) -> DataFrame:
    """Earliest second per (kind, guid, participant_id, coi_shown) after stitching.

    `windowed` holds events inside item windows (copies may remain: a minimum ignores them).
    `idmap` is the per-kind identity map; with shared=True the pairs of both kinds stitch
    views and downloads alike.
    """
    pairs = shared_pairs(idmap) if shared else idmap
    touches = _stitched_touches(windowed, pairs, by_kind=not shared)
    return touches.groupBy("kind", "guid", "participant_id", "coi_shown").agg(F.min("earliest").alias("earliest"))


def stitched_pairs(windowed: DataFrame, idmap: DataFrame, shared: bool = False) -> DataFrame:
    """view_download_pairs straight from stitched touches, skipping the per-kind grouping.

    The touches are repartitioned once by (guid, participant_id): that layout serves the
    pairing here and, downstream, the author anti-join and the earliest-arm window, which all
    key on (guid, participant_id) — one shuffle instead of three. Touches are already reduced
    to first touches per visitor or account, so no map-side combine is lost.
    """
    pairs = shared_pairs(idmap) if shared else idmap
    touches = _stitched_touches(windowed, pairs, by_kind=not shared).repartition("guid", "participant_id")
    return view_download_pairs(touches)


def view_download_pairs(first_touches: DataFrame) -> DataFrame:
    """First view and first download of each (guid, participant_id, coi_shown) side by side.

    A conditional minimum over one grouping replaces a full outer join of the two kinds; a
    download in the other arm stays in its own row and is not credited.
    """
    return first_touches.groupBy("guid", "participant_id", "coi_shown").agg(
        F.min(F.when(F.col("kind") == "view", F.col("earliest"))).alias("earliest_view"),
        F.min(F.when(F.col("kind") == "download", F.col("earliest"))).alias("earliest_download"),
    )


def identity_components(events: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Connected components of visitor ids and accounts linked by shared events.

    Min-label propagation with DataFrame joins: every node starts with its own label
    (type + ':' + id); each round a node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (labels are nodes of the same component, so
    this only shortens chains). Rounds repeat until no label changes, with no cap. Lineage is
    cut by checkpoints in the session's checkpoint folder, so a lost executor recomputes at
    most one round.
    """
    from exposurelab.session import checkpoint_dir

    checkpoint_dir(events.sparkSession)
    visitor = F.concat(F.lit("visitor:"), F.col("visitor_id"))
    account = F.concat(F.lit("account:"), F.col("user_id"))
    nodes = (
        events.where(F.col("visitor_id").isNotNull())
        .select(F.lit("visitor").alias("node_type"), F.col("visitor_id").alias("node_id"))
        .unionByName(
            events.where(F.col("user_id").isNotNull()).select(F.lit("account").alias("node_type"), F.col("user_id").alias("node_id"))
        )
        .distinct()
        .withColumn("node", F.concat_ws(":", "node_type", "node_id"))
    )
    links = (
        events.where(F.col("visitor_id").isNotNull() & F.col("user_id").isNotNull())
        .select(visitor.alias("src"), account.alias("dst"))
        .distinct()
    )
    edges = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        proposals = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.min("label").alias("_cand"))
            .withColumnRenamed("dst", "node")
        )
        stepped = labels.join(proposals, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("_cand", "label")).alias("_new")
        )
        jumped = stepped.join(
            labels.select(F.col("node").alias("_new"), F.col("label").alias("_via")), "_new", "left"
        ).select("node", "label", F.least("_new", F.coalesce("_via", "_new")).alias("_new"))
        nxt = jumped.select("node", F.col("_new").alias("label"), (F.col("_new") < F.col("label")).alias("_changed"))
        nxt = nxt.checkpoint() if rounds % checkpoint_every == 0 else nxt
        changed = nxt.where(F.col("_changed")).limit(1).count() > 0
        labels = nxt.select("node", "label")
        if not changed:
            break
    return nodes.join(labels, "node").select("node_type", "node_id", F.col("label").alias("component"))
