"""The filter audit equals filters applied one after another to small, invented documents, and its reference SQL."""

from __future__ import annotations

import re
from itertools import permutations

import duckdb
import pytest

from exposurelab.llm import filter_audit, jobs
from tests.conftest import data_dir, normalise, spark_rows

LONG = " ".join(f"w{k}" for k in range(200))
# Invented rows: copies across sources, a repeated id, rows without an id, NULL and blank texts.
DOCUMENTS = [
    (1, LONG, "a"), (2, LONG, "b"), (3, LONG, "b"), (3, LONG, "b"), (4, None, None), (5, "", ""), (6, " \t\n", "a"),
    (7, "x " * 300, "a"), (8, LONG.upper(), "a"), (9, LONG + " 5%", "b"), (10, "Short & LOUD", "b"), (None, LONG, "a"),
    (None, "alone", "a"), (None, "alone", "a"), (2, LONG, "a"), (11, LONG + " " + "É" * 9, None),
]
LABELS = [(2, 1, 0), (2, 0, 1), (3, 1, None), (7, 1, 1), (10, 0, 1), (None, 1, 1), (99, 1, 1)]


def failures(place: int) -> str:
    doc_id, text, _ = DOCUMENTS[place]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rank = lambda i: (i is None, i or 0)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(rank(i) < rank(doc_id) for i, t, _ in DOCUMENTS if (t or "") == text),
    }
    return "".join(k for k, v in fails.items() if v)


def by_hand() -> list[tuple]:
    failed = [failures(k) for k in range(len(DOCUMENTS))]
    labelled = lambda column, doc_id: doc_id is not None and any(r[0] == doc_id and r[column] == 1 for r in LABELS)
    rows = []
    for part in {source or "" for _, _, source in DOCUMENTS}:
        mine = [k for k, d in enumerate(DOCUMENTS) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        found = []
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, letter in enumerate(order, 1):
                failing = {k for k in mine if letter in failed[k]}
                out = left & failing
                left = left - out
                removed_by[letter] += len(out)
                good, toxic = (sum(labelled(c, DOCUMENTS[k][0]) for k in out) for c in (1, 2))
                alone = sum(failed[k] == letter for k in mine)
                found.append((part, "".join(order), step, len(left), len(out), len(failing - out), alone, good, toxic))
        rows += [(*r, removed_by[r[1][r[2] - 1]]) for r in found]
    return rows


def test_every_order_equals_filters_applied_in_turn(spark):
    # The extra columns bear names that the audit uses itself.
    documents = spark.createDataFrame([(*d, 7, "x") for d in DOCUMENTS], "doc_id long, text string, source string, n int, mask string")
    labels = spark.createDataFrame([(*r, "y") for r in LABELS], "doc_id long, quality int, toxic int, good string")
    found = filter_audit.audit(documents, labels).select("part", "filter_order", "step", *jobs.FILTER_COUNTS)
    assert spark_rows(found) == normalise(by_hand())


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(documents, labels).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_interactions_match_sql(spark, folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(folder)}/{name}.parquet')")
    want = con.execute(jobs.filter_interactions_sql()).fetchall()
    assert spark_rows(jobs.filter_interactions(spark, data_dir(folder))) == normalise(want)
