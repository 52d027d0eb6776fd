"""The language model against enumeration of all labellings, invented switched texts and held-out documents."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from exposurelab.llm import jobs, language
from exposurelab.llm.common import read
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string"
# Two invented languages that share letters but not syllables.
SYLLABLES = {"xa": "ba no ri tu le".split(), "xb": "ab on ir ut el".split()}


def text(rng, lang, count):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def test_messages_equal_all_labellings():
    rng = np.random.default_rng(3)
    lengths = np.array([1, 5, 2])
    evidence, transitions = rng.uniform(0.1, 2, (8, 3)), rng.uniform(0.1, 2, (3, 3))
    forward, backward = language.messages(evidence, lengths, transitions)
    got = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    at = 0
    for length in lengths:
        want = np.zeros((length, 3))
        for path in product(range(3), repeat=int(length)):
            weight = transitions[:, path[0]].sum() * np.prod([evidence[at + t, k] for t, k in enumerate(path)])
            weight *= np.prod([transitions[a, b] for a, b in zip(path, path[1:])])
            for t, k in enumerate(path):
                want[t, k] += weight
        assert np.allclose(got[at : at + length], want / want.sum(axis=1, keepdims=True))
        at += length


def test_blocks_join_to_one_long_sequence():
    rng = np.random.default_rng(4)
    count = 3 * language.BLOCK + 5
    evidence, transitions = rng.uniform(0.1, 2, (count, 2)), np.array([[2.0, 0.5], [0.3, 1.0]])
    forward, backward = language.messages(evidence, np.array([count]), transitions)
    state = np.full(2, 0.5)
    for t in range(count):
        state = state @ transitions * evidence[t]
        state /= state.sum()
        assert np.allclose(forward[t], state)
    state = np.full(2, 0.5)
    for t in range(count - 1, -1, -1):
        assert np.allclose(backward[t], state)
        state = transitions @ (state * evidence[t])
        state /= state.sum()


def test_switched_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(k, text(rng, lang, rng.randint(5, 60)), lang) for k, lang in enumerate(["xa", "xb"] * 60)]
    model = language.learn(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ["xa", "xb"]
    mostly = text(rng, "xa", 30) + " " + text(rng, "xb", 10)
    odd = [
        (1, mostly, "xa"), (2, text(rng, "xb", 30_000), "xb"), (3, None, "und"), (4, "", "und"), (5, "12 ½ ² !?\n", "und"),
        (None, text(rng, "xb", 9), "xb"), (1, mostly, "xa"), (6, "x" * 50_000 + " " + text(rng, "xa", 20), "xa"),
    ]
    # The column `found` has the name that the operator would use itself; `score` is replaced.
    documents = spark.createDataFrame([(*r, "kept", 5) for r in odd], "doc_id long, text string, want string, found string, score int")
    got = language.with_language(documents, model).collect()
    assert len(got) == len(odd) and all(r.lang_pred == r.want and r.found == "kept" and 0 <= r.score <= 1 for r in got)
    share = next(r.score for r in got if r.doc_id == 1)
    assert abs(share - 0.75) < 0.1


def test_without_labels_everything_is_unknown(spark):
    none = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    model = language.learn(none)
    assert [(r.lang_pred, r.score) for r in language.with_language(none, model).collect()] == [("und", 0.0)]
    assert language.with_language(none.limit(0), model).count() == 0


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = jobs.document_languages(spark, folder).join(read(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
