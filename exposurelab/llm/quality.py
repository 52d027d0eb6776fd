"""A quality score from document statistics.

Random Fourier features turn a Gaussian-kernel regression over a dozen statistics of a text into
a linear one. Its normal equations are summed partition by partition, so fitting moves only
fixed-size matrices. Isotonic regression on rows kept out of the fit turns the ridge output into
the share of good documents at that output.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelab.llm.common import labelled_rows, saved

# Labelled rows used for fitting, about; scoring covers every document.
LABELLED_ROWS = 40_000
FEATURES = 256
RIDGE = 1e-3
REJECT_BELOW = 0.3


def _byte_classes() -> np.ndarray:
    classes = np.zeros((256, 7))
    for code in range(256):
        c = chr(code)
        kind = (
            6 if code > 127 else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c in " \t\r\f\v" else 4 if c == "\n" else 5
        )
        classes[code, kind] = 1
    sentence = np.isin(np.arange(256), [ord(c) for c in ".,;:?!'\"-()"])[:, None]
    return np.hstack([classes, sentence])


BYTE_CLASSES = _byte_classes()


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; all are finite, and NULL counts as empty."""
    text = text or ""
    words, lines = text.split(), text.splitlines()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    share = counts / max(counts.sum(), 1)
    some = share[share > 0]
    return [
        *(share @ BYTE_CLASSES),
        float(-(some * np.log(some)).sum()),
        float(np.log1p(len(words))),
        len(text) / n if len(text) < 40 * n else 40.0,
        len(set(words)) / n / (1 + np.log(n)) * 8,
        len(set(zip(words, words[1:]))) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        max(Counter(words).values(), default=0) / n,
        len(set(lines)) / max(len(lines), 1),
    ]


def with_statistics(documents: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return documents.withColumn("_statistics", measure(F.col("text")))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.cos((rows - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([z, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.outputs, self.shares)


def isotonic(outputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of labels by outputs: the middle output and mean label of each pooled block."""
    order = np.argsort(outputs, kind="stable")
    blocks: list[list[float]] = []
    for x, y in zip(outputs[order], labels[order]):
        blocks.append([x, y, 1.0])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            x2, y2, n2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + x2, blocks[-1][1] + y2, blocks[-1][2] + n2]
    x, y, n = np.array(blocks).T
    return x / n, y / n


def fit(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, seed: int = 7) -> QualityModel:
    """Fit on the labelled documents given; `labels` has doc_id and quality (0 or 1).

    Four fifths of the chosen rows fit the ridge weights and one fifth the calibration. Without
    labelled rows every score is 1, so nothing is rejected.
    """
    measured = saved(with_statistics(labelled_rows(documents, labels, "quality", rows)).select("_statistics", "label", "part"), "quality-rows")
    size = len(statistics(None))
    columns = [F.col("_statistics")[k] for k in range(size)]
    moments = measured.agg(F.count("*"), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.nan_to_num(np.array(moments[1 : size + 1], float)), np.maximum(np.nan_to_num(np.array(moments[size + 1 :], float)), 1e-6),
        rng.normal(size=(size, FEATURES)) / np.sqrt(size), rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.ones(1),
    )
    if not moments[0]:
        return model

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["_statistics"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    # The chosen rows are bounded, so a few partitions hold them and the driver adds up as many small matrices.
    parts = measured.where("part > 0").coalesce(16).mapInPandas(equations, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(FEATURES + 1, FEATURES + 2) for r in parts)
    gram = total[:, :-1] + RIDGE * max(total[-1, -2], 1) * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(gram, total[:, -1])
    held = measured.where("part = 0").select("_statistics", "label").toPandas()
    if len(held):
        model.outputs, model.shares = isotonic(model.raw(np.stack(held["_statistics"])), held["label"].to_numpy())
    return model


def with_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) for every document; NULL and empty texts are scored as empty. A column named score is replaced."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]))) if len(texts) else pd.Series([], dtype=float)

    return documents.drop("score").withColumn("score", score(F.col("text")))


def keep_good(documents: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents whose score is at least `reject_below`, after fitting on those with labels."""
    scored = with_score(documents, fit(documents, labels))
    return scored.where(F.col("score") >= reject_below).select([F.col(f"`{c}`") for c in documents.columns])
