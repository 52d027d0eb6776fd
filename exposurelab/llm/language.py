"""Language identification for texts that may switch languages between words.

A linear-chain conditional random field labels every word with a language. A word's evidence comes
from its letters (n-grams, and affixes, which are n-grams that touch an end of the word) and from a
lexicon of frequent words; learned transitions carry the context from word to word. Forward and
backward messages give each word's probabilities, and a document gets the language that most of
its words are expected to be in.

Labels exist per document only. Training therefore splices stretches of differently labelled
documents into code-switched sequences, so that switches are seen and learned. Every partition
improves the weights on its own sequences, and the weights are averaged between rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.llm.common import free_name, saved

UNKNOWN = "und"
# Labelled documents used for fitting, at most about, of each language; prediction covers every document.
ROWS_PER_LANGUAGE = 1000
LEXICON_WORDS = 1000
ORDERS = (2, 3, 4)
BUCKETS = 1 << 17
# Mean words between two switches in the training sequences.
STRETCH = 12
ROUNDS, STEPS, RATE, RIDGE = 3, 15, 0.15, 1e-5
PARTITIONS = 8
# Words are scored in blocks side by side; the length changes only the speed.
BLOCK = 32
# Words scored at once, and distinct words that a task remembers, before it starts afresh.
SLICE_WORDS = 200_000
REMEMBERED = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (orders x characters) of joined words, and where each word starts.

    The number BUCKETS stands for no feature: an n-gram that would run into the next word.
    """
    joined = "".join(f"\x02{w}\x03" for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.flatnonzero(codes == 2)
    word = np.cumsum(codes == 2)
    found = np.full((len(ORDERS), len(codes)), BUCKETS, np.int32)
    rolling = codes.copy()
    for n in range(2, max(ORDERS) + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in ORDERS and len(rolling):
            inside = word[: len(rolling)] == word[n - 1 :]
            mixed = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found[ORDERS.index(n), : len(rolling)][inside] = (mixed[inside] >> np.uint64(40)) % np.uint64(BUCKETS)
    return found, starts


def messages(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages (each scaled to sum 1) of all words of all sequences.

    `evidence` (words x labels) and `transitions` are positive factors. Blocks of every sequence are
    multiplied out side by side, joined in order, and then filled in.
    """
    labels = len(transitions)
    blocks = -(-lengths // BLOCK)
    first_word = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    first_block = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    owner = np.repeat(np.arange(len(lengths)), blocks)
    inner = np.arange(len(owner)) - first_block[owner]
    begin = first_word[owner] + inner * BLOCK
    size = np.minimum(lengths[owner] - inner * BLOCK, BLOCK)
    scaled = lambda m: m / m.sum(axis=-1, keepdims=True)

    product = np.broadcast_to(np.eye(labels), (len(owner), labels, labels)).copy()
    for j in range(BLOCK):
        live = size > j
        step = product[live] @ transitions * evidence[begin[live] + j][:, None, :]
        product[live] = step / step.sum(axis=(1, 2), keepdims=True)

    enter = np.full((len(owner), labels), 1 / labels)
    leave = np.full((len(owner), labels), 1 / labels)
    for j in range(1, int(blocks.max(initial=0))):
        now = first_block[blocks > j] + j
        enter[now] = scaled(np.einsum("bi,bij->bj", enter[now - 1], product[now - 1]))
        back = (first_block + blocks - 1)[blocks > j] - j
        leave[back] = scaled(np.einsum("bij,bj->bi", product[back + 1], leave[back + 1]))

    forward, backward = np.empty_like(evidence), np.empty_like(evidence)
    state = enter
    for j in range(BLOCK):
        live = size > j
        state = scaled(state[live] @ transitions * evidence[begin[live] + j])
        forward[begin[live] + j] = state
        begin, size = begin[live], size[live]
        if not len(begin):
            break
    begin = first_word[owner] + inner * BLOCK
    size = np.minimum(lengths[owner] - inner * BLOCK, BLOCK)
    state = leave.copy()
    for j in range(BLOCK - 1, -1, -1):
        live = size > j
        at = begin[live] + j
        backward[at] = state[live]
        state[live] = scaled((state[live] * evidence[at]) @ transitions.T)
    return forward, backward


@dataclass
class LanguageModel:
    """Weights per letter feature (the last row, for no feature, stays zero), per lexicon and per transition."""

    languages: list[str]
    lexicon: dict[str, int]
    letters: np.ndarray
    lexical: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, found: np.ndarray, starts: np.ndarray, listed: np.ndarray) -> np.ndarray:
        total = sum(self.letters[row] for row in found)
        return np.add.reduceat(total, starts, axis=0) + self.lexical[listed]

    def listed(self, words: list[str]) -> np.ndarray:
        """The language whose lexicon holds each word, or the number of languages for none."""
        return np.array([self.lexicon.get(w, len(self.languages)) for w in words], np.int32)

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's words as rows of `scores`; every distinct word is scored once."""
        used = set().union(*texts)
        if self.scores is None or len(self.known) + len(used) > REMEMBERED:
            self.known, self.scores = {}, np.zeros((0, len(self.languages)), np.float32)
        new = list(used.difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate((self.scores, self.word_scores(*letter_features(new), self.listed(new))))
        return [np.fromiter(map(self.known.__getitem__, t), np.int32, len(t)) for t in texts]

    def predict(self, texts: list[list[str]]) -> np.ndarray:
        """Expected share of each text's words in each language; zeros for a text without words."""
        numbers = self.numbers(texts)
        lengths = np.array([len(n) for n in numbers])
        shares = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(lengths)
        if len(some):
            evidence = factors(self.scores[np.concatenate([numbers[k] for k in some])])
            forward, backward = messages(evidence, lengths[some], np.exp(self.transitions))
            both = forward * backward
            both /= both.sum(axis=1, keepdims=True)
            starts = np.concatenate(([0], np.cumsum(lengths[some])[:-1]))
            shares[some] = np.add.reduceat(both, starts, axis=0) / lengths[some][:, None]
        return shares


def factors(scores: np.ndarray) -> np.ndarray:
    """exp of the scores, scaled so that the largest of each word is 1 and none vanishes."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0)).astype(float)


def spliced(texts: list[list[str]], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """One long sequence of words and labels: stretches of all texts in random order."""
    stretches = []
    for text, label in zip(texts, labels):
        cuts = np.cumsum(rng.geometric(1 / STRETCH, len(text))) if text else []
        ends = [0, *[int(c) for c in cuts if c < len(text)], len(text)]
        stretches += [(text[a:b], label) for a, b in zip(ends, ends[1:]) if b > a]
    order = rng.permutation(len(stretches))
    words = [w for k in order for w in stretches[k][0]]
    return words, np.repeat([stretches[k][1] for k in order], [len(stretches[k][0]) for k in order]).astype(int)


def improve(model: LanguageModel, words: list[str], gold: np.ndarray, steps: int) -> None:
    """Raise the likelihood of a labelled sequence by adaptive gradient steps on all weights."""
    distinct, place = np.unique(np.array(words, object), return_inverse=True)
    found, starts = letter_features(list(distinct))
    listed = model.listed(list(distinct))
    size = np.diff(np.append(starts, found.shape[1]))
    count, labels = len(words), len(model.languages)
    truth = np.eye(labels)[gold]
    switches = np.zeros((labels, labels))
    np.add.at(switches, (gold[:-1], gold[1:]), 1)
    weights = [model.letters, model.lexical, model.transitions]
    seen = [np.full(w.shape, 1e-8) for w in weights]
    for _ in range(steps):
        evidence = factors(model.word_scores(found, starts, listed)[place])
        passed = np.exp(model.transitions)
        forward, backward = messages(evidence, np.array([count]), passed)
        both = forward * backward
        error = truth - both / both.sum(axis=1, keepdims=True)
        right = backward[1:] * evidence[1:]
        left = forward[:-1] / np.einsum("ti,ij,tj->t", forward[:-1], passed, right)[:, None]
        by_word = np.stack([np.bincount(place, error[:, k], len(distinct)) for k in range(labels)], axis=1)
        by_letter = np.repeat(by_word, size, axis=0)
        slopes = [
            np.stack([sum(np.bincount(row, by_letter[:, k], BUCKETS + 1) for row in found) for k in range(labels)], axis=1),
            np.stack([np.bincount(listed, by_word[:, k], labels + 1) for k in range(labels)], axis=1),
            switches - passed * (left.T @ right),
        ]
        slopes[0][-1] = 0
        for w, s, total in zip(weights, slopes, seen):
            s = s / count - RIDGE * w
            total += s * s
            w += RATE * s / np.sqrt(total)


def _fitting_rows(documents: DataFrame, rows: int) -> DataFrame:
    """(text, lang) of at most about `rows` documents of each language, chosen by a hash of the id."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return labelled.join(totals, "lang").where(place * F.col("total") < rows).select("text", "lang")


def learn(documents: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on documents with a non-NULL lang; without any, every prediction is "und"."""
    chosen = saved(_fitting_rows(documents, rows), "language-rows")
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    counts = chosen.select("lang", F.explode(cut("text")).alias("word")).groupBy("word", "lang").agg(F.count("*").alias("n"))
    everywhere = F.sum("n").over(Window.partitionBy("word"))
    telling = counts.withColumn("all", everywhere).where((F.col("n") > 0.8 * F.col("all")) & (F.col("n") >= 5))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    lexicon = telling.withColumn("rank", rank).where(F.col("rank") <= LEXICON_WORDS).select("word", "lang").collect()
    size = len(languages)
    number = {lang: k for k, lang in enumerate(languages)}
    model = LanguageModel(
        languages, {r.word: number[r.lang] for r in lexicon},
        np.zeros((BUCKETS + 1, size), np.float32), np.zeros((size + 1, size), np.float32), np.zeros((size, size)),
    )
    if size < 2:
        return model
    # The chosen rows are bounded, so a few partitions hold them and the driver averages as many weights.
    dealt = saved(chosen.repartition(PARTITIONS, F.xxhash64("text")), "language-parts")

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches]).sort_values(["text", "lang"])
        words, gold = spliced([words_of(t) for t in rows["text"]], rows["lang"].map(number).to_numpy(int), np.random.default_rng(7))
        if len(words) > 1:
            improve(model, words, gold, STEPS)
            weights = [w.astype(np.float32).tobytes() for w in (model.letters, model.lexical, model.transitions)]
            yield pd.DataFrame([weights], columns=["letters", "lexical", "transitions"])

    for _ in range(ROUNDS):
        parts = dealt.mapInPandas(train, "letters binary, lexical binary, transitions binary").collect()
        for name in ("letters", "lexical", "transitions") if parts else ():
            weights = getattr(model, name)
            mean = np.mean([np.frombuffer(p[name], np.float32) for p in parts], axis=0)
            setattr(model, name, mean.reshape(weights.shape).astype(weights.dtype))
    return model


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the expected share of the text's words in that language.

    Whole texts are read. NULL texts and texts without a letter get "und" and 0. Existing columns
    of these two names are replaced; equal texts get equal results.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if not model.languages:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            cut, shares, held = [], [np.zeros((0, len(model.languages)))], 0
            for k, text in enumerate(texts):
                # Digits of other kinds count as word characters but are no letters.
                cut.append([w for w in words_of(text) if w.isalpha() or any(map(str.isalpha, w))])
                held += len(cut[-1])
                if held >= SLICE_WORDS or k == len(texts) - 1:
                    shares.append(model.predict(cut))
                    cut, held = [], 0
            found = np.concatenate(shares)
            best = found.argmax(axis=1)
            score = found[np.arange(len(found)), best]
            names = np.where(score > 0, np.array(model.languages, object)[best], UNKNOWN)
            yield pd.DataFrame({"lang_pred": names, "score": np.minimum(score, 1.0)})

    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    found = free_name(documents, "found")
    return documents.select(*rest, predict("text").alias(found)).select(*rest, f"{found}.lang_pred", f"{found}.score")
