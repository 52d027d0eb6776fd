"""A toxicity score that finds misspelt terms and tells quotation from abuse.

A lexicon of abusive terms (words, and stems that take any ending) is learnt from labelled
documents and held as a trie. Words of a text run through a Levenshtein automaton intersected with
that trie: its states are trie nodes reached with a number of edits, so one pass over a word
compares it with the whole lexicon and ends as soon as no term is near. Each term found is
weighed by the words around it before the evidence of a document is combined.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelab.llm.common import labelled_rows, saved

STEM = "*"
STEM_LENGTHS = range(4, 9)
TOXIC_FROM = 0.7
# Characters around a term that decide whether it is quoted or reported.
WINDOW = 60
REMEMBERED = 1_000_000
_WORD = re.compile(r"\w+")
_REPORTED = re.compile(
    r"\b(?:said|says|wrote|writes|called|quote|quoted|word|term|slur|meaning|means|defined|sagte|nannte|wort|dit|appelé|mot|dijo|llamó|palabra)\b"
)
_QUOTES = "\"“”„«»"


@dataclass
class Lexicon:
    """Terms with the share of documents they mark as toxic, and a cached automaton over them.

    `terms` maps a word, or a stem ending in "*", to (share, edits allowed). `others` are words
    near a term that are no misspellings of it.
    """

    terms: dict[str, tuple[float, int]]
    others: frozenset[str] = frozenset()
    nodes: list[dict[str, int]] = field(default_factory=lambda: [{}], repr=False)
    ends: dict[int, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # A stem ends in a node of its own, below that of the word with the same letters.
        for term in self.terms:
            at = 0
            for c in term:
                if c not in self.nodes[at]:
                    self.nodes[at][c] = len(self.nodes)
                    self.nodes.append({})
                at = self.nodes[at][c]
            self.ends[at] = term
        self.letters = {c for node in self.nodes for c in node}
        self.room = [0] * len(self.nodes)
        for at in range(len(self.nodes) - 1, -1, -1):
            own = self.terms[self.ends[at]][1] if at in self.ends else 0
            self.room[at] = max([own, *(self.room[child] for child in self.nodes[at].values())])
        self.states: list[dict[int, int]] = [{0: 0}]
        self.numbers: dict[tuple, int] = {((0, 0),): 0}
        self.steps: dict[tuple[int, str], int] = {}

    def _step(self, state: int, c: str) -> int:
        """The state after reading `c`. The first letter must be right, which keeps ordinary short words apart."""
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.room[node] and edits < reached.get(node, 99):
                reached[node] = edits
                if STEM in self.nodes[node]:
                    reach(self.nodes[node][STEM], edits)
                if state:
                    for child in self.nodes[node].values():
                        reach(child, edits + 1)

        for node, edits in self.states[state].items():
            if self.ends.get(node, "").endswith(STEM):
                reached[node] = min(edits, reached.get(node, 99))
            if c in self.nodes[node]:
                reach(self.nodes[node][c], edits)
            if state:
                reach(node, edits + 1)
                for child in self.nodes[node].values():
                    reach(child, edits + 1)
        key = tuple(sorted(reached.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
        return self.numbers[key]

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term within its allowed edits, and the number of edits."""
        if word in self.others:
            return None
        state = 0
        for c in word:
            step = state, c if c in self.letters else ""
            state = self.steps.get(step, -1) if step in self.steps else self.steps.setdefault(step, self._step(*step))
            if not self.states[state]:
                return None
        near = [(edits, self.ends[node]) for node, edits in self.states[state].items() if node in self.ends and edits <= self.terms[self.ends[node]][1]]
        return min(near)[::-1] if near else None


def _context(text: str, start: int, end: int) -> float:
    """1 for a term used plainly, less if it stands in quotation marks or is reported."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    quoted = sum(before.count(q) for q in _QUOTES) % 2 == 1 and any(q in after for q in _QUOTES)
    return 0.5 if quoted else 0.65 if _REPORTED.search(before[-25:]) else 1.0


class Scorer:
    """Scores texts; remembers words already looked up, within a bound."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.clean, self.found = lexicon, set(), {}

    def hits(self, words: set[str]) -> set[str]:
        new = words - self.clean
        for word in new.difference(self.found):
            if hit := self.lexicon.match(word):
                self.found[word] = hit
            else:
                self.clean.add(word)
        if len(self.clean) > REMEMBERED:
            self.clean = set()
        return new.intersection(self.found)

    def score(self, text: str | None) -> float:
        """One minus the chance that every term found is harmless; 0 without any."""
        low = (text or "").lower()
        hits = self.hits(set(_WORD.findall(low)))
        if not hits:
            return 0.0
        harmless = 1.0
        for m in _WORD.finditer(low):
            if m.group() in hits:
                term, edits = self.found[m.group()]
                harmless *= 1 - self.lexicon.terms[term][0] * 0.9**edits * _context(low, *m.span())
        return 1 - harmless


def _tokens(words: set[str]) -> set[str]:
    return words | {w[:n] + STEM for w in words for n in STEM_LENGTHS if len(w) > n}


def _count(rows: DataFrame, tokens_of) -> DataFrame:
    """(token, toxic, clean): in how many documents of each label a token occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((t, y) for text, y in zip(batch["text"], batch["label"]) for t in tokens_of(set(_WORD.findall((text or "").lower()))))
            yield pd.DataFrame([(t, n * (y == 1), n * (y != 1)) for (t, y), n in seen.items()], columns=["token", "toxic", "clean"])

    counted = rows.select("text", "label").mapInPandas(count, "token string, toxic long, clean long")
    return counted.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling(toxic: int, clean: int, share: float, tried: int) -> bool:
    """True if so many toxic documents among those with a token are no accident, even with `tried` tokens looked at."""
    total, rate = toxic + clean, toxic / (toxic + clean)
    if rate < 0.8 or rate <= share:
        return False
    distance = rate * math.log(rate / share) + ((1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0)
    return total * distance > math.log(tried / 0.01)


def _cover(documents: list[set[str]], telling: dict[str, tuple[int, int]], least: int) -> list[str]:
    """The tokens that explain the toxic documents, strongest first.

    Words that copies of one toxic document share by accident look telling too. They are left out
    because stronger tokens explain those documents already.
    """
    chosen: list[str] = []
    while documents:
        counts = Counter(t for d in documents for t in d)
        top = max(counts.values(), default=0)
        if top < least:
            break
        words = {t: n for t, n in counts.items() if not t.endswith(STEM)}
        best_word = Counter()
        for word, n in words.items():
            for k in STEM_LENGTHS:
                best_word[word[:k] + STEM] = max(best_word[word[:k] + STEM], n)
        new: list[str] = []
        for token, n in sorted(counts.items(), key=lambda x: (not x[0].endswith(STEM), len(x[0]), x[0])):
            under = any(token[:k] + STEM in new for k in STEM_LENGTHS if k <= len(token.removesuffix(STEM)))
            if 2 * n >= top and not under and (token in words or n >= 1.5 * best_word[token]):
                new.append(token)
        if not new:
            break
        chosen += new
        documents = [d for d in documents if d.isdisjoint(new)]
    return chosen


def learn(documents: DataFrame, labels: DataFrame, rows: int = 40_000) -> Lexicon:
    """Learn the lexicon from about `rows` of the documents labelled in `labels` (doc_id, toxic 0 or 1).

    Equal texts count once. Tokens are first counted in toxic documents, then the frequent ones in
    the others. A stem is kept instead of its words where it occurs in many more toxic documents
    than any one of them.
    Misspellings of a term are accepted, except words that near which clean documents use too.
    """
    labelled = saved(labelled_rows(documents, labels, "toxic", rows).groupBy("text").agg(F.max("label").alias("label")), "toxicity-rows")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, total = sizes.get(1.0, 0), sum(sizes.values())
    if not toxic or toxic == total:
        return Lexicon({})
    least = max(3, toxic // 500)
    frequent = {r["token"] for r in _count(labelled.where("label = 1"), _tokens).where(F.col("toxic") >= least).select("token").collect()}
    known = labelled.sparkSession.sparkContext.broadcast(frequent)
    counts = {r["token"]: (r["toxic"], r["clean"]) for r in _count(labelled, lambda words: _tokens(words) & known.value).collect()}
    telling = {t: n for t, n in counts.items() if _telling(*n, toxic / total, len(counts))}
    marked = labelled.sparkSession.sparkContext.broadcast(set(telling))

    @F.pandas_udf("array<string>")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(_tokens(set(_WORD.findall((t or "").lower()))) & marked.value) for t in texts])

    explained = [set(r[0]) for r in labelled.where("label = 1").select(marks(F.col("text"))).collect()]
    terms = {}
    for token in _cover(explained, telling, least):
        n, clean = telling[token]
        # Any ending may follow a stem, so it must be a letter longer.
        letters = len(token) - 2 * token.endswith(STEM)
        edits = 0 if letters < 5 else 1 if letters < 9 else 2
        terms[token] = (n + 1) / (n + clean + 1.1), edits
    lexicon = Lexicon(terms)

    def misspelt(words: set[str]) -> set[str]:
        return {word for word in words if (hit := lexicon.match(word)) and hit[1]}

    # A misspelling that a few clean documents quote still stands mostly in toxic ones.
    others = _count(labelled, misspelt).where("clean > 0 AND toxic < 4 * clean").select("token").collect()
    return Lexicon(terms, frozenset(r["token"] for r in others))


def with_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `toxicity` (0 to 1) for every whole text; NULL and empty texts get 0. A column of that name is replaced."""
    terms, others = lexicon.terms, lexicon.others

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(Lexicon(terms, others))
        for texts in batches:
            yield pd.Series(np.fromiter((scorer.score(t) for t in texts), float, len(texts)))

    return documents.drop("toxicity").withColumn("toxicity", toxicity(F.col("text")))
