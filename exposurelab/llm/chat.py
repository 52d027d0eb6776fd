"""Formatting conversations with a chat template treated as a black box.

Training on assistant turns needs to know which characters of the formatted text belong to them.
Instead of asking the template, successive prefixes of a conversation are rendered and compared:
what a turn adds to the output is its span, and rendering a marker in place of its text shows
where in the span the text stands. A template that changes earlier output when a turn is added
is reported, and its turns are then located in the full output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_CONTROL = re.compile(r"<(?=/?s>)|\[(?=/?(?:INST|SYS|ROLE)\b)")
_TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]|<s>\[SYS\] (?P<system>.*?) \[/SYS\]|<s>\[ROLE (?P<role>.*?)\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?) </s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Break up control strings inside a text so that it can be restored exactly."""
    return _CONTROL.sub(lambda m: m.group() + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """[INST] markers for users, plain text closed by </s> for assistants."""
    out = []
    for role, text in turns:
        body = escape(text)
        if role == "user":
            out.append(f"<s>[INST] {body} [/INST]")
        elif role == "assistant":
            out.append(f" {body} </s>")
        elif role == "system":
            out.append(f"<s>[SYS] {body} [/SYS]")
        else:
            out.append(f"<s>[ROLE {escape(role).replace(']', chr(92) + ']')}] {body} [/ROLE]")
    return "".join(out)


def read_turns(formatted: str) -> list[Turn]:
    """The turns in a text made by `instruction_template`."""
    turns = []
    for m in _TURN.finditer(formatted):
        kind = "other" if m["other"] is not None else m.lastgroup
        turns.append((unescape(m["role"].replace("\\]", "]")) if kind == "other" else kind, unescape(m[kind])))
    return turns


@dataclass
class Rendered:
    """A formatted conversation; spans are (start, end) of each turn's text, None if the template leaves it out."""

    text: str
    spans: list[tuple[int, int] | None]
    rewrites_history: bool


def _marker(turns: list[Turn], whole: str) -> str:
    """A string that occurs neither in the conversation nor in what the template makes of it."""
    said = "\n".join([whole, *[part for turn in turns for part in turn]])
    number = 0
    while (marker := f"\ue000{number}\ue001") in said:
        number += 1
    return marker


def _text_span(template: Template, turns: list[Turn], k: int, marker: str, whole: str) -> tuple[int, int] | None:
    """Where the text of turn k stands in `whole`, the output for `turns`."""
    probe = template([*turns[:k], (turns[k][0], marker), *turns[k + 1 :]])
    at = probe.find(marker)
    return None if at < 0 else (at, len(whole) - (len(probe) - at - len(marker)))


def render(turns: list[Turn], template: Template = instruction_template) -> Rendered:
    """Format a conversation and locate every turn's text in the output.

    Every prefix is rendered once and compared with the one before it. As long as each continues the
    last, a span found in a prefix holds in the full output; otherwise spans are found in the latter.
    """
    whole = template(turns)
    marker = _marker(turns, whole)
    spans, before = [], ""
    for k in range(len(turns)):
        now = template(turns[: k + 1]) if k + 1 < len(turns) else whole
        if not now.startswith(before):
            return Rendered(whole, [_text_span(template, turns, j, marker, whole) for j in range(len(turns))], True)
        spans.append(_text_span(template, turns[: k + 1], k, marker, now))
        before = now
    return Rendered(whole, spans, False)


FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: int, end: int>>, rewrites_history boolean"


def formatted_conversations(conversations: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation: its formatted text, the spans of assistant texts and whether the template rewrites history.

    Rows are taken in order of turn, then role and text; NULL turns come first, NULL texts and roles
    are empty, repeated rows are repeated turns, and rows without conv_id form one conversation.
    A conversation is rendered as a whole, so it must fit in one task.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                said = [(t["role"], t["text"]) for t in turns]
                done = render(said, template)
                loss = [{"start": s[0], "end": s[1]} for s, (role, _) in zip(done.spans, said) if s and role == "assistant"]
                rows.append((None if pd.isna(conv_id) else int(conv_id), done.text, loss, done.rewrites_history))
            out = pd.DataFrame(rows, columns=["conv_id", "formatted", "loss_spans", "rewrites_history"])
            yield out.astype({"conv_id": "Int64"})

    return grouped.mapInPandas(write, FORMATTED)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in each formatted text: counts and SHA-256 digests of its turns and of the text under the loss mask."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                hashes = [sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss)]
                rows.append((None if pd.isna(conv_id) else int(conv_id), len(turns), hashes[0], len(loss), hashes[1], len(text)))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])
            yield out.astype({"conv_id": "Int64"})

    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(read, DIGESTS)
