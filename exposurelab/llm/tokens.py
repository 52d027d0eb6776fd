"""Token ids as compressed, searchable shards.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit-plane per bit of an
id, each plane sorted by the bits above it. From the one compressed blob a reader gets any token
by position, how often an id occurs before a position, and where its n-th occurrence is, without
decoding the rest.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelab.llm.common import saved

SHARD_TOKENS = 1_000_000
END_ID = 0
# Distinct pieces of text whose ids a worker remembers before it keeps only those in recent use.
REMEMBERED = 700_000
# Pieces that the tokenizer reads as one string; each call and string has a cost of its own.
JOINED = 200
# The tokenizer never joins text across a space that is followed by a word, so pieces cut there encode alone.
_CUT = re.compile(r"(?= \S)")
# Where this is absent, every space is such a place, and a plain split is several times faster.
_WIDE = re.compile(r"\s (?!\S)")
_MARK = "\ue000"
_HEAD = "<4sIQ"
_MAGIC = b"WVM1"


def pieces(text: str) -> list[str]:
    if _MARK in text or _WIDE.search(text):
        return _CUT.split(text)
    return text.replace(" ", _MARK + " ").split(_MARK)


class Encoder:
    """Encodes whole texts with a byte-level tokenizer file, each distinct piece between spaces once."""

    def __init__(self, path: str):
        # A task has one core; the tokenizer's own threads would only add memory and waiting.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Each character of a byte-level token stands for one byte of text.
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Encode pieces joined into longer strings, and part their ids by the bytes they cover."""
        # Only before a space and a word may a piece follow another one.
        inner, others = [], []
        for piece in new:
            (inner if piece[:1] == " " and piece[1:2].strip() else others).append(piece)
        groups = [inner[k : k + JOINED] for k in range(0, len(inner), JOINED)]
        groups += [[piece] for piece in others]
        # Joined pieces must not form the string of a special token that none of their texts holds.
        self.tokenizer.encode_special_tokens = True
        for k in range(0, len(groups), 50):
            part = groups[k : k + 50]
            for group, code in zip(part, self.tokenizer.encode_batch_fast(["".join(g) for g in part], add_special_tokens=False)):
                ids = np.array(code.ids, np.uint32)
                covered = np.cumsum([len(piece.encode()) for piece in group])
                ends = (np.searchsorted(np.cumsum(self.widths[ids]), covered) + 1) * ids.itemsize
                raw, start = ids.tobytes(), 0
                for piece, end in zip(group, ends.tolist()):
                    self.known[piece] = raw[start:end]
                    start = end

    def _whole(self, text: str) -> np.ndarray:
        self.tokenizer.encode_special_tokens = False
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids that the tokenizer gives for each whole text; a special token's string in a text becomes its id."""
        whole = {k: self._whole(t) for k, t in enumerate(texts) if any(s in t for s in self.special)}
        cut = [[] if k in whole else pieces(t) for k, t in enumerate(texts)]
        used = set().union(*cut)
        new = used.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in used.difference(new)}
        self._learn(list(new))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), dtype=np.uint32) for p in cut]
        return [whole.get(k, ids) for k, ids in enumerate(found)]


def worker_encoder(path: str) -> Encoder:
    """The encoder that this worker process keeps from task to task.

    Task code is shipped by value, so globals of this module are new in every task; the process's
    table of modules is not.
    """
    memory = sys.modules.setdefault("token_encoders", ModuleType("token_encoders"))
    if path not in vars(memory):
        setattr(memory, path, Encoder(path))
    return getattr(memory, path)


def pack(ids: np.ndarray) -> bytes:
    """The wavelet matrix of `ids`: a header, then the planes from the highest bit down."""
    planes = max(int(ids.max(initial=0)).bit_length(), 1)
    out, rest = [struct.pack(_HEAD, _MAGIC, planes, len(ids))], ids.astype(np.uint16 if planes <= 16 else np.uint32)
    for bit in range(planes - 1, -1, -1):
        ones = rest & rest.dtype.type(1 << bit) != 0
        out.append(np.packbits(ones, bitorder="little").tobytes())
        rest = np.concatenate((rest[~ones], rest[ones]))
    return b"".join(out)


class WaveletMatrix:
    """Reads a blob made by `pack`."""

    BLOCK = 64

    def __init__(self, blob: bytes):
        magic, self.planes, self.size = struct.unpack_from(_HEAD, blob)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        width = -(-self.size // 8)
        raw = np.frombuffer(blob, np.uint8, self.planes * width, struct.calcsize(_HEAD)).reshape(self.planes, width)
        self.bits = np.zeros((self.planes, -(-width // 8) * 8), np.uint8)
        self.bits[:, :width] = raw
        self.words = self.bits.view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate((np.zeros((self.planes, 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
        self.zeros = self.size - self.before[:, -1]

    def _ones(self, plane: int, position: int) -> int:
        """Set bits of a plane before a position."""
        word, bit = divmod(position, self.BLOCK)
        rest = int(self.words[plane, word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane, word]) + rest.bit_count()

    def _select(self, plane: int, one: bool, nth: int) -> int:
        """Position of the nth (from 0) set or unset bit of a plane."""
        totals = self.before[plane] if one else np.arange(self.before.shape[1]) * self.BLOCK - self.before[plane]
        word = int(np.searchsorted(totals, nth, side="right")) - 1
        bits = np.unpackbits(self.words[plane, word : word + 1].view(np.uint8), bitorder="little")
        return word * self.BLOCK + int(np.flatnonzero(bits == one)[nth - int(totals[word])])

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for plane in range(self.planes):
            ones = self._ones(plane, position)
            bit = int(self.words[plane, position // self.BLOCK]) >> position % self.BLOCK & 1
            value = value << 1 | bit
            position = int(self.zeros[plane]) + ones if bit else position - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (self.planes - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position `end`, or in all."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, nth: int) -> int:
        """Position of the nth (from 0) occurrence of a token."""
        start, stop = self._range(token, self.size)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        position = start + nth
        for plane in range(self.planes - 1, -1, -1):
            one = bool(token >> (self.planes - 1 - plane) & 1)
            position = self._select(plane, one, position - int(self.zeros[plane]) if one else position)
        return position

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        rest = np.zeros(self.size, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            ones = np.unpackbits(self.bits[plane], count=self.size, bitorder="little").view(bool)
            zeros, wider = int(self.zeros[plane]), np.empty_like(rest)
            wider[~ones] = rest[:zeros]
            wider[ones] = rest[zeros:] | rest.dtype.type(1 << (self.planes - 1 - plane))
            rest = wider
        return rest.astype("<u4")


SHARDS = "part int, number int, tokens long, doc_ids array<long>, lengths array<long>, matrix binary"


def _write(batches: Iterator[pd.DataFrame], tokenizer: str, shard_tokens: int) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    encoder, part, number = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
    names: list[int | None] = []
    codes: list[np.ndarray] = []

    def shard() -> pd.DataFrame:
        ids = np.concatenate(codes)
        row = (part, number, len(ids), list(names), [len(c) for c in codes], pack(ids))
        return pd.DataFrame([row], columns=["part", "number", "tokens", "doc_ids", "lengths", "matrix"])

    held = 0
    for batch in batches:
        for k in range(0, len(batch), 500):
            rows = batch.iloc[k : k + 500]
            for name, code in zip(rows["doc_id"], encoder.encode(rows["text"].tolist())):
                names.append(None if pd.isna(name) else int(name))
                codes.append(np.append(code, np.uint32(END_ID)))
                held += len(codes[-1])
                if held >= shard_tokens:
                    yield shard()
                    names, codes, held, number = [], [], 0, number + 1
    if codes:
        yield shard()


def token_shards(documents: DataFrame, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every whole text and return the written shards in ascending doc_id order.

    Each document's ids end with END_ID. A shard (one row: part, number, tokens, doc_ids, lengths,
    matrix) holds whole documents, about `shard_tokens` ids of them. NULL texts are empty, rows
    without an id come first, repeated rows stay repeated. `tokenizer` is the path of a tokenizers
    file that every executor can read.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInPandas(lambda batches: _write(batches, tokenizer, shard_tokens), SHARDS), "token-shards", **{"parquet.block.size": 8 << 20})


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from zlib import crc32

    for batch in batches:
        for row in batch.itertuples():
            ids = WaveletMatrix(row.matrix).tokens()
            ends = np.cumsum(row.lengths)
            sums = [crc32(ids[b - n : b].tobytes()) for b, n in zip(ends, row.lengths)]
            names = pd.array(row.doc_ids, dtype="Int64")
            yield pd.DataFrame(
                {"part": row.part, "number": row.number, "doc_id": names, "inside": ends - row.lengths, "n_tokens": row.lengths, "ids_crc32": sums}
            )


def read_back(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, decoded from the shards.

    start counts the ids of all documents before it. It is summed in two levels, parts and then
    shards within a part, so that only one short row per part meets in one task. Shards are decoded
    where they are read; only the short rows of documents are joined with the sums.
    """
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    before = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    starts = shards.select("part", "number", before.alias("before")).join(parts, "part").select("part", "number", (F.col("offset") + F.col("before")).alias("first"))
    found = shards.select("part", "number", "doc_ids", "lengths", "matrix").mapInPandas(
        _read, "part int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, ["part", "number"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
