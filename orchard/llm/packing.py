"""Pack tokenized documents into training windows of a fixed length.

Documents longer than a window are first cut into full windows. The rest of
each document goes, longest first, into the open window with the least room
that still holds it (best-fit decreasing); a segment tree over remaining room
finds that window in logarithmic time. Every task packs its own documents,
a bounded number of tokens at a time, so nothing is gathered anywhere.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import give_back_memory, utf8

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on overflow the fast encoder's stack.
_LONG_BLANKS = r"\s{5000}"
#: Full windows that a task hands on together.
_AT_ONCE = 1024


@cache
def _fast_encoder(folder: str):
    """A fast encoder, and a pattern for texts that only the vocabulary's own
    one takes: very long blanks, and names of added tokens, which have ids of
    their own. On other texts both give the same ids."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    added, _ = json.JSONDecoder().raw_decode(content, content.index("[", content.index('"added_tokens"')))
    names = [re.escape(token["content"]) for token in added]
    return (tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
            re.compile("|".join([_LONG_BLANKS, *names])))


@cache
def _full_encoder(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The byte-level BPE ids of a text (32-bit unsigned)."""
    fast, not_fast = _fast_encoder(folder)
    if not_fast.search(text):
        return np.array(_full_encoder(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return fast.encode_to_numpy(text, disallowed_special=())


class OpenWindows:
    """Windows that still have room, found by the least sufficient room.

    A segment tree over the possible amounts of room counts the open windows
    with each amount.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.by_room[room].append(window)
            self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room >= need."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """(window, offset) of each piece and the number of windows; pieces are
    placed by decreasing length, ties in their given order."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    opened, free = 0, OpenWindows(window)
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take_tightest(lengths[at])
        if found is None:
            found, opened = (opened, window), opened + 1
        number, room = found
        placed[at] = (number, window - room)
        free.add(number, room - lengths[at])
    return placed, opened


_SCHEMA = "{key} {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizers: str, key: str = "doc_id", text: str = "text", window: int = 1024,
         end_id: int = 0, batch_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece: the document's key, ``start`` of the piece in it,
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` of the piece in
    its window, and ``ids`` as little-endian unsigned 32-bit numbers.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed as often as they occur, each in a run of pieces
    of its own. Full windows leave a task at once; it packs the rests of
    documents after every ``batch_tokens`` ids and at its end. Sequence ids hold the partition's
    number in their upper bits. ``tokenizers`` is the vocabularies' folder.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = _SCHEMA.format(key=f"`{key}`", kind=kind)
    columns = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        give_back_memory()
        sequence = TaskContext.get().partitionId() << 33
        full, rests, held = [], [], 0

        def close() -> pd.DataFrame:
            nonlocal rests, held, sequence
            rests.sort(key=lambda r: (-len(r[3]), r[0] is None, r[0] or 0, r[1]))
            placed, opened = best_fit([len(r[3]) for r in rests], window)
            rows = [(k, start, len(ids), n, sequence + number, offset, ids.tobytes())
                    for (k, start, n, ids), (number, offset) in zip(rests, placed)]
            sequence += opened
            rests, held = [], 0
            return pd.DataFrame(rows, columns=columns)

        for batch in batches:
            for k, raw in zip(batch["key"], batch["text"]):
                ids = np.append(token_ids(raw.decode("utf-8", "replace"), tokenizers), np.uint32(end_id)).astype("<u4")
                n = len(ids)
                for start in range(0, n - window + 1, window):
                    full.append((k, start, window, n, sequence, 0, ids[start:start + window].tobytes()))
                    sequence += 1
                    if len(full) == _AT_ONCE:
                        yield pd.DataFrame(full, columns=columns)
                        full = []
                if n % window:
                    rests.append((k, n - n % window, n, ids[n - n % window:].copy()))
                held += n
                if held >= batch_tokens:
                    yield close()
        yield pd.DataFrame(full, columns=columns)
        yield close()

    return docs.select(F.col(key).alias("key"), utf8(text).alias("text")).mapInPandas(packed, schema)
