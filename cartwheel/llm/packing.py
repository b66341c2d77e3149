"""Pack tokenised documents into sequences of a fixed length, best fit decreasing.

Pieces are placed from the longest to the shortest, each into the open
sequence with the least room that still holds it; a segment tree over the
room left finds that sequence in logarithmic time. Pieces of one length are
interchangeable, so the search runs over counts: ``plan_sequences`` places a
whole run of equal pieces at once and yields the same packing as one piece at
a time. Its input is one count for each possible length, and its output is
bounded by the sequence length alone, whatever the size of the corpus. Spark
numbers the pieces of each length and looks their places up in that plan.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.offsets import number_rows
from cartwheel.llm.text import whole
from cartwheel.session import checkpoint_root

SEQUENCE = 2048
END = 0
CACHED = 1 << 20
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class Encoder(dict):
    """Texts to ids (as little-endian unsigned 32-bit bytes), each distinct chunk encoded once.

    A byte-level tokenizer joins a space to what follows it, so a text may be
    cut before every space that a non-space follows; texts with other spaces
    or with names of special tokens are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        """Ids of a space and the chunk."""
        if not chunk or chunk[0].isspace():
            raise LookupError
        if len(self) >= CACHED:
            self.clear()
        self[chunk] = ids = self._ids(" " + chunk)
        return ids

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return self._ids(text)
        first, *rest = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except LookupError:
            return self._ids(text)


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """One for each worker process, so that its tasks share what has been encoded."""
    return Encoder(path)


def cut(total: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``total`` ids: full ones, after a first one with the remainder."""
    first = total % most or most
    return [(0, first)] + [(start, most) for start in range(first, total, most)]


def document_pieces(documents: DataFrame, tokenizer: str, most: int = SEQUENCE, end: int = END) -> DataFrame:
    """Tokenise every text, end it with id ``end`` and cut it into pieces of at most ``most`` ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_of(tokenizer)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + last
                rows += [
                    (doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]))
                    for k, (start, length) in enumerate(cut(len(ids) // 4, most))
                ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select("doc_id", whole("text").alias("text")).mapInArrow(pieces, PIECES)


class RoomTree:
    """A segment tree over room left (0 to ``most``): how many open sequences have each."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, count: int) -> None:
        at = self.leaves + room
        while at:
            self.counts[at] += count
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        at = self.leaves + length
        if self.counts[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.counts[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.counts[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan_sequences(counts: dict[int, int], most: int = SEQUENCE) -> list[tuple[int, int, int, int]]:
    """Best fit decreasing over ``counts`` (length: number of pieces).

    Returns runs (length, first, sequence, offset): from number ``first`` on,
    the pieces of that length go to ``sequence``, ``sequence + 1`` and so on,
    each at ``offset``, until the next run of that length begins.
    """
    tree = RoomTree(most)
    rooms: dict[int, deque[tuple[int, int]]] = {}  # room: runs of sequences (first, count)
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            room = tree.tightest(length)
            # Once a sequence has taken a piece it has the least room of all
            # that fit, so it is filled with equal pieces before the next one.
            if room is None:
                room = most
                first, size = opened, max(1, left // (most // length))
                opened += size
            else:
                first, size = rooms[room].popleft()
                tree.add(room, -size)
            each = min(left, room // length)
            filled = min(size, left // each)
            for k in range(each):
                plan.append((length, placed, first, most - room + k * length))
                placed += filled
            for kept, start, count in ((room, first + filled, size - filled), (room - each * length, first, filled)):
                if count:
                    rooms.setdefault(kept, deque()).appendleft((start, count))
                    tree.add(kept, count)
    return plan


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with (doc_id, piece, start, length, ids_crc32).

    ``pieces`` is evaluated three times and should be stored.
    """
    # One row for each length, ``most`` at the most.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, most)
    lengths, firsts, sequences, offsets = (np.array(c, dtype=np.int64) for c in (zip(*plan) if plan else [[]] * 4))
    order = np.lexsort((firsts, -lengths))
    lengths, firsts, sequences, offsets = lengths[order], firsts[order], sequences[order], offsets[order]
    begins = np.searchsorted(-lengths, -np.arange(most + 2), side="left")
    ends = np.searchsorted(-lengths, -np.arange(most + 2), side="right")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            run = np.empty(len(length), dtype=np.int64)
            for value in np.unique(length):
                own = length == value
                first = begins[value]
                run[own] = first + np.searchsorted(firsts[first : ends[value]], number[own], side="right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start")] + [
                pa.array(length.astype(np.int64)),
                batch.column("ids_crc32"),
                pa.array(sequences[run] + number - firsts[run]),
                pa.array(offsets[run]),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return number_rows(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number").mapInArrow(place, PLACES)


def pack_documents(documents: DataFrame, tokenizer: str, most: int = SEQUENCE, end: int = END) -> DataFrame:
    """Cut every document into pieces and pack them into sequences of at most ``most`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is the single id ``end``.
    Repeated rows are packed each on its own. An empty table gives an empty
    result; columns other than doc_id and text are not read.
    """
    checkpoint_root(documents.sparkSession)
    return pack_pieces(document_pieces(documents, tokenizer, most, end).checkpoint(), most)
