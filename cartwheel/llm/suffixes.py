"""Remove byte strings that a document with a smaller id has too, found by sorting suffixes.

The stretches that share an anchor have their suffixes sorted deep and
shallow: a multikey quicksort orders them by their first bytes, and a blind
trie, which stores only the places where strings branch, orders those that
still agree. Equal strings are then neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.hashing import byte_values
from cartwheel.llm.repeats import covered, repeated_runs, with_runs

WIDTH = 50
GRAM = 12
SHALLOW = 4
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def multikey_sort(strings: list[bytes], depth: int, shallow: int) -> Iterator[list[bytes]]:
    """Groups of strings that agree in their first ``shallow`` bytes, in order; all are at least that long."""
    stack = [(strings, depth)]
    while stack:
        group, at = stack.pop()
        if at >= shallow or len(group) == 1:
            yield group
            continue
        pivot = group[len(group) // 2][at]
        parts = [], [], []
        for string in group:
            byte = string[at]
            parts[(byte >= pivot) + (byte > pivot)].append(string)
        for part, deeper in ((parts[2], at), (parts[1], at + 1), (parts[0], at)):
            if part:
                stack.append((part, deeper))


class BlindTrie:
    """Strings of one length in order. A node is a string, or [place, {byte: node}] where strings branch."""

    def __init__(self, first: bytes):
        self.root: bytes | list = first

    def add(self, string: bytes) -> None:
        node = self.root
        while isinstance(node, list):  # blindly: bytes between branches are not looked at
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node == string:
            return
        place = next(i for i, (a, b) in enumerate(zip(node, string)) if a != b)
        parent, at = None, self.root
        while isinstance(at, list) and at[0] < place:
            parent, at = at, at[1][string[at[0]]]
        if isinstance(at, list) and at[0] == place:
            at[1][string[place]] = string
            return
        branch = [place, {node[place]: at, string[place]: string}]
        if parent is None:
            self.root = branch
        else:
            parent[1][string[parent[0]]] = branch

    def ordered(self) -> Iterator[bytes]:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, bytes):
                yield node
            else:
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]


def sort_strings(strings: list[bytes], shallow: int = SHALLOW) -> list[bytes]:
    """The distinct strings, all of one length, in order."""
    out = []
    for group in multikey_sort(strings, 0, min(shallow, len(strings[0]))) if strings else ():
        trie = BlindTrie(group[0])
        for string in group[1:]:
            trie.add(string)
        out += trie.ordered()
    return out


def mark_strings(pieces: list[tuple[bytes, int]], width: int = WIDTH) -> list[np.ndarray]:
    """For each text, the bytes at which a string starts that a text with a smaller id has too."""
    strings = [[piece[i : i + width] for i in range(len(piece) - width + 1)] for piece, _ in pieces]
    place = {string: k for k, string in enumerate(sort_strings([s for own in strings for s in own]))}
    ranks = [np.array([place[s] for s in own]) for own in strings]
    first = np.full(len(place), np.iinfo(np.int64).max)
    for own, (_, doc_id) in zip(ranks, pieces):
        first[own] = np.minimum(first[own], doc_id)
    return [np.flatnonzero(first[own] < doc_id).astype(np.int32) for own, (_, doc_id) in zip(ranks, pieces)]


def _bytes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(text) + 1)
    return byte_values(text), places[:-1], places[1:]


def remove_strings(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes.

    A byte of the UTF-8 text goes if it lies in a string of ``width`` bytes
    that also starts in a document with a smaller doc_id; a null doc_id comes
    first. Null texts are empty, and repeated rows do not count against each
    other. An empty table gives an empty result; columns other than doc_id
    and text are not read.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                gone = covered(len(text), width, found)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    found = repeated_runs(documents, _bytes, lambda pieces: mark_strings(pieces, width), width, min(GRAM, width), earlier=True)
    return with_runs(documents, found).mapInArrow(keep, RESULT)
