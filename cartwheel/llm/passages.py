"""Remove passages of many words that occur anywhere else, found with suffix automata.

The stretches of text that share an anchor form one small reference. Its
suffix automaton is built text by text, and each text is streamed through the
automaton of those before it: the length matched at every word (the matching
statistics) tells which runs of words the others have. A second pass in
reverse order does the same for those after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.hashing import byte_values, run_hashes, word_bounds
from cartwheel.llm.repeats import covered, repeated_runs, with_runs

WIDTH = 35
GRAM = 8
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _extend(self, last: int, symbol) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][symbol]
            fits = self.length[known] == self.length[at] + 1
            self.link[new] = known if fits else self._split(at, known, symbol)
        return new

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, known: int, symbol) -> int:
        """A state of its own for the shorter substrings that ``known`` stands for."""
        short = self._state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while at >= 0 and self.next[at].get(symbol) == known:
            self.next[at][symbol] = short
            at = self.link[at]
        return short

    def matches(self, sequence: list) -> Iterator[int]:
        """For each place, the length of the longest known substring that ends there."""
        at = length = 0
        for symbol in sequence:
            while at and symbol not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            if symbol in self.next[at]:
                at = self.next[at][symbol]
                length += 1
            yield length


def mark_passages(pieces: list[tuple[bytes, int]], width: int = WIDTH) -> list[np.ndarray]:
    """For each text, the words at which a run starts that another of the texts has too."""
    texts = [piece.split() for piece, _ in pieces]
    starts = [set() for _ in texts]
    for order in (range(len(texts)), range(len(texts) - 1, -1, -1)):
        automaton = SuffixAutomaton()
        for k in order:
            starts[k].update(i - width + 1 for i, n in enumerate(automaton.matches(texts[k])) if n >= width)
            automaton.add(texts[k])
    return [np.array(sorted(s), np.int32) for s in starts]


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begins, ends = word_bounds(text)
    return run_hashes(byte_values(text), begins, ends), begins, ends


def remove_passages(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and the kept words.

    A word goes if it lies in ``width`` consecutive words that start anywhere
    else too, be it in the same document. Null and empty texts have no words;
    of repeated rows every shared passage goes. An empty table gives an empty
    result; columns other than doc_id and text are not read.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                words = text.split()
                gone = covered(len(words), width, found)
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
                out.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    found = repeated_runs(documents, _words, lambda pieces: mark_passages(pieces, width), width, min(GRAM, width), earlier=False)
    return with_runs(documents, found).mapInArrow(keep, RESULT)
