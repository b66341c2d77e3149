"""Group the spelling variants of a corpus: words one edit apart, each led to its most frequent form.

Comparing all words would be quadratic. Instead each word generates the words
that one edit turns it into, as hashes, and looks them up in Bloom filters of
the vocabulary, one for each word length, which every task holds. The few that
the filters know are shuffled to an exact join with the vocabulary, which
removes the false ones. Of two words one edit apart only one generates the
other: the longer by deleting, or the one with the smaller letter by replacing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.hashing import mixed
from cartwheel.llm.steps import stored
from cartwheel.llm.text import whole

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The letters of words, once A to Z are in lower case.
LETTERS = np.r_[97:123, 0xC0:0x100].astype(np.uint64)
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: Words of this length or more share one filter.
LONGEST_SHARD = 64
#: Words for each 64-bit block of a filter, and the bits that each sets: about one probe in 150 is a false positive.
WORDS_A_BLOCK = 4
BITS = 4
#: All filters together hold 64 MB at most. Above 33 million words more false positives reach the exact join.
MOST_BLOCKS = 1 << 23
#: Edits generated at once by one task.
CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def vocabulary(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of all texts that are long and frequent enough. Only A to Z change their case."""
    runs = F.regexp_extract_all(
        F.translate(whole("text"), UPPER, LOWER), F.lit(f"([a-zÀ-ÿ]{{{least_length},}})"), F.lit(1)
    )
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in ``words``, code points by word and position) for each length that occurs."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for some in np.array_split(places, len(places) * length // CHUNK + 1):
            codes = np.frombuffer("".join(words[k] for k in some).encode("utf-32-le"), np.uint32)
            yield length, some, codes.reshape(-1, length).astype(np.uint64)


def _slots(hashes: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter that starts at block ``first``, and the bits it sets there."""
    hashes = mixed(hashes)
    bits = np.zeros_like(hashes)
    for k in range(BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return first + ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


def filter_layout(counts: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First block and number of blocks of each length's filter, in proportion to its words."""
    shrink = max(1.0, sum(counts.values()) / WORDS_A_BLOCK / MOST_BLOCKS)
    layout, first = {}, 0
    for length, n in sorted(counts.items()):
        blocks = int(n / WORDS_A_BLOCK / shrink) + 1
        layout[length] = (first, blocks)
        first += blocks
    return layout


def _entries(layout: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in _by_length(batch["word"].to_pylist()):
                blocks, bits = _slots(codes @ _powers(length), *layout[min(length, LONGEST_SHARD)])
                yield pa.record_batch({"block": blocks, "bits": bits.view(np.int64)})

    return run


def word_filters(words: DataFrame, layout: dict[int, tuple[int, int]]) -> np.ndarray:
    """The blocks of all filters. Their number is bounded, whatever the number of words."""
    found = words.mapInArrow(_entries(layout), "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(sum(n for _, n in layout.values()), np.uint64)
    blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return blocks


def _known(hashes: np.ndarray, filters: np.ndarray, shard: tuple[int, int] | None) -> np.ndarray:
    if shard is None:
        return np.zeros(hashes.shape, bool)
    blocks, bits = _slots(hashes, *shard)
    return filters[blocks] & bits == bits


def likely_edits(
    codes: np.ndarray, filters: np.ndarray, layout: dict[int, tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """(row, position, letter) of the edits of equally long words that the filters know; no letter means a deletion."""
    rows, length = codes.shape
    powers = _powers(length)
    terms = codes * powers
    before = np.cumsum(terms, axis=1) - terms
    total = terms.sum(axis=1, keepdims=True)
    # The letters behind a deleted one move one place forward. Of a run of one letter only the first is deleted.
    deleted = before + (total - before - terms) * _INVERSE
    fresh = np.ones(codes.shape, bool)
    fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
    row, at = np.nonzero(fresh & _known(deleted, filters, layout.get(min(length - 1, LONGEST_SHARD))))
    yield row, at, None
    step = max(1, CHUNK // (rows * len(LETTERS)))
    for start in range(0, length, step):
        part = slice(start, start + step)
        replaced = total[:, :, None] + (LETTERS - codes[:, part, None]) * powers[None, part, None]
        later = LETTERS > codes[:, part, None]
        row, at, letter = np.nonzero(later & _known(replaced, filters, layout[min(length, LONGEST_SHARD)]))
        yield row, at + start, LETTERS[letter]


def _candidates(filters, layout: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch["word"].to_pylist(), batch["n"].to_pylist()
            for length, places, codes in _by_length(words):
                step = max(1, CHUNK // (length * len(LETTERS)))
                for start in range(0, len(places), step):
                    for rows, at, letters in likely_edits(codes[start : start + step], filters.value, layout):
                        own = [int(k) for k in places[start + rows]]
                        put = [""] * len(own) if letters is None else map(chr, letters.tolist())
                        near = [words[k][:i] + c + words[k][i + 1 :] for k, i, c in zip(own, at.tolist(), put)]
                        yield pa.record_batch([[words[k] for k in own], [counts[k] for k in own], near], schema=schema)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) one edit apart, in both directions."""
    spark = words.sparkSession
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    layout = filter_layout({r.shard: r.n for r in words.groupBy(shard.alias("shard")).agg(F.count(F.lit(1)).alias("n")).collect()})
    filters = spark.sparkContext.broadcast(word_filters(words.select("word"), layout))
    likely = words.mapInArrow(_candidates(filters, layout), "word string, n long, near string")
    pairs = likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    other = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), other)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each word with a form: the last form that following them leads to.

    Every step doubles the distance covered. A form is at least twice as
    frequent as its word, so a few steps reach every end.
    """
    roots = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.select("word", "root")


def spelling_variants(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each frequent word of the texts.

    Words are runs of the letters A to Z (in lower case) and U+00C0 to U+00FF.
    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them (ties: the first in code-point
    order) if it is at least twice as frequent as the word, else null.
    ``root`` is where following the forms ends, the word itself if it has
    none. Null texts have no words; repeated rows count each time; no words
    give an empty result.
    """
    words = stored(vocabulary(documents, least_length, least_count))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    clear = -F.col("best.less") >= 2 * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(clear, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, -F.col("best.less")).alias("form_n"),
        )
    )
    return forms.join(follow_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
