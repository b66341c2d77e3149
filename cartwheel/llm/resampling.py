"""Draw the documents that resemble a target, by importance resampling.

A text's features are its runs of one to three words, hashed into buckets. How
much more frequent a bucket is in the target than in the corpus is its gain;
a document weighs the sum of its features' gains. Random numbers that depend
on the doc_id alone are added to the weights, and the highest scores are
drawn: a sample without repeats in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cartwheel.llm.steps import stored

BUCKETS = 10_000
LONGEST_RUN = 3
#: What separates words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes that are split at once, so that a very long text needs no more memory than a short one.
PART = 1 << 14
SHARE = 0.05
LEAST_WORDS = 20
SEED = 42


def _part_buckets(part: bytes, known: int, split: Split) -> tuple[np.ndarray, int]:
    """Buckets of the features that end behind the first ``known`` words, and the offset of the last words but one.

    Every window runs from the start of a word to the end of the same or a
    later one. A longer window's CRC continues that of the window one word shorter.
    """
    starts, ends = zip(*[offsets for _, offsets in split.pre_tokenize_str(part.decode("latin-1"))])
    windows = list(map(crc32, [part[a:b] for a, b in zip(starts, ends)]))
    further = [part[a:b] for a, b in zip(ends, ends[1:])]
    found = windows[known:]
    for size in range(1, LONGEST_RUN):
        windows = list(map(crc32, further[size - 1 :], windows))
        found += windows[max(0, known - size) :]
    return np.array(found, np.uint32) % BUCKETS, starts[1 - LONGEST_RUN] if len(starts) >= LONGEST_RUN else 0


def feature_buckets(text: str, split: Split) -> np.ndarray:
    """The buckets of all features of ``text``.

    With one space between words, every feature is a slice of the line. The
    splitter sees each byte as a character, so that offsets are places in UTF-8.
    """
    line = b" ".join(text.encode().translate(_LOWERED).split())
    found, start, end, known = [np.zeros(0, np.uint16)], 0, 0, 0
    while start < len(line):
        end = line.find(b" ", max(start + PART, end + 1))
        end = len(line) if end < 0 else end
        buckets, again = _part_buckets(line[start:end], known, split)
        found.append(buckets.astype(np.uint16))
        if end == len(line):
            break
        known = LONGEST_RUN - 1 if again else line.count(b" ", start, end) + 1
        start += again
    return np.concatenate(found)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = Split(Regex(SEPARATORS), "removed")
    for batch in batches:
        buckets = [feature_buckets(text.as_py() or "", split).tobytes() for text in batch["text"]]
        yield pa.record_batch({"doc_id": batch["doc_id"], "buckets": pa.array(buckets, pa.binary())})


def text_features(texts: DataFrame) -> DataFrame:
    """(doc_id, buckets): the buckets of each text's features, as unsigned 16-bit numbers."""
    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(_features, f"doc_id {key}, buckets binary")


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets in batch["buckets"]:
            counts += np.bincount(np.frombuffer(buckets.as_buffer(), np.uint16), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": found, "n": counts[found]})


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its own first."""
    found = features.select("buckets").mapInArrow(_histogram, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, with one added to every count."""
    all_s, all_t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    gain = lambda s, t: math.floor(1000 * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t)))
    return np.array([gain(s, t) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(buckets.as_buffer(), np.uint16) for buckets in batch["buckets"]]
            sizes, weights = [len(f) for f in features], [int(gains[f].sum()) for f in features]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])

    return run


def chance(doc_id: str, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on ``seed`` and the doc_id alone (null: as if empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their number from 1 in ``order``. Ranges of the order are numbered side by side."""
    ranges = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return ranges.join(before, "_range").select(
        *rows.columns, (F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))).alias(name)
    )


def resample(
    documents: DataFrame, target: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each document; a rank means that it is drawn.

    ``target`` holds examples of the wanted kind in ``text``. Of the documents
    with ``least_words`` or more, ``share`` (rounded down) are drawn, the
    highest scores first, ties by doc_id. Null texts have no words and weigh
    nothing; repeated rows are documents of their own; an empty target weighs
    all texts by the corpus alone; an empty corpus gives an empty result.
    """
    features = stored(text_features(documents))
    examples = text_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(examples))
    key = features.schema["doc_id"].dataType.simpleString()
    scored = stored(
        features.mapInArrow(_weights(gains), f"doc_id {key}, n_features long, weight long")
        .withColumn("score", F.col("weight") + chance("doc_id", seed))
    )
    # n words make n + (n - 1) + (n - 2) features
    enough = F.col("n_features") >= sum(max(0, least_words - k) for k in range(LONGEST_RUN))
    drawn = math.floor(scored.where(enough).count() * round(share * 1_000_000) / 1_000_000)
    order = [F.desc("score"), F.asc("doc_id")]
    numbered = ranked(scored.where(enough), order, "_rank").select(
        *scored.columns, F.when(F.col("_rank") <= drawn, F.col("_rank")).cast("long").alias("rank")
    )
    return numbered.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
