"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is its runs of five words, each weighted by how often it occurs
there and how rare it is in the corpus. Improved consistent weighted sampling
draws 48 of them so that two documents draw the same one with a probability
equal to their weighted Jaccard similarity. Documents that agree in a whole
band of draws are compared in full, and similar ones form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.hashing import mixed, window_hashes, word_hashes
from cartwheel.operators.graph import component_labels
from cartwheel.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
#: Two documents at the threshold agree in at least one of 12 bands of 4 draws with probability 0.998.
BANDS, ROWS = 12, 4
#: Shingles are counted by 16 bits of their hash: the table of document
#: frequencies has this size for a corpus of any size.
CELLS = 1 << 16


def shingles(text: bytes, width: int = SHINGLE) -> np.ndarray:
    """The text's runs of ``width`` words as distinct sorted 32-bit numbers; the low half is the cell.

    The n-th occurrence of a run is an element of its own, so that sums over
    elements count term frequencies. A text with fewer words is one run.
    """
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.uint32)
    runs = np.sort(window_hashes(words, min(width, len(words))))
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    nth = np.arange(len(runs)) - np.repeat(first, np.diff(np.r_[first, len(runs)]))
    own = mixed(runs + nth.astype(np.uint64)) >> np.uint64(48)
    return np.unique(((own << np.uint64(16)) | (runs & np.uint64(CELLS - 1))).astype(np.uint32))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
        yield key, text.as_py()


def rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each cell, from all of ``texts`` (text_key, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for _, text in _texts(batch):
                found[np.unique(shingles(text) & np.uint32(CELLS - 1))] += 1
                documents += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, CELLS)), pa.array(np.r_[documents, found])], ["cell", "n"]
        )

    # One row for each cell, however many documents there are.
    rows = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS + 1)
    counts[rows["cell"] + 1] = rows["n"]
    return np.log1p((1 + counts[0]) / (1 + counts[1:])).astype(np.float32)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    seeds = random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    r = random.gamma(2, 1, CELLS).astype(np.float32)
    return seeds, r, np.log(random.gamma(2, 1, CELLS)).astype(np.float32), random.random(CELLS, np.float32)


def draws(elements: np.ndarray, weights: np.ndarray, tables) -> np.ndarray:
    """One consistent weighted sample for each seed, as 64-bit numbers."""
    seeds, r_table, c_table, b_table = tables
    low = np.uint64(CELLS - 1)
    best, out = np.full(len(seeds), np.inf, np.float32), np.zeros(len(seeds), np.uint64)
    every = np.arange(len(seeds))
    for at in range(0, len(elements), 2048):
        part = elements[at : at + 2048].astype(np.uint64)
        x = (part + np.uint64(1)) * seeds[:, None]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xD6E8FEB86659FD93)
        r, b = r_table[x >> np.uint64(48)], b_table[(x >> np.uint64(16)) & low]
        step = np.floor(np.log(weights[at : at + 2048]) / r + b)
        a = c_table[(x >> np.uint64(32)) & low] - r * (step - b + 1)
        least = a.argmin(axis=1)
        lower = a[every, least] < best
        best = np.where(lower, a[every, least], best)
        drawn = mixed(part[least] + (step[every, least].astype(np.int64).astype(np.uint64) << np.uint64(32)))
        out = np.where(lower, drawn, out)
    return out


def band_keys(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """(text_key, band_key) for each band of each text with a word."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables()
        for batch in batches:
            names, found = [], []
            for key, text in _texts(batch):
                elements = shingles(text)
                if len(elements):
                    sample = draws(elements, idf[elements & np.uint32(CELLS - 1)], tables).reshape(BANDS, ROWS)
                    factors = np.array([3, 5, 7, 11], np.uint64)[:ROWS]
                    found.append(mixed((sample * factors).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)))
                    names += [key] * BANDS
            joined = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(joined)], ["text_key", "band_key"])

    return texts.mapInArrow(keys, "text_key string, band_key long")


def candidate_pairs(keys: DataFrame, leading: bool) -> DataFrame:
    """Pairs (a, b): in each band every text with the leading one, or else with the last one.

    Texts rank by how many others their bands hold, so that the likely
    original of a group of copies leads. Pairs grow with the texts of a band,
    not with their square.
    """
    shared = keys.groupBy("band_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = keys.join(shared, "band_key")
    standing = members.groupBy("text_key").agg(F.sum("_n").alias("_standing"))
    ranked = members.join(standing, "text_key").withColumn("_rank", F.struct("_standing", "text_key"))
    end = (F.max if leading else F.min)("_rank").alias("_end")
    return (
        members.join(ranked.groupBy("band_key").agg(end), "band_key")
        .select(F.least("_end.text_key", "text_key").alias("a"), F.greatest("_end.text_key", "text_key").alias("b"))
        .where("a != b")
        .distinct()
    )


def pairs_apart(keys: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts that share a band but no component of ``labels`` (node, component)."""
    labelled = keys.join(labels.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key")
    )
    mixed_bands = (
        labelled.groupBy("band_key").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"))
        .where("_lo != _hi").select("band_key")
    )
    left = labelled.join(mixed_bands, "band_key").checkpoint()
    other = left.select("band_key", F.col("text_key").alias("b"), F.col("component").alias("_other"))
    return (
        left.withColumnRenamed("text_key", "a").join(other, "band_key")
        .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("_other")))
        .select("a", "b").distinct()
    )


def element_sets(texts: DataFrame) -> DataFrame:
    """(text_key, elements): the shingles of each text, packed."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, shingles(text).tobytes()) for key, text in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())],
                ["text_key", "elements"],
            )

    return texts.mapInArrow(elements, "text_key string, elements binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, idf: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is at least ``least``, as (src, dst)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                one, other = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
                weight = lambda x: float(idf[x & np.uint32(CELLS - 1)].sum(dtype=np.float64))
                both = weight(np.intersect1d(one, other, assume_unique=True))
                keep.append(both >= least * (weight(one) + weight(other) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("text_key").alias("a"), F.col("elements").alias("left")), "a")
        .join(sets.select(F.col("text_key").alias("b"), F.col("elements").alias("right")), "b")
        .select(F.col("a").alias("src"), F.col("b").alias("dst"), "left", "right")
        .mapInArrow(compare, "src string, dst string")
    )


def similar_links(keys: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Verified links (src, dst) between texts that share a band.

    Texts are compared with the leading text of each band, then with the last
    one, which joins most copies at a cost that grows with the texts of a
    band. All that are still in different components are then compared with
    one another, so no pair that could join two classes is left out.
    """
    shared = keys.groupBy("band_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    needed = keys.join(shared, "band_key", "left_semi").select("text_key").distinct()
    sets = element_sets(texts.join(needed, "text_key", "left_semi").dropDuplicates(["text_key"])).checkpoint()
    links = similar_pairs(candidate_pairs(keys, leading=True), sets, idf).checkpoint()
    known = component_labels(links).checkpoint()
    apart = candidate_pairs(keys, leading=False)
    for side in ("a", "b"):
        apart = apart.join(known.select(F.col("node").alias(side), F.col("component").alias(f"_{side}")), side, "left")
    apart = apart.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b")
    links = links.unionByName(similar_pairs(apart, sets, idf)).checkpoint()
    return links.unionByName(similar_pairs(pairs_apart(keys, component_labels(links)), sets, idf))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"), "text")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_key, class_id): one row per document; ``class_id`` is the least doc_id of its class.

    Equal texts always share a class. A null text is a class of its own, and
    repeated rows fall into one class. An empty table gives an empty result;
    columns other than doc_id and text are not read.
    """
    checkpoint_root(documents.sparkSession)
    keyed = _keyed(documents)
    texts = keyed.where("text_key IS NOT NULL").select("text_key", "text")
    idf = rarity(texts)
    keys = band_keys(texts, idf).distinct().checkpoint()
    labels = component_labels(similar_links(keys, texts, idf)).withColumnsRenamed({"node": "text_key"})
    grouped = (
        keyed.select("doc_id", "text_key")
        .join(labels, "text_key", "left")
        .withColumn("class_key", F.coalesce("component", "text_key", F.concat_ws(" ", F.lit("null"), F.col("doc_id"))))
        .drop("component")
        .checkpoint()
    )
    least = grouped.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(least, "class_key").select("doc_id", "text_key", "class_key", "class_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the least doc_id of each class, with its own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("_first")
    keep = duplicate_classes(documents).groupBy("class_key").agg(first).select(
        F.col("_first.doc_id").alias("_id"), F.col("_first.text_key").alias("_key")
    )
    keyed = documents.select(
        "doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"), row
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_key"))
    return keyed.join(keep, same).dropDuplicates(["doc_id", "text_key"]).select("_row.*")
