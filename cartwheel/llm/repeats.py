"""Runs of units (words or bytes) of a fixed width that occur in more than one place.

Every run of ``width`` units holds an anchor: the short gram in it whose hash
is least. Equal runs have equal anchors at equal places, so only stretches
whose anchor occurs twice or more can repeat. Those stretches are brought
together by anchor, equal ones are merged, and ``mark`` finds which runs the
different stretches of one anchor have in common. Nothing is compared across
anchors, and no pair of documents is ever formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.hashing import window_hashes
from cartwheel.llm.steps import stored
from cartwheel.llm.text import whole

_PLACE = np.uint64((1 << 30) - 1)


def anchors(values: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last): each anchor with the first and last start of the runs that it stands for."""
    if len(values) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = window_hashes(values, gram)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # of equal grams the first counts
    size, wanted = 1, width - gram + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    places = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return hashes[places[first]].view(np.int64), first, np.r_[first[1:], len(places)] - 1


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", whole("text").cast("binary").alias("text"))


def repeated_runs(
    documents: DataFrame,
    units: Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]],
    mark: Callable[[list[tuple[bytes, int]]], list[np.ndarray]],
    width: int,
    gram: int,
    earlier: bool,
) -> DataFrame:
    """(row_key, starts): where repeated runs start in each document that has any.

    ``units(text)`` gives the hash of every unit and its start and end byte.
    With ``earlier`` a run counts only if a smaller doc_id has it too; else
    any other place counts. ``mark`` gets the different stretches of one
    anchor with their least doc_id, and returns for each the starts (counted
    from its first) of the runs that another one has, or an earlier one.
    """
    rows = _rows(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), []
            for text in batch.column(1):
                found.append(anchors(units(text.as_py())[0], width, gram)[0])
            counts = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(keys, counts)), pa.array(np.concatenate(found or [np.zeros(0, np.int64)]))],
                ["row_key", "anchor"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, doc_id, text, shared in zip(*(batch.column(c) for c in ("row_key", "doc_id", "text", "shared"))):
                text = text.as_py()
                values, begins, ends = units(text)
                hashes, first, last = anchors(values, width, gram)
                for k in np.flatnonzero(np.isin(hashes, shared.values.to_numpy())):
                    piece = text[begins[first[k]] : ends[last[k] + width - 1]]
                    out.append((key.as_py(), doc_id.as_py(), hashes[k], first[k], last[k] - first[k] + 1, piece))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            names = ["row_key", "doc_id", "anchor", "start", "runs", "piece"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece_key", "first_doc", "piece")))

        out = []
        for anchor, group in groupby(stretches(), key=lambda row: row[0]):
            group = list(group)
            if len(group) > 1:
                for row, starts in zip(group, mark([(row[3], row[2]) for row in group])):
                    if len(starts):
                        out.append((anchor, row[1], starts))
            if len(out) > 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    # Stored, not shuffled by anchor: an anchor of very many texts is counted before the shuffle and split in the join.
    found = stored(rows.select("row_key", "text").mapInArrow(find, "row_key long, anchor long"))
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    by_row = found.join(shared, "anchor").groupBy("row_key").agg(F.collect_set("anchor").alias("shared"))
    pieces = stored(
        rows.join(by_row, "row_key")
        .mapInArrow(cut, "row_key long, doc_id long, anchor long, start long, runs int, piece binary")
        .withColumn("piece_key", F.xxhash64("piece"))
    )
    least = F.min(F.coalesce("doc_id", F.lit(-1))).alias("first_doc")
    merged = pieces.groupBy("anchor", "piece_key", "piece").agg(least)
    marked = (
        merged.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "anchor long, piece_key long, starts array<int>")
    )
    copies = pieces.groupBy("anchor", "piece_key").agg(least, F.count(F.lit(1)).alias("copies"))
    everywhere = F.sequence(F.lit(0), F.col("runs") - 1)
    whole_piece = F.coalesce("doc_id", F.lit(-1)) > F.col("first_doc") if earlier else F.col("copies") > 1
    return (
        pieces.select("row_key", "doc_id", "anchor", "piece_key", "start", "runs")
        .join(copies.join(marked, ["anchor", "piece_key"], "left"), ["anchor", "piece_key"])
        .withColumn("starts", F.when(whole_piece, everywhere).otherwise(F.col("starts")))
        .where("starts IS NOT NULL")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "starts")).alias("found"))
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "piece_key", "starts"])


def covered(length: int, width: int, found: list[dict] | None) -> np.ndarray:
    """Which of ``length`` units lie in a run that starts where ``found`` says."""
    edges = np.zeros(length + 1, np.int64)
    for part in found or ():
        starts = np.unique(np.asarray(part["starts"])) + part["start"]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def with_runs(documents: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text, found) for every document; the text as bytes, empty where null."""
    return _rows(documents).join(found, "row_key", "left").select("doc_id", "text", "found")
