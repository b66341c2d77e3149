"""Jump consistent hashing of rows to shards, in DataFrame functions only.

Each key follows its own pseudo-random sequence of jumps through the shard
numbers; its shard is the last one it reaches below the shard count. No ring
table is kept, and when a shard is appended only the keys that jump to it
move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.offsets import number_rows


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of ``key``. Null is a key like any other.

    Every jump goes up by at least one, so ``shards`` steps always suffice.
    """

    def jump(at, step):
        # 31 hash bits give a uniform number in (0, 1]
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        following = F.floor((at["next"] + 1) / uniform)
        reached = at["next"] < shards
        return F.struct(
            F.when(reached, at["next"]).otherwise(at["shard"]).alias("shard"),
            # one beyond the last jump that counts: the loop ends there
            F.when(reached, F.least(following, F.lit(shards))).otherwise(at["next"]).cast("long").alias("next"),
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def shard_rows(rows: DataFrame, key: str, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` (the place in the shard, from 0).

    Rows with the same key share a shard. ``order`` lists the columns that
    tell rows apart, so that reruns give the same slots; rows alike in all of
    them are interchangeable. ``rows`` is evaluated twice.
    """
    placed = rows.withColumns(
        {"shard": jump_hash(F.col(key), shards), "grown_shard": jump_hash(F.col(key), shards + 1)}
    )
    return number_rows(placed, ["shard"], order, "slot")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot and grown_shard. A null text counts as empty; an empty table
    gives an empty result; further columns of ``documents`` are not read.
    """
    rows = documents.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(rows, "doc_id", shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
