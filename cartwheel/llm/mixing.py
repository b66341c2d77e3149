"""Mix sources to target weights by a low-discrepancy schedule.

The words of each source are put in a fixed shuffled order and cut into
blocks of equally many words. A schedule of slots decides whose block comes
next: slot ``i`` is the point ``i`` of the van der Corput sequence, looked up
in the cumulative weights of the sources, so that every stretch of the mix
holds the sources in nearly the wanted proportion. The n-th slot of a source
takes its n-th block, starting over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.offsets import running_total
from cartwheel.llm.text import whole, word_count
from cartwheel.session import checkpoint_root

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BLOCK = 1024
#: Slots numbered together by one task.
SLOT_RANGE = 1 << 16
#: Equal parts of [0, 1) by which points meet the sources they may fall into.
CELLS = 1024


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS
) -> DataFrame:
    """(source, source_no, source_size, target): how many words the mix takes of each source.

    Sources in code-point order, null last, get the ``weights`` in turn. They
    divide ``share`` times all words by weight; a target above ``repeats``
    times its source is cut to that, and what is cut off goes to the others
    by weight until none is above. So every target is the smaller of its cap
    and one common level times its weight; the level follows from running
    sums over the sources in the order in which they reach their caps.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    ranked = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ).withColumns(
        {
            "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1),
            "cap": F.col("source_size") * float(repeats),
        }
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * float(share)
        - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    # The level that the first source not above its cap would get is everyone's;
    # those computed for later sources are lower.
    return (
        ranked.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("cap"), F.col("_level"))).over(everything))
        .select(
            "source", "source_no", "source_size",
            F.least("cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def van_der_corput(i: Column) -> Column:
    """The binary digits of ``i`` mirrored at the point: in [0, 1), for i below 2^50."""
    mirrored = F.reverse(F.lpad(F.bin(i), 50, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / float(1 << 50)


def schedule(quotas: DataFrame) -> DataFrame:
    """(source_no, turn): the slots of every source, ``quota`` of them, numbered from 0.

    ``quotas`` has source_no and quota. The points give each source its quota
    to within a few slots: surplus slots are left out and missing ones added
    at the end.
    """
    spark = quotas.sparkSession
    total = quotas.agg(F.sum("quota")).first()[0] or 0
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = quotas.where("quota > 0").withColumn("_to", F.sum("quota").over(upto) / float(max(total, 1)))
    shares = shares.withColumn("_from", F.coalesce(F.lag("_to").over(Window.orderBy("source_no")), F.lit(0.0)))
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1)).cast("int")
    by_cell = shares.withColumn("_cell", F.explode(F.sequence(cell(F.col("_from")), cell(F.col("_to")))))
    points = spark.range(total).select("id", van_der_corput(F.col("id")).alias("_point"))
    slots = (
        points.withColumn("_cell", cell(F.col("_point")))
        .join(by_cell, "_cell")
        .where((F.col("_point") >= F.col("_from")) & (F.col("_point") < F.col("_to")))
        .select("source_no", "quota", "id", F.floor(F.col("id") / SLOT_RANGE).alias("_range"))
    )
    # Number the slots of a source range by range, so that no task holds them all.
    within = Window.partitionBy("source_no", "_range").orderBy("id")
    before = Window.partitionBy("source_no").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = slots.groupBy("source_no", "_range").agg(F.count(F.lit(1)).alias("_slots"))
    base = ranges.withColumn("_base", F.coalesce(F.sum("_slots").over(before), F.lit(0)))
    drawn = (
        slots.join(base, ["source_no", "_range"])
        .withColumn("turn", F.col("_base") + F.row_number().over(within) - 1)
        .where("turn < quota")
        .select("source_no", "turn")
    )
    found = ranges.groupBy("source_no").agg(F.sum("_slots").alias("_slots"))
    missing = (
        quotas.join(found, "source_no", "left")
        .withColumn("_slots", F.coalesce("_slots", F.lit(0)))
        .where("_slots < quota")
        .select("source_no", F.explode(F.sequence("_slots", F.col("quota") - 1)).alias("turn"))
    )
    return drawn.unionByName(missing)


def mix_sizes(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: float = REPEATS,
    block: int = BLOCK,
) -> DataFrame:
    """How many words of each document the mix takes; ``sizes`` (doc_id, source, size) should be stored.

    Returns doc_id, source, size, source_size, target and taken. The last
    slot of a source takes only the part of its block that the target still
    asks for, so a source's taken words equal its target rounded down.
    """
    checkpoint_root(sizes.sparkSession)
    targets = source_targets(sizes, weights, share, repeats).withColumns(
        {
            "_rounds": F.floor(F.col("target") / F.greatest("source_size", F.lit(1))),
            "_blocks": F.ceil(F.col("source_size") / block),
        }
    )
    targets = (
        targets.withColumn("_rest", F.floor("target") - F.col("_rounds") * F.col("source_size"))
        .withColumn("quota", F.col("_rounds") * F.col("_blocks") + F.ceil(F.col("_rest") / block))
        .checkpoint()
    )
    placed = running_total(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(sizes["*"], "source_no"),
        ["source_no"], ["doc_id", "size"], F.col("size"), "_at",
    )
    spans = placed.where("size > 0").withColumn(
        "_block", F.explode(F.sequence(F.floor(F.col("_at") / block), F.floor((F.col("_at") + F.col("size") - 1) / block)))
    )
    begin = F.greatest("_at", F.col("_block") * block)
    end = F.least(F.col("_at") + F.col("size"), (F.col("_block") + 1) * block)
    turns = (
        schedule(targets.select("source_no", "quota"))
        .join(targets.select("source_no", "_blocks", "_rounds", "_rest"), "source_no")
        .select(
            "source_no",
            (F.col("turn") % F.col("_blocks")).alias("_block"),
            # words of the block's start that this slot may use
            F.when(F.floor(F.col("turn") / F.col("_blocks")) < F.col("_rounds"), F.lit(None))
            .otherwise(F.col("_rest"))
            .alias("_upto"),
        )
        .groupBy("source_no", "_block")
        .agg(F.count(F.when(F.col("_upto").isNull(), 1)).alias("_whole"), F.max("_upto").alias("_upto"))
    )
    taken = (
        spans.withColumns({"_begin": begin, "_end": end})
        .join(turns, ["source_no", "_block"])
        .withColumn(
            "taken",
            F.col("_whole") * (F.col("_end") - F.col("_begin"))
            + F.greatest(F.least("_end", F.coalesce("_upto", F.lit(0))) - F.col("_begin"), F.lit(0)),
        )
        .groupBy("source_no", "_at", "size")
        .agg(F.sum("taken").alias("taken"))
    )
    return (
        placed.join(taken, ["source_no", "_at", "size"], "left")
        .join(targets.select("source_no", "source_size", "target"), "source_no")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mix_documents(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix over ``documents``: doc_id, size (its words), source_size, target, taken and source.

    A null text has no words, null is a source of its own, and repeated rows
    count each on its own. An empty table gives an empty result; columns
    other than doc_id, source and text are not read.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select("doc_id", "source", word_count(whole("text")).alias("size")).checkpoint()
    return mix_sizes(sizes, block=block).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeat_documents(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``documents`` as the mix takes them: each once for every full or started round through its words.

    A document of which the mix takes at least half of another round is
    repeated once more; one of which it takes less than half is left out.
    Columns stay as they are. Rows are told apart by doc_id, source and size.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    own = documents.select(F.struct("doc_id", "source", word_count(whole("text")).alias("size")).alias("_own"), row)
    mixed = mix_documents(documents, block).where("size > 0").groupBy(F.struct("doc_id", "source", "size").alias("_own")).agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_times")
    )
    return (
        own.join(mixed.where("_times > 0"), "_own")
        .select("_row", F.explode(F.sequence(F.lit(1), "_times")))
        .select("_row.*")
    )
