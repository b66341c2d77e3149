"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared in lower case without punctuation. Lines that share one of
their eight longest pairs of neighbouring words meet in a block; short lines
meet by two of their longest words, and those of few words also by runs of
letters. Each line of a block is compared with the first by edit similarity,
then all lines of the block that are still apart with one another.
Similar lines form groups, and of each group only the first occurrence stays.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.steps import stored
from cartwheel.llm.text import let
from cartwheel.operators.graph import component_labels

SIMILARITY = 0.8
#: Elements of a line that its keys are made of. Two lines with up to six changed words share two of the eight.
SKETCH = 8
#: Lines of so few words are also found by their letters.
FEW_WORDS = 6
#: Lines of up to ``SHORT`` words have keys of single words, those of at least ``LONG`` keys of neighbouring words.
#: Lines in between have both, so that similar lines of either kind meet.
SHORT, LONG = 8, 7
#: Lines of so many characters have enough keys and words that similar ones share several.
MANY_CHARS = 120


def normalised(line: Column) -> Column:
    """Lower case, with one space between words of letters and digits."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _distinct_sorted(elements: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(elements)), 1, SKETCH)


def _two_of(sketch: Column, family: int) -> Column:
    """A key for each two elements of ``sketch``; one of up to three elements also has a key for each alone."""
    alone = F.array(F.lit(-1).cast("long"))
    pairs = lambda s: F.flatten(
        F.transform(s, lambda x, i: F.transform(F.slice(s, i + 2, SKETCH + 1), lambda y: F.xxhash64(F.lit(family), x, y)))
    )
    return let(let(sketch, lambda s: F.when(F.size(s) <= 3, F.concat(alone, s)).otherwise(s)), pairs)


def _word_sketch(words: Column) -> Column:
    """The longest words, which are the rarest, as numbers in a fixed order."""
    number = lambda w: F.shiftleft((63 - F.least(F.length(w), F.lit(63))).cast("long"), 57).bitwiseOR(
        F.xxhash64(w).bitwiseAND(F.lit((1 << 57) - 1))
    )
    return _distinct_sorted(F.transform(F.split(words, " "), number))


def _neighbour_sketch(words: Column) -> Column:
    """The longest pairs of neighbouring words as numbers in a fixed order."""
    # The high bits fall with a word's length and the low ones tell words apart, so a pair's number is a plain sum.
    number = lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << 56) - 1)) - F.shiftleft(F.least(F.octet_length(w), F.lit(60)).cast("long"), 56)
    sums = lambda n: F.zip_with(F.slice(n, F.lit(1), F.size(n) - 1), F.slice(n, F.lit(2), F.size(n) - 1), lambda a, b: a + b)
    return _distinct_sorted(let(F.transform(F.split(words, " "), number), sums))


def _letter_sketch(words: Column, width: int) -> Column:
    """Some runs of ``width`` characters, the same ones in similar lines."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(words) - width + 1, F.lit(1)))
    number = lambda i: F.xxhash64(F.substring(words, i, F.lit(width))).bitwiseAND(F.lit((1 << 62) - 1))
    return _distinct_sorted(F.transform(starts, number))


def block_keys(words: Column) -> Column:
    """Keys of a normalised line, of which similar lines share at least one."""
    none = F.array().cast("array<long>")
    count = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1
    few = count <= FEW_WORDS
    short = F.concat(
        _two_of(_word_sketch(words), 0),
        F.when(few & (F.length(words) < 25), _two_of(_letter_sketch(words, 2), 2)).otherwise(none),
        F.when(few & (F.length(words) >= 20), _two_of(_letter_sketch(words, 3), 3)).otherwise(none),
    )
    return F.when(count > SHORT, _neighbour_sketch(words)).when(count < LONG, short).otherwise(
        F.concat(short, _neighbour_sketch(words))
    )


def _row_key() -> Column:
    """Tells documents apart even where doc_id is null or repeated."""
    return F.xxhash64("doc_id", "text")


def corpus_lines(documents: DataFrame) -> DataFrame:
    """(row_key, doc_id, line_no, line_key, words): every line with a word, normalised."""
    return (
        documents.select(_row_key().alias("row_key"), "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "_line"))
        .withColumn("words", F.explode(F.array(normalised(F.col("_line")))))  # normalised once, before the filter
        .where("words != ''")
        .select("row_key", "doc_id", "line_no", F.xxhash64("words").alias("line_key"), "words")
    )


def block_members(lines: DataFrame) -> DataFrame:
    """(line_key, n_chars, _block, _least): the blocks of ``lines`` (line_key, words) that hold different lines.

    ``_least`` is the least key of the block. The words themselves are not shuffled.
    """
    keyed = stored(lines.select("line_key", F.length("words").alias("n_chars"), block_keys(F.col("words")).alias("_keys")))
    members = keyed.select("line_key", "n_chars", F.explode("_keys").alias("_block"))
    ends = members.groupBy("_block").agg(F.min("line_key").alias("_least"), F.max("line_key").alias("_most"))
    return stored(members.join(ends.where("_least != _most").drop("_most"), "_block").distinct())


def _meeting(pairs: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (a, b, n_chars), without those of long lines that meet in one block only."""
    return (
        pairs.where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("n_chars").alias("n_chars"))
        .where((F.col("_n") > 1) | (F.col("n_chars") < MANY_CHARS)).select("a", "b")
    )


def leading_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each line of a block with the one of least key."""
    return _meeting(members.select(F.col("_least").alias("a"), F.col("line_key").alias("b"), "n_chars"))


def pairs_apart(members: DataFrame, labels: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """All pairs (a, b) that share a block, are not in one component of ``labels`` yet and may be similar by their lengths.

    Lines of one component need no comparison, so a block of copies of one
    line costs nothing here.
    """
    labelled = members.join(labels.withColumnRenamed("node", "line_key"), "line_key", "left").withColumn(
        "component", F.coalesce("component", "line_key")
    )
    mixed = (
        labelled.groupBy("_block").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"))
        .where("_lo != _hi").select("_block")
    )
    open_lines = stored(labelled.join(mixed, "_block"))
    one, other = open_lines.alias("one"), open_lines.alias("other")
    alike = F.least("one.n_chars", "other.n_chars") >= F.greatest("one.n_chars", "other.n_chars") * least - 1e-6
    return _meeting(
        one.join(
            other,
            (F.col("one._block") == F.col("other._block"))
            & (F.col("one.line_key") < F.col("other.line_key"))
            & (F.col("one.component") != F.col("other.component"))
            & alike,
        ).select(F.col("one.line_key").alias("a"), F.col("other.line_key").alias("b"), "one.n_chars")
    )


def similar_pairs(pairs: DataFrame, lines: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs whose edit similarity (1 - distance / longer length) reaches ``least``, as (src, dst)."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct())
    texts = stored(
        lines.select("line_key", "words")
        .join(needed, "line_key", "left_semi")
        .dropDuplicates(["line_key"])
    )
    longer, shorter = F.greatest(F.length("_a"), F.length("_b")), F.least(F.length("_a"), F.length("_b"))
    most = F.floor(longer * (1 - least) + 1e-9).cast("int")
    # Comparing long lines letter by letter is dear; those without a third of their words in common are not similar.
    first, second = F.split("_a", " "), F.split("_b", " ")
    related = (longer < MANY_CHARS) | (F.size(F.array_intersect(first, second)) * 3 >= F.size(F.array_distinct(first)))
    within = lambda most: F.call_function("levenshtein", "_a", "_b", most.cast("int")) >= 0
    # The cost grows with the distance allowed, and most similar lines differ little.
    similar = ((longer >= MANY_CHARS) & (within(most / 32) | within(most / 8))) | within(most)
    return (
        pairs.join(texts.select(F.col("line_key").alias("a"), F.col("words").alias("_a")), "a")
        .join(texts.select(F.col("line_key").alias("b"), F.col("words").alias("_b")), "b")
        .where((longer - shorter <= most) & related & similar)
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def similar_links(lines: DataFrame) -> DataFrame:
    """Links (src, dst) that join all similar lines which share a block."""
    members = block_members(lines)
    links = stored(similar_pairs(stored(leading_pairs(members)), lines))
    apart = stored(pairs_apart(members, component_labels(links)))
    return links.unionByName(similar_pairs(apart, lines))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(row_key, removed): the numbers of the lines to take out of each document that has any."""
    lines = stored(corpus_lines(documents))
    labels = component_labels(similar_links(lines)).withColumnRenamed("node", "line_key")
    grouped = lines.drop("words").join(labels, "line_key", "left").select(
        F.coalesce("component", "line_key").alias("_group"), F.struct("doc_id", "row_key", "line_no").alias("_at")
    )
    first = grouped.groupBy("_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (
        grouped.join(first, "_group")
        .where(~F.col("_at").eqNullSafe(F.col("_first")))
        .groupBy(F.col("_at.row_key").alias("row_key"))
        .agg(F.collect_set("_at.line_no").alias("removed"))
    )


def dedupe_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``n_removed`` lines for each.

    Lines without a letter or digit stay. Null texts stay null. Rows alike in
    doc_id and text count as one document. An empty table gives an empty
    result. Columns of the same names as those added are replaced.
    """
    removed = repeated_lines(documents.select("doc_id", "text"))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_removed")]).alias("_row")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    return (
        documents.select(row, "text", _row_key().alias("row_key"))
        .join(removed, "row_key", "left")
        .select(
            "_row.*",
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        )
    )
