"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so a document is
judged where it is read: no shuffle, no user function.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import SPACE, WORD, let, whole, word_count, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was on are as at be by this it from or "
    "der die und den von zu mit des dem ein eine ist im für auf "
    "le la les de et en un une du que est dans pour au "
    "el los las y por con para del una se"
).split()

SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """Keep a document if ``least <= measure <= most``; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: A document fails the base rules when it is short or mostly repeats itself.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_ratio", most=0.5))

#: Shares are per word or per line. Prose in the four languages has a stop
#: word about every fourth word and hardly any symbols.
RULES = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05),
    Rule("dup_line_ratio", most=0.5),
)


def repeated_words(listed: Column) -> Column:
    """How many words of the array lie in a three-word window that it holds twice or more."""
    windows = F.when(
        F.size(listed) >= 3,
        F.transform(
            F.sequence(F.lit(1), F.size(listed) - 2),
            lambda i: F.xxhash64(F.get(listed, i - 1), F.get(listed, i), F.get(listed, i + 1)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    return let(windows, lambda hashes: let(F.sort_array(hashes), lambda ordered: _covered(hashes, ordered)))


def _covered(hashes: Column, ordered: Column) -> Column:
    """Words covered by the windows whose hash occurs again; ``ordered`` holds the same hashes sorted."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(F.lit(63)).cast("int"))
    again = F.filter(ordered, lambda x, i: x == F.get(ordered, i - 1))
    # One bit for each six-bit hash end among the repeated windows: most other
    # windows fail this test, and only the rest are compared in full.
    mask = F.aggregate(again, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(x)))

    def starts(bits: Column) -> Column:
        likely = F.filter(
            F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))),
            lambda x: bits.bitwiseAND(bit(x["hash"])) != 0,
        )
        return let(
            F.sort_array(likely),
            lambda near: F.filter(
                near,
                lambda x, i: F.coalesce(x["hash"] == F.get(near, i - 1)["hash"], F.lit(False))
                | F.coalesce(x["hash"] == F.get(near, i + 1)["hash"], F.lit(False)),
            ),
        )

    places = F.sort_array(F.transform(let(mask, starts), lambda x: x["place"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("covered"))
    covered = F.aggregate(
        places,
        start,
        lambda at, place: F.struct(
            place.alias("last"), (at["covered"] + F.least(F.lit(3), place - at["last"])).alias("covered")
        ),
        lambda at: at["covered"],
    )
    return F.when(F.size(again) > 0, covered).otherwise(F.lit(0).cast("long"))


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules may name; a null text counts as empty."""
    body = whole(text)
    listed = words(body)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    per_word = lambda count: count / F.greatest(F.col("n_words"), F.lit(1))
    return (
        documents.withColumns(
            {
                "n_words": word_count(body),
                "word_chars": F.length(F.regexp_replace(body, SPACE, "")).cast("long"),
                "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
                "_lines": let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))),
                "n_repeat_words": let(listed, repeated_words),
                "_stop_words": F.regexp_count(F.lower(body), F.lit(rf"(?:^|\s)(?:{'|'.join(STOP_WORDS)})(?!\S)")),
            }
        )
        .withColumns(
            {
                "n_dup_lines": (F.col("_lines.all") - F.col("_lines.own")).cast("long"),
                "mean_word_length": per_word(F.col("word_chars")),
                "symbol_ratio": per_word(F.col("n_symbols")),
                "stop_word_ratio": per_word(F.col("_stop_words")),
                "repeat_ratio": per_word(F.col("n_repeat_words")),
            }
        )
        .withColumn("dup_line_ratio", F.col("n_dup_lines") / F.greatest(F.col("_lines.all"), F.lit(1)))
        .drop("_lines", "_stop_words")
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition that holds for rows within all thresholds."""
    sides = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    sides += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, sides, F.lit(True))


def judge_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and the verdict ``kept``.

    Null and empty texts have no words and fail. An empty table gives an
    empty result; columns other than doc_id and text are not read.
    """
    judged = measures(documents.select("doc_id", "text")).withColumn("base_failed", ~passes(BASE_RULES))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & passes(rules)).alias("kept"),
    )


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    judged = measures(documents.select(row, F.col("text")))
    return judged.where(passes(BASE_RULES) & passes(rules)).select("_row.*")
