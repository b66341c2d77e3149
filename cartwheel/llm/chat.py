r"""Write chat turns in a template that is read back exactly, whatever the turns hold.

A turn becomes ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a
new line. Every rendered turn is parsed again and compared with its source.
Where they differ, because the content looks like the template's own marks, the
marks in the content are escaped with a backslash (``<\|im_end|>``) until the
parser returns the source. Turns are rendered one by one, so a conversation of
any length needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|im_line|>"
_MARK = re.compile(r"<(\\*)\|(im_(?:start|end|line)\|>)")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_(?:start|end|line)\|>)")
RENDERED = "formatted string, loss_start long, loss_end long"


def escape(content: str) -> str:
    """``content`` with one more backslash in everything that is a mark or an escaped mark."""
    return _MARK.sub(r"<\1\\|\2", content)


def unescape(written: str) -> str:
    return _ESCAPED.sub(r"<\1|\2", written) if "<\\" in written else written


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted text, or None if it does not follow the template."""
    turns, at = [], 0
    while at < len(formatted):
        line, end = formatted.find("\n", at), formatted.find(END, at)
        if not formatted.startswith(START, at) or not at < line < end or not formatted.startswith("\n", end + len(END)):
            return None
        role = formatted[at + len(START) : line].replace(LINE, "\n")
        turns.append((unescape(role), unescape(formatted[line + 1 : end])))
        at = end + len(END) + 1
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends there.

    Escaping goes only as far as the parser needs to return the same turn.
    """
    safe_role = escape(role).replace("\n", LINE)
    for written_role, written in ((role, text), (role, escape(text)), (safe_role, text), (safe_role, escape(text))):
        head = f"{START}{written_role}\n"
        formatted = f"{head}{written}{END}\n"
        if parse(formatted) == [(role, text)]:
            return formatted, len(head), len(head) + len(written)
    raise ValueError("an escaped turn is not read back as it was written")


def _rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    rows = [render(role, text) for role, text in zip(roles.tolist(), texts.tolist())]
    return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conversations`` with each turn as ``formatted`` text, and the part of it that a model learns to write.

    The formatted turns of a conversation, in order, are its training text.
    ``loss_start`` and ``loss_end`` are the code points of the text in the
    turns of role ``learned``, null in others. Null roles and texts are
    written as empty ones. Columns of the same names are replaced.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    kept = [c for c in conversations.columns if c not in ("formatted", "loss_start", "loss_end", "_turn")]
    turn = conversations.select(*[F.col(f"`{c}`") for c in kept], F.pandas_udf(_rendered, RENDERED)(empty("role"), empty("text")).alias("_turn"))
    counts = F.col("role") == learned
    return turn.select(
        *[F.col(f"`{c}`") for c in kept],
        "_turn.formatted",
        F.when(counts, F.col("_turn.loss_start")).alias("loss_start"),
        F.when(counts, F.col("_turn.loss_end")).alias("loss_end"),
    )


class _Digest:
    """Running figures of one conversation, read back from its formatted turns."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if start is not None:
            learned = unescape(formatted[start:end])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, digest, key = None, None, pa.int64()
    for batch in batches:
        rows, key = [], batch["conv_id"].type
        for conv_id, *turn in zip(*[batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]):
            if digest is None or conv_id != current:
                if digest:
                    rows.append(digest.row(current))
                current, digest = conv_id, _Digest()
            digest.add(*turn)
        if rows:
            yield _batch(rows, names, key)
    if digest:
        yield _batch([digest.row(current)], names, key)


def _batch(rows: list[tuple], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    first, *others = zip(*rows)
    return pa.record_batch([pa.array(first, key), *map(pa.array, others)], names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted turns gets back, in short: one row per conversation.

    ``turns_sha256`` covers role, new line, text and new line of each turn,
    ``loss_sha256`` the learned texts alone. Turns go by ``turn`` (null
    first), equal ones by their formatted text; repeated rows count each time.
    Rows without a conv_id make one conversation. Turns stream through a task
    in order, so a conversation of any length fits.
    """
    key = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(
            _digests,
            f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
