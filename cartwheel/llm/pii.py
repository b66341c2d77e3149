"""Find personal data: patterns for what has a fixed form, a conditional random field for the rest.

E-mail addresses, IP addresses, card and phone numbers are found by pattern
and check. Access secrets have no fixed form; a linear-chain conditional
random field over the shapes of words, trained from a small labelled table,
labels every word of every line, decoded by Viterbi for many lines at once.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.text import WORD, whole

KINDS = ("email", "ip", "card", "phone")
RESULT = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(WORD)
_DIGIT = re.compile("[0-9]")

#: Made-up examples: words, of which those in brackets are secrets.
LABELLED = (
    'then token = [ "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c" ] was sent',
    'set api_key = [ "AKx93kfLq02mZpT7vWb1" ] in the file',
    "the password: [ hunter2Zx9!kq81 ] was found here",
    "use secret = [ 'c0ffee12deadbeef34feedface56' ] for the test",
    "Authorization: Bearer [ eyJhbGciOi9zI1NiJ9kq77 ] and then more words",
    'und token = [ "4b1d9c77aa02e6f5318c9d0eab64f7c2" ] der die das',
    "access_token=[ 7d0a5c3be91f4286a0c7d5e8b3f1a964 ] after the word",
    "on 2024-01-05 the order 12345678 was shipped to us",
    "call +1 (212) 555-0199 or write to someone22@mail3.example.com today",
    "the card 4111111111111111 and the address 192.168.10.24 are known",
    "chapter 12 of the book has 340 pages and 25 pictures",
    "the token of thanks was a book and the key to the door",
    "version 2.10.4 of model X200B was built in room B17a",
    "plain words with no numbers at all in this short line",
)
_CUES = ("token", "key", "secret", "password", "passwd", "bearer", "auth")
_CUE = re.compile("|".join(_CUES), re.IGNORECASE)
#: Words on each side of one that a row of the training table shows; empty places surround each line.
AROUND = 4
#: Places of lines decoded at once, which bounds the memory of a task.
PLACES = 1 << 19


def shape(word: str) -> list[float]:
    """What the field sees of a word."""
    bare = word.strip("\"'.,;:()[]")
    runs = len(re.findall(r"[0-9]+|[^\W\d]+", bare))
    return [
        1.0, float(bool(re.search("[0-9]", bare))), float(bool(re.search("[a-z]", bare))), float(bool(re.search("[A-Z]", bare))),
        float(runs >= 4), float(len(bare) >= 12), float(len(bare) >= 20), float("@" in bare or "." in bare),
        float(word[-1:] in "=:"), float(word[:1] in "\"'"), float(any(cue in word.lower() for cue in _CUES)), float(bare.isdigit()),
    ]


@lru_cache(maxsize=1 << 16)
def _code(word: str) -> int:
    return sum(int(seen) << k for k, seen in enumerate(shape(word)))


def shape_code(word: str) -> int:
    """The shape as the bits of a number; only an empty place has 0."""
    bare = word.rstrip(".,;")
    if len(bare) < 12 and bare.isascii() and bare.isalpha() and not _CUE.search(bare):
        if bare.islower():
            return _code("a")  # all plain words look like this one
        if len(bare) > 1 and bare.istitle():
            return _code("Aa")
    return _code(word)


class ChainField:
    """A linear-chain conditional random field with two labels, over rows of equally many words."""

    def __init__(self, emit: np.ndarray, step: np.ndarray):
        self.emit, self.step = emit, step

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.5, decay: float = 1e-3) -> ChainField:
        """``x``: (rows, words, features); ``y``: labels 0 and 1 of the words. Gradient ascent on the likelihood."""
        field, labels = cls(np.zeros((2, x.shape[2])), np.zeros((2, 2))), np.eye(2)[y]
        pairs = np.einsum("nta,ntb->ab", labels[:, :-1], labels[:, 1:])
        for _ in range(rounds):
            scores = x @ field.emit.T
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, x.shape[1]):
                forward[:, t] = scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + field.step, axis=1)
                back = backward[:, -t] + scores[:, -t]
                backward[:, -t - 1] = np.logaddexp.reduce(field.step + back[:, None, :], axis=2)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            seen = np.exp(forward + backward - total)
            both = forward[:, :-1, :, None] + field.step + (scores + backward)[:, 1:, None, :] - total[..., None]
            field.emit += rate * (np.einsum("nta,ntf->af", labels - seen, x) / len(x) - decay * field.emit)
            field.step += rate * ((pairs - np.exp(both).sum(axis=(0, 1))) / len(x) - decay * field.step)
        return field

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest labels of every row, by Viterbi over all rows at once."""
        return self.likeliest(x @ self.emit.T)

    def likeliest(self, scores: np.ndarray) -> np.ndarray:
        """As ``decode``, from the score of each label at each place."""
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.step
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        labels = [best.argmax(axis=1)]
        for back in reversed(came):
            labels.append(np.take_along_axis(back, labels[-1][:, None], 1)[:, 0])
        return np.stack(labels[::-1], axis=1)


def _windows(words: list[str], centres: list[int]) -> np.ndarray:
    empty = [0.0] * len(shape("a"))
    row = lambda c: [shape(words[i]) if 0 <= i < len(words) else empty for i in range(c - AROUND, c + AROUND + 1)]
    return np.array([row(c) for c in centres])


def train(labelled: tuple[str, ...] = LABELLED) -> ChainField:
    """Fit the field to labelled lines; every word is the centre of one row."""
    xs, ys = [], []
    for line in labelled:
        words, labels, inside = [], [], 0
        for word in line.replace("[", " [ ").split():
            if word in "[]":
                inside = int(word == "[")
            else:
                words.append(word)
                labels.append(inside)
        xs.append(_windows(words, list(range(len(words)))))
        padded = [0] * AROUND + labels + [0] * AROUND
        ys += [padded[i : i + 2 * AROUND + 1] for i in range(len(words))]
    return ChainField.fit(np.concatenate(xs), np.array(ys))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """(start, end) of each kind in code points: leftmost matches that do not overlap, less those that fail their check."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    at, end = text.find("@"), 0
    while at >= 0:  # from each @ back to the start of its local part
        begin = at
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        match = _DOMAIN.match(text, at) if begin < at else None
        if match:
            end = match.end()
            found["email"].append((begin, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for match in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(match.span())
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def label_lines(field: ChainField, lines: list[list[int]]) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each line, given as the shape codes of its words, and the label of every word.

    Lines of like length are decoded together. Lines come in any order.
    """
    features = field.emit.shape[1]
    scores = (np.arange(1 << features)[:, None] >> np.arange(features) & 1) @ field.emit.T
    by_length = sorted(range(len(lines)), key=lambda k: len(lines[k]), reverse=True)
    while by_length:
        width = len(lines[by_length[0]]) + 2 * AROUND
        chosen = [k for k in by_length[: max(1, PLACES // width)] if 2 * len(lines[k]) + 2 * AROUND >= width]
        by_length = by_length[len(chosen) :]
        codes = np.zeros((len(chosen), width), np.int64)
        for row, k in zip(codes, chosen):
            row[AROUND : AROUND + len(lines[k])] = lines[k]
        for k, labels in zip(chosen, field.likeliest(scores[codes])):
            yield k, labels[AROUND : AROUND + len(lines[k])]


def secret_spans(field: ChainField, texts: list[str]) -> list[list[tuple[int, int]]]:
    """(start, end) of the words of each text that the field labels as secrets, without quotes around them."""
    places, lines = [], []
    for k, text in enumerate(texts):
        at = 0
        for line in text.split("\n"):
            places.append((k, at, line))
            lines.append([shape_code(word) for word in _TOKEN.findall(line)])
            at += len(line) + 1
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for number, labels in label_lines(field, lines):
        if labels.any():
            k, at, line = places[number]
            for match, label in zip(_TOKEN.finditer(line), labels):
                bare = match[0].strip("\"'.,;:()[]")
                if label and bare:
                    start = at + match.start() + match[0].index(bare)
                    found[k].append((start, start + len(bare)))
    return [sorted(spans) for spans in found]


def joined(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, found in spans.items() for start, end in found)


def find_personal_data(documents: DataFrame, labelled: tuple[str, ...] = LABELLED) -> DataFrame:
    """One row per document: the number of spans of each base kind, their digest, and all spans.

    ``spans`` lists kind:start:end in code points, the base kinds first and
    then ``secret``, which the field adds where no base span lies. Null and
    empty texts have no spans. An empty table gives an empty result; columns
    other than doc_id and text are not read.
    """
    field = train(labelled)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            bases = [base_spans(text) for text in texts]
            secrets = [
                [(start, end) for start, end in spans if not any(start < e and s < end for found in base.values() for s, e in found)]
                for base, spans in zip(bases, secret_spans(field, texts))
            ]
            columns = [pa.array([len(b[kind]) for b in bases], pa.int64()) for kind in KINDS]
            digests = pa.array([hashlib.sha256(joined(b).encode()).hexdigest() for b in bases], pa.string())
            spans = pa.array([joined({**b, "secret": s}) for b, s in zip(bases, secrets)], pa.string())
            names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, digests, spans], names)

    return documents.select("doc_id", whole("text").alias("text")).mapInArrow(find, RESULT)
