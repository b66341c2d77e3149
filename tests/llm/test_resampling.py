"""Importance resampling against a plain version."""

import collections
import hashlib
import math
import re
import zlib

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cartwheel.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), collections.Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def test_resampling(spark, corpus):
    texts = [(r.doc_id, *plain_buckets(r.text)) for r in corpus.collect()]
    target = spark.createDataFrame([(1, "The same line here, the short ONE"), (2, None), (3, "la la la la")], "item_id long, text string")
    s = sum((b for *_, b in texts), collections.Counter())
    t = sum((plain_buckets(r.text)[1] for r in target.collect()), collections.Counter())
    gain = lambda k: math.floor(1000 * math.log((t[k] + 1) * (s.total() + 10_000) / ((s[k] + 1) * (t.total() + 10_000))))
    want = []
    for doc_id, n_words, buckets in texts:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(n * gain(k) for k, n in buckets.items())
        want.append((doc_id, buckets.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20))
    got = resampling.resample(corpus, target, share=0.5).collect()
    assert collections.Counter(tuple(r)[:4] for r in got) == collections.Counter(w[:4] for w in want)
    order = sorted((-w[3], -1 if w[0] is None else w[0]) for w in want if w[4])[: sum(w[4] for w in want) // 2]
    drawn = sorted((r.rank, -r.score, -1 if r.doc_id is None else r.doc_id) for r in got if r.rank)
    assert drawn == [(n, *o) for n, o in enumerate(order, 1)]


def test_parts_of_a_long_text_join_without_a_seam(monkeypatch):
    split = Split(Regex(resampling.SEPARATORS), "removed")
    for text in ("Ünï one  TWO-three 4 five six seven " * 9, "x" * 50 + " y " + "z" * 70, "a", "one two", ""):
        monkeypatch.setattr(resampling, "PART", 7)
        assert collections.Counter(resampling.feature_buckets(text, split).tolist()) == plain_buckets(text)[1]


def test_no_documents(nothing, corpus):
    assert resampling.resample(nothing, corpus).count() == 0
    assert resampling.resample(corpus, nothing).count() == corpus.count()
