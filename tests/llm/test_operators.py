"""Each operator against a plain version over the same small rows, odd ones included."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import lines, minhash, mixing, neighbours, packing, passages, pii, quality, sharding, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pairs(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_sharding(corpus):
    rows = sharding.shard_documents(corpus).collect()
    assert len(rows) == corpus.count()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_jump_hash_spreads_keys_evenly(spark):
    counts = spark.range(20_000).groupBy(sharding.jump_hash(F.col("id"), 7)).count().collect()
    assert len(counts) == 7 and all(2500 < r["count"] < 3250 for r in counts)


def test_quality_counts(corpus):
    for r in quality.judge_documents(corpus).join(corpus.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORD.findall(r.text or "")
        windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        full = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(full) - len(set(full))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r.kept == (not r.base_failed and "###" not in r.text)


def test_lines_keep_one_of_each_group(spark, corpus):
    texts = ["The quick brown fox jumps over the lazy dog today!\nalone here", "intro\nthe quick brown fox jumps over the lazy dog, today", "---\n---"]
    rows = lines.dedupe_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "intro", texts[2]]
    assert lines.dedupe_lines(corpus).count() == corpus.count()


@pytest.mark.parametrize("common", ["", "notwithstanding internationally "])
def test_similar_lines_are_found_like_by_brute_force(spark, common):
    """Made-up lines, each also with one word and with one letter changed; with ``common`` words all of them meet in one block."""
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), random.integers(2, 9)))
    texts = []
    for n in range(40):
        words = [word() for _ in range(2 + n % 12)]
        at = random.integers(len(words))
        changed = words[:at] + [word()] + words[at + 1 :]
        typo = words[:at] + ["q" + words[at][1:]] + words[at + 1 :]
        texts += [common + " ".join(w) for w in (words, changed, typo)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b = df.toDF("a", "x"), df.toDF("b", "y")
    similar = 1 - F.levenshtein("x", "y") / F.greatest(F.length("x"), F.length("y")) >= 0.8 - 1e-9
    group = list(range(len(texts)))
    for r in a.crossJoin(b).where(F.col("a") < F.col("b")).where(similar).collect():
        group = [min(group[r.a], group[r.b]) if g in (group[r.a], group[r.b]) else g for g in group]
    kept = {r.doc_id for r in lines.dedupe_lines(df).where("n_removed = 0").collect()}
    assert kept == set(group)


def test_long_similar_lines_meet_by_few_keys(spark):
    """Made-up lines of 7 to 60 words, each also with every ninth word changed."""
    word = lambda n: "".join(chr(97 + int(d)) for d in str(n * 7919 + 10007)) + "en" * (n % 3)
    texts = []
    for n in range(7, 61):
        words = [word(100 * n + i) for i in range(n)]
        texts += [" ".join(words), " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in lines.dedupe_lines(df).where("n_removed = 0").collect()} == set(range(0, len(texts), 2))
    keys = df.where("size(split(text, ' ')) > 10").select(F.size(lines.block_keys(F.col("text"))).alias("n"))
    assert keys.agg(F.max("n")).first()[0] <= lines.SKETCH


def test_near_duplicates(corpus):
    classes = {r.doc_id: r.class_id for r in minhash.duplicate_classes(corpus).collect()}
    assert classes[0] == classes[1] == classes[2] == 0
    assert all(classes[n] == n for n in (3, 4, 5, 6, 8, 9, 10, 11, 12, 13))
    kept = minhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and kept.where("doc_id IN (0, 1, 2)").count() == 1


def test_all_texts_of_a_band_are_compared(spark):
    """The two similar texts are neither the first nor the last of their band."""
    prose = lambda start: " ".join(f"w{start + i}" for i in range(200))
    texts = {"a": prose(0), "m": prose(1000), "n": prose(1000) + " end", "z": prose(2000)}
    df = spark.createDataFrame(list(texts.items()), "text_key string, text string")
    keys = df.select("text_key", F.lit(1).cast("long").alias("band_key"))
    links = minhash.similar_links(keys, df, minhash.rarity(df)).collect()
    assert {frozenset(r) for r in links} == {frozenset("mn")}


def test_passages(corpus):
    rows, width = pairs(corpus), 35
    seen = collections.Counter(tuple(w[i : i + width]) for _, t in rows for w in [WORD.findall(t)] for i in range(len(w) - width + 1))
    want = []
    for doc_id, text in rows:
        w, gone = WORD.findall(text), set()
        for i in range(len(w) - width + 1):
            gone |= set(range(i, i + width)) if seen[tuple(w[i : i + width])] > 1 else set()
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in passages.remove_passages(corpus).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_strings(corpus):
    rows, width, first = [(k, t.encode()) for k, t in pairs(corpus)], 50, {}
    number = lambda k: -1 if k is None else k
    for doc_id, text in sorted(rows, key=lambda r: number(r[0])):
        for i in range(len(text) - width + 1):
            first.setdefault(text[i : i + width], number(doc_id))
    want = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first[text[i : i + width]] < number(doc_id):
                gone[i : i + width] = b"\1" * width
        kept = bytes(x for x, g in zip(text, gone) if not g)
        want.append((doc_id, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffixes.remove_strings(corpus).collect()]
    assert collections.Counter(got) == collections.Counter(want)


def test_suffixes_sort_like_bytes():
    text = b"abracadabra" * 20 + b"banana" * 30
    strings = [text[i : i + 12] for i in range(len(text) - 11)]
    assert suffixes.sort_strings(strings) == sorted(set(strings))


def test_packing(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows, tokenizer = packing.pack_documents(corpus, path).collect(), Tokenizer.from_file(path)
    for doc_id, text in pairs(corpus):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = [r for r in rows if r.doc_id == doc_id]
        assert {(r.start, r.length, r.ids_crc32) for r in own} == {
            (r.start, r.length, zlib.crc32(ids[r.start : r.start + r.length].tobytes())) for r in own
        }
        assert sum(r.length for r in own) % len(ids) == 0
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_special_tokens_in_texts_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = packing.Encoder(path), Tokenizer.from_file(path)
    for text in ("see <|endoftext|> here", "<|endoftext|>", "a  <|endoftext|>b c", "no mark here"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_plan_is_best_fit_decreasing():
    random = np.random.default_rng(5)
    for most in (7, 20, 64):
        lengths = random.integers(1, most + 1, 200).tolist()
        rooms = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            room = min(fits) if fits else most
            if fits:
                rooms.remove(room)
            rooms.append(room - n)
        plan = packing.plan_sequences(collections.Counter(lengths), most)
        opened = {s + k for n, first, s, _ in plan for k in range(min([f for m, f, *_ in plan if m == n and f > first] + [lengths.count(n)]) - first)}
        assert len(opened) == len(rooms)


def test_mixing(corpus):
    rows = mixing.mix_documents(corpus, block=16).collect()
    assert len(rows) == corpus.count() and all(r.taken <= 2 * r["size"] for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) < 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_personal_data(spark, corpus):
    row = pii.find_personal_data(corpus).where("doc_id = 12").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 1)
    # made-up secret
    text = 'set token = "a81f3c5d7e9b2046ac13579bdf02468ace13570f" and go on with words'
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert found == f"secret:{text.index('a81f')}:{text.index('a81f') + 40}"


def test_neighbours(spark):
    random = np.random.default_rng(2)
    vectors = [v.tolist() for v in random.normal(size=(300, 8))]
    vectors[7], vectors[8], vectors[9], vectors[41] = None, [0.0] * 8, [float("nan")] * 8, vectors[40]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = collections.defaultdict(set)
    for r in neighbours.nearest(df).collect():
        found[r.query_id].add(r.vec_id)
    ids = [k for k in range(300) if k not in (7, 8, 9)]
    matrix = np.array([vectors[k] for k in ids], np.float32).astype(float)
    hits = []
    for q in range(0, 300, 20):
        score = dict(zip(ids, matrix @ matrix[ids.index(q)]))
        hits.append(len(found[q] & set(sorted((k for k in ids if k != q), key=lambda k: (-score[k], k))[:20])))
    assert sum(hits) >= 0.9 * 20 * 15


@pytest.mark.parametrize(
    "operator",
    [sharding.shard_documents, quality.judge_documents, lines.dedupe_lines, minhash.duplicate_classes, mixing.mix_documents,
     passages.remove_passages, suffixes.remove_strings, pii.find_personal_data],
)
def test_empty_table(nothing, operator):
    assert operator(nothing).count() == 0


def test_secrets_are_sought_in_every_word(spark):
    # Made up for the test: short secrets, also in a line without a digit.
    labelled = ("the door code [ k9x2z ] was sent", "the door code [ QWX ] was sent", "we sent the plain words in a line")
    text = "plain words\nthe gate code a7b3c was lost\nthe gate code ABX was lost"
    row = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), labelled).first()
    at = [text.index(secret) for secret in ("a7b3c", "ABX")]
    assert row.spans == f"secret:{at[0]}:{at[0] + 5},secret:{at[1]}:{at[1] + 3}"


def test_shape_codes_hold_the_shape():
    for word in ["a", "plain", "Title", "I", "UPPER", "word,", "token", "Key.", "x=", "end:", "ab:,", "a1", "\u00e9t\u00e9", "longerthantwelve", "...", "it's"]:
        assert pii.shape_code(word) == sum(int(seen) << k for k, seen in enumerate(pii.shape(word)))
