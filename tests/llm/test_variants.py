"""Spelling variants against a comparison of all words."""

import collections

import numpy as np

from cartwheel.llm import variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_are_found_like_by_brute_force(spark):
    """Made-up words with one to three edits each, some very long, of letters that repeat."""
    random = np.random.default_rng(3)
    letters = list("abcéÿÀ")
    counts = collections.Counter()
    for size in [5, 6, 6, 7, 8, 12, 63, 64, 65, 66, 90] * 4:
        word = [str(c) for c in random.choice(letters, size)]
        for _ in range(4):
            counts["".join(word)] += int(random.integers(1, 40))
            at = int(random.integers(len(word)))
            word[at : at + 1] = [[], ["b"], [word[at], "a"]][int(random.integers(3))]
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "été ABCDE", "1a2b3 - abcde_abcdE"]
    counts["abcde"] += 3
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, want = {}, {}
    for w, n in words.items():
        around = sorted((-words[x], x) for x in words if near(w, x))
        clear = bool(around) and -around[0][0] >= 2 * n
        forms[w] = around[0][1] if clear else None
        want[w] = (n, len(around), -around[0][0] if clear else None)
    root = lambda w: root(forms[w]) if forms[w] else w
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r for r in variants.spelling_variants(df).collect()}
    assert got.keys() == words.keys() and sum(f is not None for f in forms.values()) > 20
    assert {w: (r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    assert {w: (r.form, r.root) for w, r in got.items()} == {w: (forms[w], root(w)) for w in words}


def test_no_words(nothing):
    assert variants.spelling_variants(nothing).count() == 0
