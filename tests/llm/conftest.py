import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, a near copy, shared passages, odd rows and a column name that operators use too."""
    word = lambda n: "".join(chr(97 + int(d)) for d in str(n * 7919 + 13)) + "en"
    prose = lambda start, n: " ".join("the" if i % 5 == 0 else word(start + i) for i in range(n))
    long = prose(0, 300)
    texts = [
        long, long, long.replace(word(150), "changed"), prose(1000, 80) + " " + prose(0, 60), prose(2000, 90) + "\n" + prose(1000, 50),
        None, "", "  \n\t ", "short one", "same line here\nsame line here\n" + prose(3000, 70), prose(4000, 5000), "la " * 300,
        "Écrire à ana.b@mail.example.com, +1 (212) 555-0199 ou 10.0.0.1", prose(5000, 60) + " ### $$$ %%%" * 40,
    ]
    rows = [(n, t, "en", None if n % 4 == 3 else f"s{n % 3}", 0, 5) for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id " * 60, None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)
