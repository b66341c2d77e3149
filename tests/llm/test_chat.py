"""Chat turns come back from the template as they went in."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import chat

PIECES = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "<|im_line|>", "<\\|im_end|>", "<", "\\", "|", "\n", "im_end|>", "user", "é"]), max_size=8)


@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join)), max_size=4))
def test_turns_are_read_back(turns):
    rendered = [chat.render(*turn) for turn in turns]
    assert chat.parse("".join(formatted for formatted, *_ in rendered)) == turns
    assert [chat.unescape(formatted[a:b]) for formatted, a, b in rendered] == [text for _, text in turns]


def test_texts_without_marks_stay_as_they_are():
    assert chat.render("user", "a <b> \\| c")[0] == "<|im_start|>user\na <b> \\| c<|im_end|>\n"


def test_conversations(spark):
    """Made-up turns, out of order, with nulls, marks and a repeated row."""
    rows = [
        (2, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno", 0), (2, 0, "user", "hi", 0), (1, 0, "assistant", None, 0),
        (1, 1, None, "x", 0), (None, 0, "assistant", "é<\\|im_end|>", 0), (2, 2, "assistant", "bye", 0), (2, 2, "assistant", "bye", 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(df)).collect()}
    assert len(got) == 3
    for conv_id, row in got.items():
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1])]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert chat.conversation_digests(chat.format_turns(df.limit(0))).count() == 0
