import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import chat

CONTENT = st.lists(st.sampled_from(["<", "/", "s>", "[", "INST]", "\\", " ", "</s>", "[INST]", "[/INST]", "a", "\n"]), max_size=12).map("".join)


@given(st.lists(st.tuples(CONTENT, CONTENT), max_size=4))
def test_any_turns_read_back_as_they_were(turns):
    pieces = [chat.write(chat.Turn(*t)) for t in turns]
    text = "".join(p for p, _ in pieces)
    assert [tuple(r.turn) for r in chat.parse(text)] == turns
    assert all(chat.unescape(text[r.start : r.end]) == r.turn.text for r in chat.parse(text))


def test_plain_content_is_not_escaped():
    assert chat.write(chat.Turn("user", "a < b [1] \\"))[0] == "<s>[INST] user [/INST] a < b [1] \\ </s>"


@pytest.mark.parametrize("text", ["x", "<s>", "<s>[INST] a [/INST] b", "<s>[INST]a[/INST]b</s>", "<s>[INST] [/INST] b </s>"])
def test_other_text_is_refused(text):
    with pytest.raises(ValueError):
        chat.parse(text)


def test_conversations_of_many_parts_and_odd_rows(spark, monkeypatch):
    # made-up turns: out of order, repeated, with NULLs and imitated control strings
    turns = [
        *[(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", None), (1, 2, None, "x")],
        *[(2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (2, None, "system", "first")],
        *[(3, i, "assistant" if i % 2 else "user", "y" * 300_000) for i in range(12)],
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(df)
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    assert formatted.filter("conv_id = 3").count() > 2
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        everything = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own)
        learned = "".join(x or "" for _, _, r, x in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(everything.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(learned)
    assert chat.read_back(chat.format_conversations(df.limit(0))).count() == 0
