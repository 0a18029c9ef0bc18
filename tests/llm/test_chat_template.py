"""Templates, their limits, and conversations that survive formatting."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnscope.llm import chat_template as ct


def test_template_language():
    render = ct.compiled("{% for m in rows %}{{ m.a | upper }}-{% if m.a == 'x' %}{% generation %}{{ m.b.c }}{% end %}{% else %}no{% end %};{% end %}{{ 'k' }}{% if 'a' == \"b\" %}never{% end %}")
    assert render(rows=[{"a": "x", "b": {"c": 5}}, {"a": "y"}, {"a": "x", "b": "text"}]) == ("X-5;Y-no;X-;k", [(2, 3)])
    assert render() == ("k", [])
    assert ct.fold(ct.parse("a{{ 'b' }}{% if '1' == '1' %}c{% end %}d")) == [("text", "abcd")]


@pytest.mark.parametrize("source", ["{{ f() }}", "{{ a.__class__ }}", "{{ a | eval }}", "{% import os %}", "{% for a in b %}", "{% end %}", "{% else %}", "{{ 1 + 1 }}", "{% if a %}x{% end %}"])
def test_anything_else_is_refused(source):
    with pytest.raises(ct.TemplateError):
        ct.parse(source)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<turn user>\n", ""]), st.text("\\<>/turn \n#aé🙂", max_size=30)), max_size=5))
def test_any_turns_can_be_read_back(turns):
    text, spans = ct.compiled(ct.TURNS)(turns=[{"role": r, "text": t} for r, t in turns])
    assert ct.read_turns(text) == turns
    assert [ct.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant" and t]


def test_conversations_with_odd_rows(spark):
    # Made-up chat turns.
    rows = [(1, 2, "assistant", "</turn>\n<turn user>"), (1, 1, "user", "a\\"), (2, 0, "assistant", None), (3, 5, None, "x"), (3, 5, None, "x"), (None, 0, "user", "é"), (4, None, "assistant", "🙂" * 3000)]
    turns = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in ct.conversation_digests(ct.format_conversations(turns)).collect()}
    def digest(x):
        return hashlib.sha256(x.encode()).hexdigest()

    assert got[1][1:5] == (2, digest("user\na\\\nassistant\n</turn>\n<turn user>\n"), 19, digest("</turn>\n<turn user>"))
    assert got[2][1:5] == (1, digest("assistant\n\n"), 0, digest("")) and got[3].n_turns == 2 and got[None].n_turns == 1
    assert got[4].loss_chars == 3000
    assert ct.conversation_digests(ct.format_conversations(turns.limit(0))).count() == 0
