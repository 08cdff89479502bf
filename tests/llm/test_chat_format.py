"""Templates and formatted conversations; all turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgap.llm import chat_format as C
from fleetgap.llm import templates as T


def _render(source, filters=None, **values):
    return T.render_text(T.compile_template(source, filters=filters)(values))


@pytest.mark.parametrize(
    ("source", "want"),
    [
        ("a{{ x }}b", "a1b"),
        ("{{ 'it\\'s' ~ '\\n' ~ 2 ~ none }}", "it's\n2"),
        ("{% for y in ys %}{{ loop.index }}{{ y.a }}{% if not loop.first %}!{% endif %}{% endfor %}", "1p2q!"),
        ("{% if x == 2 %}two{% elif x == 1 and ys %}one{% else %}none{% endif %}", "one"),
        ("{% if (x != 1 or missing) %}a{% else %}b{% endif %}", "b"),
        ("{{ ys.a }}{{ x.__class__ }}{{ missing['a'] }}", ""),
        ("{{ 'ab' | up }}{{ x | up }}", "AB1"),
        ("{% for y in missing %}a{% endfor %}", ""),
    ],
)
def test_templates(source, want):
    assert _render(source, {"up": lambda v: str(v).upper()}, x=1, ys=[{"a": "p"}, {"a": "q"}]) == want


@pytest.mark.parametrize(
    "source",
    ["{{ }}", "{{ a b }}", "{{ a( }}", "{{ a | no }}", "{% if a %}", "{% endfor %}", "{% import os %}", "{{ 'a }}", "{% for 1 in a %}{% endfor %}", "{{ a() }}"],
)
def test_other_sources_are_refused(source):
    with pytest.raises(T.TemplateError):
        T.parse(source)


def test_constant_parts_are_folded():
    source = "a{{ mark ~ '!' }}{% if mark == 'm' %}b{% else %}{{ x }}{% endif %}{{ 'c' | up }}"
    assert T.parse(source, {"mark": "m"}, {"up": str.upper}) == (T.Text("am!bC"),)


_PIECES = st.sampled_from(["\\", "<", "/", "turn", ">", "says", "<turn>", "</turn>\n", "<says>", "é"])
_TEXTS = st.lists(_PIECES).map("".join) | st.text()


@given(st.lists(st.tuples(_TEXTS, _TEXTS)))
def test_turns_read_back_as_they_were(turns):
    render = T.compile_template(C.TURNS, C.MARKS, {"escape": C.escaper([*C.MARKS.values()])})
    text = T.render_text(render({"messages": ({"role": role, "text": said} for role, said in turns)}))
    assert C.read_turns(text) == turns
    assert text.count(C.MARKS["end"]) == text.count(C.MARKS["turn"]) == len(turns)


SCHEMA = "text string, turn long, role string, conv_id long, learnt int"


def test_conversations_in_parts_equal_whole_ones(spark):
    # Turns out of order, repeated, without number, role, text or conversation.
    rows = [("ok", 1, "assistant", 1, 0), ("a </turn>", 0, "user", 1, 0), ("ok", 1, "assistant", 1, 0)]
    rows += [(None, 2, "assistant", 2, 0), ("b", None, None, 2, 0), ("c", 0, "user", None, 0), ("\\", 1, "assistant", None, 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole, parts = C.format_conversations(turns), C.format_conversations(turns, part_chars=1)
    assert whole.count() == 3 and parts.count() == 7
    assert {r.conv_id: r.text for r in whole.collect()} == {
        1: "<turn>user<says>a <\\/turn></turn>\n" + "<turn>assistant<says>ok</turn>\n" * 2,
        2: "<turn><says>b</turn>\n<turn>assistant<says></turn>\n",
        None: "<turn>user<says>c</turn>\n<turn>assistant<says>\\\\</turn>\n",
    }
    got = {tuple(r) for r in C.conversation_digests(whole).collect()}
    assert got == {tuple(r) for r in C.conversation_digests(parts).collect()}
    by_id = {r[0]: r for r in got}
    digest = hashlib.sha256("user\na </turn>\nassistant\nok\nassistant\nok\n".encode()).hexdigest()
    assert by_id[1][1:5] == (3, digest, 4, hashlib.sha256(b"okok").hexdigest())
    assert by_id[None][3:5] == (1, hashlib.sha256(b"\\").hexdigest())


def test_no_turns_make_no_conversation(spark):
    formatted = C.format_conversations(spark.createDataFrame([], SCHEMA))
    assert formatted.count() == 0 and C.conversation_digests(formatted).count() == 0
