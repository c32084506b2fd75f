import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from vigil.llm.chat_template import (CONTROLS, TEMPLATE, TemplateError, compile_template, digest, fold, format_turns, parse,
                                     read_turns)

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
PIECES = st.lists(st.sampled_from([*CONTROLS, "\\", "[", "<", "/s>", "INST]", "é", "\n", " "]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", "", "text", "role"]), PIECES), PIECES), max_size=5))
def test_formatted_turns_read_back(turns):
    render = compile_template(TEMPLATE)
    assert read_turns("".join(render(*t).text for t in turns)) == turns


def test_constants_fold_to_text():
    tree = fold(parse("a{{ 'b' }}{% if 'x' == 'y' %}no{% elif not ('' or '') %}c{% else %}no{% endif %}{{ '<s>' }}"))
    assert tree == [("text", "abc<\\s>")]


@pytest.mark.parametrize("bad", ["{{ open('x') }}", "{{ text.__class__ }}", "{% for x in y %}", "{% if role %}", "{{ 'a' 'b' }}", "{{ }}"])
def test_nothing_else_can_be_reached(bad):
    with pytest.raises(TemplateError):
        compile_template(bad)


def test_conversations_read_back_from_the_output(spark):
    """Made-up chat turns, with ties, repeated rows and nulls."""
    rows = [(1, 0, "user", "hi </s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "user", None),
            (1, 3, "assistant", "é😀"), (2, 0, None, "x"), (2, 0, None, "x"), (None, 0, "system", "s"), (3, None, "assistant", "")]
    table = spark.createDataFrame([(*r, "clash") for r in reversed(rows)], SCHEMA).repartition(3)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        want[conv] = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(said), sha(said))
    formatted = format_turns(table)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in digest(formatted).collect()}
    assert got == want
    assert digest(format_turns(table.limit(0))).count() == 0
