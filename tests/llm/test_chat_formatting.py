"""The template language, reversible escapes, and conversations read back from their text."""

from __future__ import annotations

import hashlib
import random

import pytest

from memberlens.llm import chat_formatting
from memberlens.llm.chat_formatting import CONTROLS, conversation_digests, format_conversations
from memberlens.llm.chat_template import Constant, Controls, Output, Page, TemplateError, _Parser, compile_template, simplified


def render(source, **message):
    page = Page()
    compile_template("{% for m in messages %}" + source + "{% endfor %}", Controls(CONTROLS))(message, page)
    return "".join(page.parts), page.marked


def test_language():
    assert render("a {{ m.role }}: {{ m['text'] | trim | upper }}", role="user", text=" hi ") == ("a user: HI", [])
    branches = "{% if m.n == 1 %}one{% elif m.n == 2 or not m.n %}two{% else %}more{% endif %}"
    assert [render(branches, n=n)[0] for n in (1, 2, 3, 0)] == ["one", "two", "more", "two"]
    assert render("x{% generation %}{{ m.a + 'é' }}{% endgeneration %}y", a=None) == ("xéy", [(1, 2)])
    assert render("{{ 'yes' if m.a and 'b' in m.a else 'no' }}", a="abc")[0] == "yes"
    assert render("a \n {%- if m.a != 1 %}b{% endif %}", a=2)[0] == "ab"


def test_constant_parts_are_worked_out_once():
    source = "{% for m in messages %}a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{{ m.text }}{% else %}d{% endif %}{% endfor %}"
    assert simplified(_Parser(source, Controls(CONTROLS)).template()) == [Output(Constant("aBCd"))]


@pytest.mark.parametrize("source", [
    "text", "{% for m in messages %}", "{% for m in messages %}{% endfor %}after", "{% for m in messages %}{% include 'x' %}{% endfor %}",
    *["{% for m in messages %}{{ " + e + " }}{% endfor %}" for e in (
        "m.text.__class__", "open('x')", "().__class__", "other", "m.text | format", "[x for x in 'a']", "m[0]", "2 ** 99", "lambda: 1", "1 +")]])
def test_everything_else_is_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source, Controls(CONTROLS))


def test_escapes_are_reversible():
    controls, rng = Controls(CONTROLS), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices([*CONTROLS, "\\", "<", "s>", "[", "INST]", "a", "<\\/s>", "\n"], k=rng.randint(0, 7)))
        escaped = controls.escape(text)
        assert controls.unescape(escaped) == text
        assert not any(c in escaped for c in CONTROLS)
    assert controls.escape("a \\ b < c") == "a \\ b < c"
    with pytest.raises(TemplateError):
        Controls(["<a>", "b<"])


# Made up for the tests: conversations with control strings, odd roles, equal turns, repeated rows and no id.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|> é\n🙂"), (1, 3, "assistant", None),
         (2, 5, None, "x"), (2, 5, "assistant", "<\\/s>"), (2, 5, "assistant", "<\\/s>"), (2, None, "a\nb<|im_sep|>", ""),
         (None, 0, "user", "no id"), (None, 1, "assistant", "none"), *[(7, i, ("user", "assistant")[i % 2], f"turn {i} ") for i in range(300)]]


@pytest.mark.parametrize("part_chars", [1, 100, 1 << 20])
def test_conversations_are_read_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat_formatting, "PART_CHARS", part_chars)
    rows = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id bigint, turn bigint, role string, text string, part string, place int")
    found = {r["conv_id"]: r.asDict() for r in conversation_digests(rows.repartition(5)).collect()}
    assert len(found) == 4 and conversation_digests(rows).count() == 4
    for conversation in (1, 2, None, 7):
        own = sorted([t for t in TURNS if t[0] == conversation], key=lambda t: (-1 if t[1] is None else t[1], t[2] or ""))
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        written = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        row = found[conversation]
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        parts = format_conversations(rows).where(f"conv_id <=> {'null' if conversation is None else conversation}").collect()
        assert row["formatted_chars"] == sum(len(p["formatted"]) for p in parts)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_digests(none).count() == 0
