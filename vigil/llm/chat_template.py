"""Chat formatting by a small template language.

A template formats one turn at a time. It holds text, ``{{ expression }}``,
``{% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}``
and ``{% generation %} ... {% endgeneration %}`` around what a model learns to
write. Expressions are ``role``, ``text``, quoted strings, ``==``, ``!=``,
``and``, ``or``, ``not`` and brackets; nothing else can be reached from a
template. It is parsed to a tree, constant parts are computed once, and the
rest becomes Python closures.

Printed values are escaped so that they never hold a control string: a
backslash goes after the first character of each, and of each that already has
backslashes there. Taking one backslash away gives the value back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
TEMPLATE = ("{% if role == 'user' %}[INST]{{ text }}[/INST]"
            "{% elif role == 'assistant' %}<s>{% generation %}{{ text }}{% endgeneration %}</s>"
            "{% else %}[ROLE]{{ role }}[TEXT]{{ text }}[/ROLE]{% endif %}")

_ESCAPE = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_UNESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/ROLE\]", re.S)


def escape(value: str) -> str:
    return _ESCAPE.sub(lambda m: m.group() + "\\", value)


def unescape(value: str) -> str:
    return _UNESCAPE.sub("", value)


class Turn(NamedTuple):
    """A formatted turn, and the (start, end) ranges of it that a model learns to write."""

    text: str
    learned: list[tuple[int, int]]


class TemplateError(ValueError):
    """The template breaks the language's rules."""


Value = Callable[[dict], object]


def _expression(source: str) -> tuple[bool, Value]:
    """Whether an expression is constant, and a closure that computes it."""
    tokens = re.findall(r"\s*('[^']*'|\"[^\"]*\"|==|!=|[()]|\w+|\S)", source)

    def take(*wanted: str) -> str | None:
        return tokens.pop(0) if tokens and tokens[0] in wanted else None

    def fold(constant: bool, compute: Value) -> tuple[bool, Value]:
        if constant:
            value = compute({})
            return True, lambda turn: value
        return False, compute

    def either() -> tuple[bool, Value]:
        fixed, left = both()
        while take("or"):
            also, right = both()
            fixed, left = fold(fixed and also, lambda t, a=left, b=right: a(t) or b(t))
        return fixed, left

    def both() -> tuple[bool, Value]:
        fixed, left = compared()
        while take("and"):
            also, right = compared()
            fixed, left = fold(fixed and also, lambda t, a=left, b=right: a(t) and b(t))
        return fixed, left

    def compared() -> tuple[bool, Value]:
        if take("not"):
            fixed, value = compared()
            return fold(fixed, lambda t: not value(t))
        fixed, left = single()
        if sign := take("==", "!="):
            also, right = single()
            return fold(fixed and also, lambda t: (left(t) == right(t)) == (sign == "=="))
        return fixed, left

    def single() -> tuple[bool, Value]:
        if take("("):
            found = either()
            if not take(")"):
                raise TemplateError(f"missing bracket in {source!r}")
            return found
        token = tokens.pop(0) if tokens else ""
        if token in ("role", "text"):
            return False, lambda t: t[token]
        if len(token) > 1 and token[0] in "'\"":
            return True, lambda t: token[1:-1]
        raise TemplateError(f"unknown {token!r} in {source!r}")

    found = either()
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r} in {source!r}")
    return found


def parse(template: str) -> list:
    """The template's tree: ("text", s), ("print", e), ("if", [(e, body)]) and ("learn", body)."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)

    def body(*ends: str) -> tuple[list, str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("print", _expression(part[2:-2])))
            elif not part.startswith("{%"):
                nodes += [("text", part)] if part else []
            else:
                name, _, rest = part[2:-2].strip().partition(" ")
                if name in ends:
                    return nodes, f"{name} {rest}"
                if name == "generation":
                    nodes.append(("learn", body("endgeneration")[0]))
                elif name == "if":
                    branches, test = [], rest
                    while test is not None:
                        inner, end = body("elif", "else", "endif") if test else body("endif")
                        branches.append((_expression(test) if test else (True, lambda t: True), inner))
                        word, _, rest = end.partition(" ")
                        test = {"elif": rest, "else": ""}.get(word)
                    nodes.append(("if", branches))
                else:
                    raise TemplateError(f"unexpected {part}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return body()[0]


def fold(nodes: list) -> list:
    """The tree with constant prints as text, settled branches resolved and neighbouring text joined."""
    out: list = []

    def add(node: tuple) -> None:
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + node[1])
        elif node != ("text", ""):
            out.append(node)

    for kind, value in nodes:
        if kind == "print" and value[0]:
            add(("text", escape(str(value[1]({})))))
        elif kind == "learn":
            add(("learn", fold(value)))
        elif kind == "if":
            branches = []
            for (constant, test), body in value:
                if not constant or test({}):
                    branches.append(((constant, test), fold(body)))
                if constant and test({}):
                    break
            if branches and branches[0][0][0]:
                for node in branches[0][1]:
                    add(node)
            elif branches:
                add(("if", branches))
        else:
            add((kind, value))
    return out


def compile_template(template: str) -> Callable[[str | None, str | None], Turn]:
    """A function that formats one turn from its role and text; null counts as empty."""

    def closure(nodes: list) -> Callable[[dict, list, list], None]:
        steps = []
        for kind, value in nodes:
            if kind == "text":
                steps.append(lambda turn, out, learned, s=value: out.append(s))
            elif kind == "print":
                steps.append(lambda turn, out, learned, e=value[1]: out.append(escape(str(e(turn)))))
            elif kind == "learn":
                def learn(turn, out, learned, inner=closure(value)):
                    start = sum(map(len, out))
                    inner(turn, out, learned)
                    learned.append((start, sum(map(len, out))))
                steps.append(learn)
            else:
                def choose(turn, out, learned, branches=[(test, closure(body)) for (_, test), body in value]):
                    for test, inner in branches:
                        if test(turn):
                            return inner(turn, out, learned)
                steps.append(choose)

        def run(turn: dict, out: list, learned: list) -> None:
            for step in steps:
                step(turn, out, learned)
        return run

    run = closure(fold(parse(template)))

    def render(role: str | None, text: str | None) -> Turn:
        out: list[str] = []
        learned: list[tuple[int, int]] = []
        run({"role": role or "", "text": text or ""}, out, learned)
        return Turn("".join(out), learned)

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs in text that ``TEMPLATE`` made."""
    found = []
    for m in _TURN.finditer(formatted):
        role = m.lastgroup if m.lastgroup != "text" else unescape(m["role"])
        found.append((role, unescape(m[m.lastgroup])))
    return found


def format_turns(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, turn, formatted, learned): each turn's part of its conversation's text.

    The parts of a conversation, joined in the order of their rows, are its
    text. Rows are sorted by conversation and turn within partitions that
    hold whole conversations, and no task gathers one: any length will do.
    Ties are ordered by role and text, repeated rows are turns of their own,
    null texts and roles are empty, an empty table gives no rows.
    """
    rows = (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                                 F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = compile_template(template)
        for batch in batches:
            made = [turn(role, text) for role, text in zip(batch["role"], batch["text"])]
            yield batch[["conv_id", "turn"]].assign(formatted=[m.text for m in made],
                                                    learned=[[x for span in m.learned for x in span] for m in made])

    return rows.mapInPandas(render, "conv_id long, turn long, formatted string, learned array<int>")


def digest(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from ``format_turns``: turns, learned text and lengths.

    Digests are updated turn by turn as the sorted rows pass, so a task holds
    one batch at a time.
    """


    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for batch in batches:
            done = []
            missing = batch["conv_id"].isna()
            for conv_id, null, text, learned in zip(batch["conv_id"], missing, batch["formatted"], batch["learned"]):
                key = (bool(null), None if null else int(conv_id))
                if state is None or key != conv:
                    if state:
                        done.append((conv[1], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for start, end in zip(learned[::2], learned[1::2]):
                    said = unescape(text[start:end])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=names)
        if state:
            yield pd.DataFrame([(conv[1], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], columns=names)

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
