"""Chat formatting by templates that can do nothing but format.

The template language has text, ``{{ value }}``, ``{% for x in y %}``,
``{% if a == b %}``, ``{% else %}``, ``{% end %}`` and ``{% generation %}``,
which marks text that a model should learn to write. Values are names, fields
of names (``message.role``), texts in quotes, and filters applied with ``|``.
There are no calls, no attributes and no imports. A template is parsed into a
tree, constant parts are joined, and the tree becomes nested closures.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns begin and end with strings whose ``<`` no text can hold unescaped.
TURNS = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% end %}"
    "{% else %}{{ turn.text | escape }}{% end %}</turn>\n{% end %}"
)

Scope = dict[str, Any]
Parts = Iterator[tuple[str, bool]]


def escape(text: str) -> str:
    """Put a backslash before each backslash, ``<`` and ``>``."""
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template doesn't follow the language."""


def parse(source: str) -> list[tuple]:
    """The template's tree: ``(kind, ...)`` nodes, blocks holding lists of nodes."""
    root: list[tuple] = []
    blocks: list[tuple[str, list[tuple]]] = [("", root)]
    for text, value, tag in re.findall(r"((?:(?!\{\{|\{%).)+)|\{\{(.*?)\}\}|\{%(.*?)%\}", source, re.S):
        here, words = blocks[-1][1], tag.split()
        if text:
            here.append(("text", text))
        elif not words:
            here.append(("value", _value(value)))
        elif words[0] == "for" and len(words) == 4 and words[1].isidentifier() and words[2] == "in":
            here.append(("for", words[1], _value(words[3]), body := []))
            blocks.append(("for", body))
        elif words[0] == "if" and (sides := tag.strip()[2:].split("==")) and len(sides) == 2:
            here.append(("if", _value(sides[0]), _value(sides[1]), body := [], []))
            blocks.append(("if", body))
        elif words == ["else"] and blocks[-1][0] == "if":
            blocks.pop()
            blocks.append(("else", blocks[-1][1][-1][4]))
        elif words == ["generation"]:
            here.append(("generation", body := []))
            blocks.append(("generation", body))
        elif words == ["end"] and len(blocks) > 1:
            blocks.pop()
        else:
            raise TemplateError(f"unknown tag: {tag.strip()}")
    if len(blocks) > 1:
        raise TemplateError(f"{blocks[-1][0]} has no end")
    return root


def _value(source: str) -> tuple:
    """``("constant", text)``, or ``("field", names, filters)``."""
    found = re.fullmatch(r"\s*(?:'([^']*)'|\"([^\"]*)\"|([a-z]\w*(?:\.[a-z]\w*)*))((?:\s*\|\s*\w+)*)\s*", source)
    if not found:
        raise TemplateError(f"not a value: {source.strip()}")
    filters = re.findall(r"\w+", found[4])
    if unknown := set(filters) - set(FILTERS):
        raise TemplateError(f"unknown filter: {min(unknown)}")
    if found[3]:
        return "field", found[3].split("."), filters
    text = found[1] or found[2] or ""
    for name in filters:
        text = FILTERS[name](text)
    return "constant", text


def fold(nodes: list[tuple]) -> list[tuple]:
    """The same tree with constant values and conditions worked out, and neighbouring texts joined."""
    out: list[tuple] = []
    for node in nodes:
        kind = node[0]
        if kind == "value" and node[1][0] == "constant":
            new = [("text", node[1][1])]
        elif kind == "if" and node[1][0] == node[2][0] == "constant":
            new = fold(node[3] if node[1] == node[2] else node[4])
        else:
            new = [tuple(fold(x) if isinstance(x, list) and kind != "value" else x for x in node)]
        for x in new:
            if x[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + x[1])
            elif x != ("text", ""):
                out.append(x)
    return out


def _getter(value: tuple) -> Callable[[Scope], Any]:
    if value[0] == "constant":
        return lambda scope: value[1]
    (first, *fields), filters = value[1], [FILTERS[f] for f in value[2]]

    def get(scope: Scope) -> Any:
        out = scope.get(first)
        for field in fields:
            out = out.get(field) if isinstance(out, dict) else None
        for change in filters:
            out = change("" if out is None else str(out))
        return out

    return get


def _closure(nodes: list[tuple]) -> Callable[[Scope, bool], Parts]:
    """A function that renders the nodes into texts, each with whether a model writes it."""
    steps = [_step(node) for node in nodes]

    def render(scope: Scope, written: bool) -> Parts:
        for step in steps:
            yield from step(scope, written)

    return render


def _step(node: tuple) -> Callable[[Scope, bool], Parts]:
    kind = node[0]
    if kind == "text":
        return lambda scope, written: iter([(node[1], written)])
    if kind == "value":
        get = _getter(node[1])
        return lambda scope, written: iter([("" if (x := get(scope)) is None else str(x), written)])
    if kind == "generation":
        body = _closure(node[1])
        return lambda scope, written: body(scope, True)
    if kind == "if":
        left, right, then, other = _getter(node[1]), _getter(node[2]), _closure(node[3]), _closure(node[4])
        return lambda scope, written: (then if left(scope) == right(scope) else other)(scope, written)
    name, rows, body = node[1], _getter(node[2]), _closure(node[3])
    return lambda scope, written: (part for row in rows(scope) or () for part in body(scope | {name: row}, written))


@cache
def compiled(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that gives the text and the spans a model writes."""
    body = _closure(fold(parse(template)))

    def render(**scope: Any) -> tuple[str, list[tuple[int, int]]]:
        parts, spans, at = [], [], 0
        for text, written in body(scope, False):
            if written and text:
                spans.append((at, at + len(text)))
            parts.append(text)
            at += len(text)
        return "".join(parts), spans

    return render


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id``, ``formatted`` and ``written``: the spans of code points that a model should learn to write.

    Rows of ``conv_id``, ``turn``, ``role`` and ``text`` are ordered by turn,
    equal turns by role and text; null roles and texts are empty. A
    conversation is one value of the result and so is formatted in one task.
    """
    compiled(template)  # a faulty template fails here
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, spans = compiled(template), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            done = [render(turns=x) for x in batch["turns"].to_pylist()]
            written = [[{"start": a, "stop": b} for a, b in x[1]] for x in done]
            yield pa.record_batch([batch["conv_id"], pa.array([x[0] for x in done], pa.string()), pa.array(written, spans)], names=["conv_id", "formatted", "written"])

    return grouped.mapInArrow(task, f"conv_id {dict(turns.dtypes)['conv_id']}, formatted string, written array<struct<start: long, stop: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn that TURNS has formatted."""
    inside = r"((?:[^\\<>]|\\.)*+)"
    return [(unescape(a), unescape(b)) for a, b in re.findall(rf"<turn {inside}>\n{inside}</turn>\n", formatted, re.S)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What conversations formatted by TURNS say, read back from their text and spans."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["written"].to_pylist(), strict=True):
                turns, learnt = read_turns(text), "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([batch["conv_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(task, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
