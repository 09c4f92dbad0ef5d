"""Chat formatting: render conversations with any template and find each turn's part of the output.

A template is a function from a list of turns to one string; nothing else is known about it.  The
conversation is rendered once for every prefix of its turns.  What an output adds to the one before
is the span of the new turn.  A template that changes what it has already written (one that moves
the system text, or trims old turns) is noticed because the earlier output is no longer a prefix.
Where a turn's own text lies within its span is found by rendering the turn with two one-letter
texts: both outputs agree up to the place where the text begins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import ship_library

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

#: The control strings of the default template: sequence marks, and tags around user texts and role names.
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|ROLE\]))")
_TURN = re.compile(r"<s>\[INST\] (?P<user>.*?) \[/INST\]|<s>\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>"
                   r"| (?P<assistant>.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, so that a text can't end its own turn."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def inst_template(turns: list[Turn]) -> str:
    """``<s>[INST] user [/INST] assistant</s>``; other roles are named in a ``[ROLE]`` tag."""
    out = []
    for turn in turns:
        role, text = turn["role"], escape(turn["text"])
        if role == "user":
            out.append(f"<s>[INST] {text} [/INST]")
        elif role == "assistant":
            out.append(f" {text}</s>")
        else:
            out.append(f"<s>[ROLE]{escape(role)}[/ROLE] {text}</s>")
    return "".join(out)


def parse_inst(formatted: str) -> list[Turn]:
    """The turns that :func:`inst_template` was given, read from its output."""
    turns = []
    for m in _TURN.finditer(formatted):
        role = unescape(m["role"]) if m.lastgroup == "other" else m.lastgroup
        turns.append({"role": role, "text": unescape(m[m.lastgroup])})
    return turns


def render(turns: list[Turn], template: Template, learn_from: frozenset[str]) -> dict:
    """Format one conversation; see :func:`format_chats` for the fields."""
    text, spans, loss, rewrites = "", [], [], False
    for n, turn in enumerate(turns):
        before = turns[:n]
        now = template([*before, turn])
        kept = len(text) if now.startswith(text) else len(commonprefix([text, now]))
        rewrites |= kept < len(text)
        spans.append({"start": kept, "end": len(now)})
        if turn["role"] in learn_from:
            a, b = (template([*before, turn | {"text": probe}]) for probe in "ab")
            start = len(commonprefix([a, b]))
            loss.append({"start": start, "end": start + len(now) - (len(a) - 1)})
        text = now
    return {"formatted": text, "turns": spans, "loss": [] if rewrites else loss, "rewrites": rewrites}


def format_chats(turns: DataFrame, template: Template = inst_template,
                 learn_from: frozenset[str] = frozenset({"assistant"})) -> DataFrame:
    """Format every conversation with a template.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Returns one row per
    conversation: ``conv_id``; ``formatted``; ``turns``, the span that each turn added; ``loss``, the
    spans of the texts by the roles in ``learn_from``; and ``rewrites``, true if the template changed
    earlier output.  Spans count characters, their end is exclusive.  A rewriting template gives no
    loss spans, since earlier ones no longer hold.

    Turns go by ``turn``, NULL first, ties by role and text; repeated rows are turns of their own.
    NULL texts and roles are empty.  Rows of the NULL conversation form one.  A conversation is held
    in memory as a whole, as its output is one string.
    """
    ship_library(turns.sparkSession)
    span = "array<struct<start: bigint, end: bigint>>"
    schema = f"formatted string, turns {span}, loss {span}, rewrites boolean"
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("_turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                rows = [render([{"role": t["role"], "text": t["text"]} for t in c], template, learn_from)
                        for c in part.column("_turns").to_pylist()]
                done = pa.RecordBatch.from_pylist(rows, schema=out_types)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *done.columns], names=names)

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    out_types = pa.schema([("formatted", pa.string()), ("turns", spans), ("loss", spans), ("rewrites", pa.bool_())])
    names = ["conv_id", *out_types.names]
    key = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(run, f"conv_id {key}, {schema}")
