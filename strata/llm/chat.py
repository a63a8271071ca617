"""Formatting conversations, with the place of every turn in the result.

A template is a black box that renders a list of turns as one text. To find what a
turn adds, the conversation is rendered with and without it and the outputs are
compared. A template that changes earlier text when a turn is added is reported;
its turns have no fixed place, so they get none.

Defined results: turns are ordered by number, role and text, nulls first; a null
role or text is empty. Repeated rows are separate turns. Rows without an id form one
conversation. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn]], str]

CONTROL = re.compile(r"\\|###|</turn>|:")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
#: Turns before the current one that are rendered with it. Longer conversations are
#: only rendered whole once, to confirm what the parts gave.
CONTEXT = 16
#: A character for private use; shows where a template puts the text of a turn.
PROBE = "\ue0f1"


def marked_turns(turns: list[Turn]) -> str:
    """Each turn as ``### role: text </turn>`` on a line of its own."""
    return "".join(f"### {escape(role)}: {escape(text)} </turn>\n" for role, text in turns)


def escape(text: str) -> str:
    """Puts a backslash before control strings and before backslashes."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _additions(turns: list[Turn], template: Template, context: int) -> list[tuple[str, int, int]] | None:
    """What each turn adds, and where its text begins and ends in that; None if the
    template has changed what stood before."""
    added = []
    for k, turn in enumerate(turns):
        before = turns[:k] if k <= context else [turns[0], *turns[k - context + 1 : k]]
        old, new, probe = (template([*before, *more]) for more in ([], [turn], [(turn[0], PROBE)]))
        if not new.startswith(old) or not probe.startswith(old):
            return None
        start = probe.rfind(PROBE)
        after = len(probe) - start - 1
        added.append((new[len(old) :], start - len(old), len(new) - len(old) - after))
    return added


def locate_turns(turns: list[Turn], template: Template = marked_turns) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation, and for each turn where it and its text begin and
    end: (start, text start, text end, end)."""
    whole = template(turns)
    for context in (CONTEXT, len(turns)):
        added = _additions(turns, template, context)
        if added is not None and "".join(x for x, _, _ in added) == whole:
            spans, at = [], 0
            for text, a, b in added:
                spans.append((at, at + a, at + b, at + len(text)))
                at += len(text)
            return whole, spans
        if len(turns) <= CONTEXT:
            break
    return whole, None


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Renders (conv_id, turn, role, text) rows: one row per conversation with the
    formatted text, the spans of its turns and of the assistant's texts (the loss
    mask), in code points, and whether the template rewrites history."""
    by_conversation = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def render(batches):
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                pairs = [(t["role"] or "", t["text"] or "") for t in turns]
                text, spans = locate_turns(pairs, template)
                rows.append(
                    {
                        "formatted": text, "rewrites_history": spans is None,
                        "turn_spans": [{"start": a, "end": d} for a, _, _, d in spans or []],
                        "loss_spans": [{"start": b, "end": c} for (_, b, c, _), (role, _) in zip(spans or [], pairs) if role == "assistant"],
                    }
                )
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            schema = pa.schema([("formatted", pa.string()), ("rewrites_history", pa.bool_()), ("turn_spans", span), ("loss_spans", span)])
            made = pa.RecordBatch.from_pylist(rows, schema=schema)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *made.columns], ["conv_id", *schema.names])

    span = "array<struct<start: long, end: long>>"
    kind = turns.schema["conv_id"].dataType.simpleString()
    return by_conversation.mapInArrow(
        render, f"conv_id {kind}, formatted string, rewrites_history boolean, turn_spans {span}, loss_spans {span}"
    )


def _digest_inputs(batches):
    for batch in batches:
        turns, loss = [], []
        for row in batch.select(["formatted", "turn_spans", "loss_spans"]).to_pylist():
            text, read = row["formatted"], []
            for span in row["turn_spans"]:
                turn = text[span["start"] : span["end"]]
                header = HEADER.match(turn)
                read += [unescape(header[1]), "\n", unescape(turn[header.end() : -len(" </turn>\n")]), "\n"]
            turns.append("".join(read))
            loss.append("".join(unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "formatted", "turn_spans")), pa.array(turns, pa.string()), pa.array(loss, pa.string())],
            ["conv_id", "formatted", "turn_spans", "turns", "loss"],
        )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss mask back from the result."""
    formatted = format_conversations(turns)
    fields = {f.name: f.dataType.simpleString() for f in formatted.schema}
    read = formatted.mapInArrow(
        _digest_inputs,
        f"conv_id {fields['conv_id']}, formatted string, turn_spans {fields['turn_spans']}, turns string, loss string",
    )
    return read.select(
        "conv_id", F.size("turn_spans").cast("long").alias("n_turns"), F.sha2(F.col("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
