r"""Conversations rebuilt from their event logs and rendered as training text.

An event log has one row per event: ``conv_id``, ``seq`` (its order), ``kind``,
``target``, ``role`` and ``text``.

* ``message`` starts a message of ``role`` with ``text``.
* ``delta`` adds ``text`` to the last message, as a streamed answer arrives.
* ``edit`` replaces the text of message number ``target`` (from 0; null: the last).
* ``regenerate`` drops message ``target`` and all after it, and starts the answer anew.

Events that name a message which does not exist change nothing; a ``delta`` before any
message starts an assistant message.  Null text and role count as empty.

Rendered, a message is ``### role: text</turn>`` and a line end.  Backslashes, runs of
three or more ``#``, ``</turn>``, and colons in roles get a backslash before them, so
``parse`` restores every conversation exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.llm.arrays import add_columns

_CONTROL = re.compile(r"\\|#{3,}|</turn>")
_ROLE_CONTROL = re.compile(r"\\|#{3,}|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|#{3,}|</turn>|:)")
_TURN = re.compile(r"### ((?:\\(?:\\|#{3,}|</turn>|:)|[^\\:])*): ((?:\\(?:\\|#{3,}|</turn>)|[^\\<]+|<(?!/turn>))*+)</turn>\n")

#: A task hands on finished conversations once it holds so many, or so many characters of events.
BATCH = 500
BATCH_CHARS = 4_000_000


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(messages: list[tuple[str, str]], loss_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the code points of ``loss_role``'s own words in it."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head = f"### {_ROLE_CONTROL.sub(lambda m: chr(92) + m[0], role)}: "
        body = _CONTROL.sub(lambda m: chr(92) + m[0], text)
        parts += [head, body, "</turn>\n"]
        if role == loss_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + 8
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold(messages: list[list[str]], kind: str | None, target: int | None, role: str | None, text: str | None) -> None:
    """Apply one event to the messages so far."""
    text, at = text or "", len(messages) - 1 if target is None else target
    if kind == "message":
        messages.append([role or "", text])
    elif kind == "delta":
        if not messages:
            messages.append([role or "assistant", ""])
        messages[-1][1] += text
    elif kind == "edit" and 0 <= at < len(messages):
        messages[at][1] = text
    elif kind == "regenerate" and 0 <= at < len(messages):
        answer = messages[at][0]
        del messages[at:]
        messages.append([answer, text])


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans`` (start and end code points).

    Events are dealt out by conversation and sorted by ``seq``; a task then folds them as they stream by and holds a
    bounded batch of finished conversations and the one it is at.  Events of equal ``seq`` are taken in order of their other columns.
    """
    order = ["conv_id", "seq", "kind", "target", "role", "text"]
    events = events.select(F.col("conv_id").cast("long"), F.col("seq").cast("long"), "kind", F.col("target").cast("int"), "role", "text")
    sorted_events = events.repartition("conv_id").sortWithinPartitions(*order)
    schema = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start int, end int>>"
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def rows(done: list[tuple[int | None, list[list[str]]]]) -> pa.RecordBatch:
        made = [render(messages, loss_role) for _, messages in done]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([c for c, _ in done], pa.int64()),
                pa.array([len(m) for _, m in done], pa.int64()),
                pa.array([text for text, _ in made], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in made], span),
            ],
            names=["conv_id", "n_turns", "formatted", "loss_spans"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[int | None, list[list[str]]]] = []
        held = 0
        for batch in batches:
            conv, _, *event = (batch.column(i).to_pylist() for i in range(batch.num_columns))
            for c, *what in zip(conv, *event):
                if not done or done[-1][0] != c:
                    if len(done) >= BATCH or held >= BATCH_CHARS:
                        yield rows(done)
                        done, held = [], 0
                    done.append((c, []))
                held += len(what[-1] or "")
                fold(done[-1][1], *what)
        if done:
            yield rows(done)

    return sorted_events.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with what its text holds: ``turns`` (role, text), and ``loss_text``, the unescaped texts under the loss mask end to end."""
    places = [formatted.columns.index(c) for c in ("formatted", "loss_spans")]
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, spans = (batch.column(i).to_pylist() for i in places)
        return [
            pa.array([[{"role": r, "text": t} for r, t in parse(x or "")] for x in texts], turn),
            pa.array(["".join(unescape(x[s["start"] : s["end"]]) for s in own or []) for x, own in zip(texts, spans)], pa.string()),
        ]

    return add_columns(formatted, "turns array<struct<role string, text string>>, loss_text string", make)
