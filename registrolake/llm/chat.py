"""Chat formatting from an event log.

A chat service logs how messages came about: a message begins, text streams in as deltas,
users edit, answers are regenerated. The log is partitioned by conversation and sorted by
message and sequence number; one pass then folds the events into final messages and
renders them. The pass holds one message at a time, so a conversation may be longer than
memory. A rendered message is one row; joined in order they are the formatted conversation.

Events have the columns ``conv_id``, ``message`` (place in the conversation), ``seq``
(order of events), ``kind``, ``role`` and ``text``. Kinds:

* ``message`` begins a message with its role and first text;
* ``delta`` appends text;
* ``edit`` replaces the text so far;
* ``regenerate`` drops the text so far, and all later messages begun by then.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Marks of the template: start of a turn, end of its role, end of its text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What follows the first character of a control string: marks such as <|end|>, and those of
# other chat templates, which a trainer's tokenizer may know.
_AFTER_ANGLE = r"\\*(?:\|\w+\|>|/?s>|</?SYS>>)"
_AFTER_SQUARE = r"\\*/?INST\]"
_CONTROL = re.compile(rf"<(?={_AFTER_ANGLE})|\[(?={_AFTER_SQUARE})")
_ESCAPED = re.compile(rf"<\\(?={_AFTER_ANGLE})|\[\\(?={_AFTER_SQUARE})")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

_BATCH_ROWS = 500


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character; one that is
    already broken gets one more, so ``unescape`` restores every text."""
    return _CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda found: found[0][0], text)


def fold_message(events: Iterable[dict], cut: int | None) -> tuple[str, str, int | None] | None:
    """Role and text that the events of one message, in order, leave behind, and the last
    ``seq`` of a regeneration. None if nothing is left.

    Events before ``cut``, when the message was dropped, are void, and so are later ones until
    it begins anew."""
    role, parts, begun, dropped, regenerated = None, [], False, False, None
    for event in events:
        if cut is not None and event["seq"] < cut:
            dropped = True
        elif event["kind"] == "message":
            dropped = False
        if dropped:
            continue
        if event["kind"] == "regenerate":
            regenerated = event["seq"]
        if event["kind"] != "delta":
            parts.clear()
        begun = True
        role = event["role"] if event["role"] is not None else role
        parts.append(event["text"] or "")
    return (role or "", "".join(parts), regenerated) if begun else None


def stream_rows(df: DataFrame, key: str, order: list[str], work, schema: str) -> DataFrame:
    """Apply ``work`` to the sorted rows of each key as a stream of dicts.

    ``work(key, rows)`` yields tuples of ``schema``. Keys are dealt over tasks and sorted
    there; neither a key's rows nor its results are ever held together.
    """
    columns = df.columns
    spark = df.sparkSession
    target = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(columns, row)) for batch in batches
                for part in range(0, batch.num_rows, _BATCH_ROWS)
                for row in zip(*[c.to_pylist() for c in batch.slice(part, _BATCH_ROWS).columns]))
        results = (out for value, group in groupby(rows, key=lambda row: row[key])
                   for out in work(value, group))
        while block := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*block), target)], schema=target)

    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """Final messages, rendered: (``conv_id``, ``turn``, ``formatted``, ``loss_start``,
    ``loss_end``).

    ``turn`` counts from 0 without gaps. ``loss_start`` and ``loss_end`` delimit the
    characters of ``formatted`` that a model learns from: the text of an assistant's
    message; both are 0 for other roles. Null texts and roles count as empty. Events of
    equal ``seq`` are taken by kind and text; a conversation without events has no rows.
    """
    def render(conv_id, rows: Iterator[dict]) -> Iterator[tuple]:
        cut, turn = None, 0
        for _, group in groupby(rows, key=lambda row: row["message"]):
            message = fold_message(group, cut)
            if message is None:
                continue
            role, text, regenerated = message
            if regenerated is not None:
                cut = max(regenerated, regenerated if cut is None else cut)
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            span = (len(head), len(head) + len(body)) if role == LEARNED_ROLE else (0, 0)
            yield (conv_id, turn, f"{head}{body}{END}", *span)
            turn += 1

    kind = events.schema["conv_id"].dataType.simpleString()
    return stream_rows(
        events.select("conv_id", "message", "seq", "kind", "role", "text"), "conv_id",
        ["message", "seq", "kind", "text"], render,
        f"conv_id {kind}, turn bigint, formatted string, loss_start int, loss_end int")


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def events_of_messages(messages: DataFrame) -> DataFrame:
    """An event log that just states finished messages (``conv_id``, ``message``, ``role``,
    ``text``), for sources that keep no history."""
    return messages.select("conv_id", "message", F.lit(0).cast("bigint").alias("seq"),
                           F.lit("message").alias("kind"), "role", "text")
