"""Chat formatting with a grammar that reads every text back exactly.

A turn is written as ``<s>[INST] role [/INST]text</s>`` and a conversation as its
turns in a row. Each written turn is parsed again and compared with its source;
where a role or text gets in the way of the grammar, its control strings are escaped
and the turn is written anew, until both agree. Turns are written one by one, so a
conversation of any length is spread over tasks and joined only where it is read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.llm.tables import slices

START, ROLE, BODY, END = "<s>", "[INST] ", " [/INST]", "</s>"
CONTROL = re.compile(r"<s>|</s>|\[INST\]|\[/INST\]")
# the start of a control string, with any number of backslashes put into it
GUARDED = re.compile(r"<\\*(?=/?s>)|\[\\*(?=/?INST\])")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)

TURN_SCHEMA = ("conv_id long, turn long, role string, formatted string, "
               "text_start long, text_end long, loss boolean")
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Put one more backslash into each control string."""
    return GUARDED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Take one backslash out of each control string that has any."""
    return GUARDED.sub(lambda m: m[0][:max(1, len(m[0]) - 1)], text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Turns of a formatted text: role, text, and where the written text starts and ends.

    Anything outside the grammar, such as a control string within a text, is an error.
    """
    at = 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found or CONTROL.search(found[1]) or CONTROL.search(found[2]):
            raise ValueError(f"no turn at character {at}")
        yield unescape(found[1]), unescape(found[2]), found.start(2), found.end(2)
        at = found.end()


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """Write one turn so that ``parse`` gives it back: the turn and its text's place."""
    written = (role, text)
    for _ in range(2):
        formatted = START + ROLE + written[0] + BODY + written[1] + END
        try:
            turns = list(parse(formatted))
        except ValueError:
            turns = []
        if [t[:2] for t in turns] == [(role, text)]:
            return formatted, turns[0][2], turns[0][3]
        written = (escape(role), escape(text))
    raise ValueError("a turn can't be written in this grammar")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        roles = [r or "" for r in batch.column(2).to_pylist()]
        done = [format_turn(r, t or "") for r, t in zip(roles, batch.column(3).to_pylist())]
        text, start, end = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), pa.array(text, pa.string()),
             pa.array(start, pa.int64()), pa.array(end, pa.int64()),
             pa.array([r == "assistant" for r in roles], pa.bool_())],
            [c.split()[0] for c in TURN_SCHEMA.split(", ")])


def format_turns(turns: DataFrame) -> DataFrame:
    """Write every row of ``turns`` (conv_id, turn, role, text) as one formatted turn.

    ``text_start`` and ``text_end`` are the place of the text in ``formatted``, in code
    points; ``loss`` marks assistant texts, which a model is trained on. Null roles and
    texts count as empty; repeated rows stay; other columns are ignored.
    """
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
            .mapInArrow(_format, TURN_SCHEMA))


def in_order(formatted: DataFrame) -> DataFrame:
    """Bring each conversation's turns together, sorted inside its task.

    The order is by turn, a missing turn number first; equal numbers go by role, then
    by the written text. A conversation's formatted text is its turns in this order.
    """
    return (formatted.repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "formatted"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted formatted turns into one row per conversation, one turn at a time."""
    names = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]
    now, n, chars, lost, turns, loss = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(names, (now, n, turns.hexdigest(), lost, loss.hexdigest(), chars)))], schema)

    schema = pa.schema([(names[0], pa.int64()), (names[1], pa.int64()), (names[2], pa.string()),
                        (names[3], pa.int64()), (names[4], pa.string()), (names[5], pa.int64())])
    for batch in batches:
        done = []
        for conv, formatted, trained in zip(*(c.to_pylist() for c in batch.columns)):
            if n and conv != now:
                done.append(row())
                n, chars, lost, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            now = conv
            for role, text, _, _ in parse(formatted):
                n += 1
                turns.update(f"{role}\n{text}\n".encode())
                if trained:
                    loss.update(text.encode())
                    lost += len(text)
            chars += len(formatted)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if n:
        yield row()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what was read.

    Per conversation: conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (all assistant texts) and formatted_chars.
    Turns pass through one at a time, so a very long conversation needs no more memory.
    """
    formatted = in_order(format_turns(turns)).select("conv_id", "formatted", "loss")
    return formatted.mapInArrow(_digests, DIGEST_SCHEMA)
