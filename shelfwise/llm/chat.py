"""Write conversations as training text that can be read back without loss.

A turn is written as ``<s>[INST] role [/INST] text </s>``. A small parser reads such text back
by splitting it at the four control strings. Each turn is parsed as soon as it is written and
compared with its source; where content holds control strings, the parser recovers something
else, and the content is written again with a backslash after the first character of each of
them (of look-alikes with backslashes too, so that unescaping gives back every text).

A conversation of any length streams through its task: it is written in parts of bounded size
that end between turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

CONTROL = re.compile(r"(</?s>|\[/?INST\])")
TO_ESCAPE = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])")
ESCAPED = re.compile(r"<\\(?=\\*/?s>)|\[\\(?=\\*/?INST\])")
OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", " </s>"
PART_CHARS = 1 << 20


class Turn(NamedTuple):
    role: str
    text: str


class Read(NamedTuple):
    """A turn found in formatted text, with where its (escaped) text stands."""

    turn: Turn
    start: int
    end: int


def escape(content: str) -> str:
    return TO_ESCAPE.sub(lambda m: m[0] + "\\", content)


def unescape(content: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0], content)


def parse(formatted: str) -> list[Read]:
    """The turns of a formatted text; raises ValueError where it isn't one."""
    found, at = [], 0
    tokens = CONTROL.split(formatted)
    for i in range(0, len(tokens) - 1, 8):
        before, start, gap, inst, role, end_inst, text, close = tokens[i : i + 8] if len(tokens) - i > 8 else [""] * 8
        well_formed = (before, start, gap, inst, end_inst, close) == ("", "<s>", "", "[INST]", "[/INST]", "</s>")
        if not (well_formed and role[:1] == role[-1:] == text[:1] == text[-1:] == " " and len(role) > 1 < len(text)):
            raise ValueError(f"no turn at {at}")
        begin = at + len(OPEN) + len(role) - 2 + len(MIDDLE)
        found.append(Read(Turn(unescape(role[1:-1]), unescape(text[1:-1])), begin, begin + len(text) - 2))
        at = begin + len(text) - 2 + len(CLOSE)
    if tokens[-1]:
        raise ValueError(f"text after the last turn at {at}")
    return found


def write(turn: Turn) -> tuple[str, Read]:
    """The formatted turn, plain if it reads back as it was, else escaped."""
    for role, text in (turn, map(escape, turn)):
        formatted = f"{OPEN}{role}{MIDDLE}{text}{CLOSE}"
        try:
            found = parse(formatted)
        except ValueError:
            continue
        if [r.turn for r in found] == [turn]:
            return formatted, found[0]
    raise AssertionError("an escaped turn reads back as it was")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """Formatted text of every conversation, in parts, each conversation's in order.

    Returns ``conversation``, ``part`` (0 for most), ``formatted`` and ``loss`` (array of start and
    end within ``formatted``: the texts of role ``learn``, on which a model is trained). Rows go by
    ``turn``, NULL first, then role and text; repeated rows are turns of their own. NULL text and
    NULL role count as empty. Other columns take no part.
    """
    rows = turns.select(
        F.col(conversation).alias("_conversation"),
        F.col(turn).alias("_turn"),
        F.coalesce(F.col(role), F.lit("")).alias("_role"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    loss_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, pieces, loss, length = None, 0, [], [], 0

        def done() -> pa.RecordBatch:
            arrays = [pa.array([current], ids), pa.array([part], pa.int64()), pa.array(["".join(pieces)]), pa.array([loss], loss_type)]
            return pa.RecordBatch.from_arrays(arrays, [conversation, "part", "formatted", "loss"])

        for batch in batches:
            ids = batch.schema.field("_conversation").type
            columns = [batch.column(c).to_pylist() for c in ("_conversation", "_role", "_text")]
            for key, *content in zip(*columns, strict=True):
                if pieces and (key != current or length > PART_CHARS):
                    yield done()
                    part = part + 1 if key == current else 0
                    pieces, loss, length = [], [], 0
                current = key
                formatted, found = write(Turn(*content))
                if content[0] == learn:
                    loss.append({"start": length + found.start, "end": length + found.end})
                pieces.append(formatted)
                length += len(formatted)
        if pieces:
            yield done()

    kind = rows.schema["_conversation"].dataType.simpleString()
    return (
        rows.repartition("_conversation")
        .sortWithinPartitions("_conversation", "_turn", "_role", "_text")
        .mapInArrow(run, f"`{conversation}` {kind}, part bigint, formatted string, loss array<struct<start:bigint,end:bigint>>")
    )


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of what the output of :func:`format_conversations` says, one row per conversation.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Parts must come as that
    function leaves them, a conversation's together and in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        rows = chain.from_iterable(b.select([conversation, "part", "formatted", "loss"]).to_pylist() for b in batches)
        for row in chain(rows, [None]):
            if current is not None and (row is None or row["part"] == 0):
                current |= {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest()}
                yield pa.RecordBatch.from_pylist([current], schema)
            if row is None:
                return
            if row["part"] == 0:
                current = {conversation: row[conversation], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, learned = hashlib.sha256(), hashlib.sha256()
            for read in parse(row["formatted"]):
                current["n_turns"] += 1
                turns.update(f"{read.turn.role}\n{read.turn.text}\n".encode())
            for span in row["loss"]:
                text = unescape(row["formatted"][span["start"] : span["end"]])
                current["loss_chars"] += len(text)
                learned.update(text.encode())
            current["formatted_chars"] += len(row["formatted"])

    kind = formatted.schema[conversation].dataType
    counts, digests = ("n_turns", "loss_chars", "formatted_chars"), ("turns_sha256", "loss_sha256")
    schema = pa.schema([(conversation, to_arrow_type(kind)), *[(c, pa.int64()) for c in counts], *[(d, pa.string()) for d in digests]])
    result = f"`{conversation}` {kind.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, {', '.join(f'{d} string' for d in digests)}"
    return formatted.mapInArrow(run, result).select(conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
