"""Find credentials in texts, by known shapes and by what they are assigned to.

Three patterns catch secrets by their look. Beyond them, a small lexer reads source code and
configuration as pairs of a name and a literal, follows constants (``k = "..."`` and later
``password = k``), and reports literals that reach a sensitive name and look random enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columnar import pieces, texts_of

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
HEX_HINT = r"[0-9a-f]{24}"

PAIR = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_][\w.-]*)["']?[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*"""
    r"""(?:"(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?P<bare>[^\s"',;(){}\[\]]+))""",
    re.ASCII,
)
#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3,
    "passwd": 3,
    "passphrase": 3,
    "pwd": 3,
    "secret": 3,
    "credential": 3,
    "credentials": 3,
    "apikey": 3,
    "token": 2,
    "pass": 2,
    "auth": 2,
    "private": 2,
    "key": 1,
    "access": 1,
    "signing": 1,
    "encryption": 1,
}
#: Any text with a finding has one of these; most texts have none and are passed over quickly.
HINT = rf"""(?i:({"|".join(SENSITIVE)})[A-Za-z0-9_.-]*["']?[ \t]*[:=])|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"""
PLACEHOLDER = re.compile(r"(?i)x+|\*+|<.*>|\$\{?.*|%\(?.*|none|null|true|false|changeme|example.*|your.*|placeholder.*|todo")


class Span(NamedTuple):
    """A finding: its kind (one of :data:`KINDS`), first code point and the one after its last."""

    kind: str
    start: int
    end: int


def shaped(text: str, with_hex: bool = True) -> list[Span]:
    """Findings by look alone: sensitive assignments, access ids and long hexadecimal runs."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if with_hex:
        found += [Span("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return found


def sensitivity(name: str) -> int:
    """Sum of the weights of the name's parts; ``dbPassword``, ``db.password`` and ``DB_PASSWORD`` are alike."""
    parts = re.split(r"[_.\-]+|(?<=[a-z0-9])(?=[A-Z])", name)
    return sum(SENSITIVE.get(part.lower(), 0) for part in parts)


def randomness(literal: str) -> float:
    """Bits of information in the literal, by the frequencies of its own characters."""
    n = len(literal)
    return -sum(c * math.log2(c / n) for c in Counter(literal).values())


def assigned(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    constants: dict[str, tuple[str, int, int]] = {}
    found = []
    for m in PAIR.finditer(text):
        group = m.lastgroup or "bare"
        value = (m[group], *m.span(group))
        if group == "bare":
            value = constants.get(m[group], value)
        constants[m["name"]] = value
        literal = value[0]
        if sensitivity(m["name"]) < 2 or len(literal) < 8 or " " in literal or PLACEHOLDER.fullmatch(literal):
            continue
        if sensitivity(m["name"]) * randomness(literal) >= 60:
            found.append(Span("literal", value[1], value[2]))
    return found


def find(text: str, with_hex: bool = True) -> list[Span]:
    """All findings by start, then kind. An assigned literal inside another finding is left out."""
    found = shaped(text, with_hex)
    found += [s for s in set(assigned(text)) if not any(o.start <= s.start and s.end <= o.end for o in found)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _findings(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Position, text and findings of the texts that may have any."""
    hinted = pc.indices_nonzero(pc.match_substring_regex(texts, HINT))
    some = texts.take(hinted)
    with_hex = pc.match_substring_regex(some, HEX_HINT)
    for at, text, hexed in zip(hinted.to_pylist(), some.to_pylist(), with_hex.to_pylist(), strict=True):
        yield at, text, find(text, hexed)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (array of kind, start, end in code points) for every row of ``docs``.

    NULL and empty texts have no spans. Repeated rows give repeated results.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for at, _, found in _findings(texts_of(batch.column("_text"))):
                spans[at] = [s._asdict() for s in found]
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(spans, span)], [key, "spans"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs``, all columns, with every finding in ``text`` replaced by ``mark``.
    NULL text stays NULL."""
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces((b.rename_columns([f"c{i}" for i in range(len(names))]) for b in batches), f"c{at}"):
            column = batch.column(at)
            changed = {i: _replaced(t, found, mark) for i, t, found in _findings(texts_of(column)) if found}
            if changed:
                values = column.to_pylist()
                for i, value in changed.items():
                    values[i] = value
                batch = batch.set_column(at, f"c{at}", pa.array(values, column.type))
            yield batch.rename_columns(names)

    return docs.mapInArrow(run, docs.schema)


def _replaced(text: str, spans: list[Span], mark: str) -> str:
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done : span.start], mark]
        done = max(done, span.end)
    return "".join([*out, text[done:]])
