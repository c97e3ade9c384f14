"""Repair conversations whose turns were lost, repeated, emptied or mislabelled.

A conversation in order is nothing at all, or an optional system turn followed by pairs of a user and
an assistant turn. Edits that lead there have whole costs: keep 0, change the role 3, delete 4,
insert an empty turn 3; a truncated turn that stays adds 3. Blank and duplicate turns must go.

The cheapest edits are a shortest path through a lattice of turns and of what may come next. An
auction finds it: every node has a price, a lower bound of what is left to pay. The path grows to
the neighbour with the best offer; where the node's own price is below every offer, it rises to the
best one and the path shrinks. When the path arrives, the prices are exact along every cheapest path,
whose arcs are those where price and offer are equal. Of these paths, the one with the first initials
in alphabetical order is traced.

A conversation streams through one task. Of a long one, only turns that are not yet decided are
held: blocks of turns are solved for each way that they may end, until the ways share their past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 64
REPLY_TURNS = 2_000
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: What came last: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WRITTEN = {"u": "user", "a": "assistant"}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
OUTPUT = "turn bigint, given_role string, role string, text string, fault string, edit string, cost bigint"


class Turn(NamedTuple):
    """A turn of a conversation as it came, with its first fault."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Arc(NamedTuple):
    """An edit: its initial, what it costs, and the node that it leads to."""

    edit: str
    cost: int
    to: int


def options(turn: Turn, last: int) -> list[tuple[str, int, int]]:
    """Edits of one turn after ``last``: initial, cost, and what then came last."""
    found = [("D", 4, last)]
    if turn.fault not in (BLANK, DUPLICATE):
        extra = 3 if turn.fault == TRUNCATED else 0
        if (kept := NEXT[last].get(turn.role[:1])) is not None:
            found.append(("K", extra, kept))
        found += [("R", 3 + extra, state) for initial, state in NEXT[last].items() if initial in WRITTEN]
    return found


def lattice(turns: list[Turn]) -> list[list[Arc]]:
    """Arcs of node 4 * i + state: ``i`` turns are done and ``state`` came last."""
    arcs = []
    for i in range(len(turns) + 1):
        for last in range(4):
            own = [Arc("I", 3, 4 * i + state) for initial, state in NEXT[last].items() if initial in WRITTEN]
            if i < len(turns):
                own += [Arc(edit, cost, 4 * (i + 1) + state) for edit, cost, state in options(turns[i], last)]
            arcs.append(own)
    return arcs


def auction(arcs: list[list[Arc]], price: list[int], source: int, target: int) -> None:
    """Raise ``price``, which no arc may undercut, until it is exact on the cheapest paths from
    ``source`` to ``target``; there must be one."""
    path = [source]
    while path[-1] != target:
        node = path[-1]
        offer, to = min((arc.cost + price[arc.to], arc.to) for arc in arcs[node])
        if price[node] < offer:
            price[node] = offer
            if node != source:
                path.pop()
        else:
            path.append(to)


def first_path(arcs: list[list[Arc]], price: list[int], source: int, target: int) -> str:
    """Initials of the cheapest path that comes first in alphabetical order."""
    tight = [sorted(arc for arc in own if price[node] == arc.cost + price[arc.to]) for node, own in enumerate(arcs)]
    path, edits, dead = [source], [], set()
    while path[-1] != target:
        arc = next((arc for arc in tight[path[-1]] if arc.to not in dead), None)
        if arc is None:  # a tight arc may lead to a node with no tight way on
            dead.add(path.pop())
            edits.pop()
        else:
            path.append(arc.to)
            edits.append(arc.edit)
    return "".join(edits)


class Way(NamedTuple):
    """Cheapest edits so far that end in one state."""

    cost: int
    edits: str


def extend(ways: dict[int, Way], turns: list[Turn], final: bool) -> dict[int, Way]:
    """The ways after some more turns; after the last ones (``final``), only one that ends well."""
    arcs = lattice(turns)
    due = [0]
    for turn in reversed(turns):  # what each turn costs at least makes good first prices
        due.append(due[-1] + min(cost for last in range(4) for _, cost, _ in options(turn, last)))
    floor = [due[len(turns) - node // 4] for node in range(len(arcs))]
    end = 4 * len(turns)

    def solved(states: list[int], sources: list[int]) -> Way:
        target = len(arcs)
        own = [*[list(x) for x in arcs], []]
        for state in states:
            own[end + state].append(Arc("", 0, target))
        price, best = [*floor, 0], []
        for source in sources:
            way = ways[source]
            if not best or way.cost + price[source] <= min(best).cost:
                auction(own, price, source, target)
                best.append(Way(way.cost + price[source], way.edits + first_path(own, price, source, target)))
        return min(best)

    if final:
        return {NOTHING: solved([NOTHING, ASSISTANT], list(ways))}
    after = {state: solved([state], list(ways)) for state in (USER, ASSISTANT)}
    # To begin late is of use only while it costs no more than an assistant turn behind which one more
    # system turn is deleted; a lone system turn, while it costs no more than an assistant turn.
    least = after[ASSISTANT].cost
    if NOTHING in ways and ways[NOTHING].cost + 4 * len(turns) <= least + 4:
        after[NOTHING] = Way(ways[NOTHING].cost + 4 * len(turns), ways[NOTHING].edits + "D" * len(turns))
    begins = any(t.role[:1] == "s" and t.fault not in (BLANK, DUPLICATE) for t in turns)
    sources = [s for s in (NOTHING, SYSTEM) if s in ways and (s == SYSTEM or begins)]
    sources = [s for s in sources if ways[s].cost + 4 * (len(turns) - (s == NOTHING)) <= least]
    if sources:
        after[SYSTEM] = solved([SYSTEM], sources)
    return after


def repaired(turns: Iterator[Turn]) -> Iterator[tuple]:
    """Rows of :data:`OUTPUT` for one conversation: every turn in order, also deleted ones, and inserted ones."""
    ways, open_turns, block, last = {NOTHING: Way(0, "")}, [], [], NOTHING

    def decided(edits: str) -> Iterator[tuple]:
        nonlocal last
        at = 0
        for edit in edits:
            own = Turn(None, None, "", None) if edit == "I" else open_turns[at]
            at += edit != "I"
            cost = {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + 3 * (own.fault == TRUNCATED and edit != "D")
            role = None
            if edit == "K":
                role, last = own.role, NEXT[last][own.role[0]]
            elif edit != "D":
                initial = "a" if last == USER else "u"
                role, last = WRITTEN[initial], NEXT[last][initial]
            yield own.turn, own.role, role, own.text, own.fault, EDITS[edit], cost
        del open_turns[:at]

    for turn in turns:
        block.append(turn)
        open_turns.append(turn)
        if len(block) == BLOCK_TURNS:
            ways, block = extend(ways, block, final=False), []
            common = commonprefix([way.edits for way in ways.values()])
            yield from decided(common)
            ways = {state: Way(way.cost, way.edits[len(common) :]) for state, way in ways.items()}
    (way,) = extend(ways, block, final=True).values()
    yield from decided(way.edits)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's first fault: no visible character, role and text
    as in an earlier turn, or no full stop, exclamation or question mark at the end."""
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    said = F.struct("conv_id", "role", "text")
    place = F.struct("turn")
    earliest = turns.groupBy(said.alias("said")).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    known = turns.withColumn("said", said).join(earliest, "said", "left").drop("said")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("first") < place, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    return known.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with the edit that repairs its conversation at least cost.

    Turns stand in order of ``turn`` (NULL first), then ``role`` and ``text``. The result's partitions
    hold whole conversations, in order: ``given_role`` is the role that came, ``role`` the one after the
    edit (NULL if deleted), and inserted turns have neither ``turn`` nor ``given_role``. NULL role or
    text counts as one space; rows without ``conv_id`` are one conversation. Other columns take no part.
    """
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        upcoming = next(rows, None)

        def conversation() -> Iterator[Turn]:
            nonlocal upcoming
            own, before = upcoming["conv_id"], None
            while upcoming is not None and upcoming["conv_id"] == own:
                turn = Turn(upcoming["turn"], upcoming["role"], upcoming["text"], upcoming["fault"])
                again = before is not None and (turn.role, turn.text) == before and turn.fault != BLANK
                yield turn._replace(fault=DUPLICATE) if again else turn
                before, upcoming = (turn.role, turn.text), next(rows, None)

        out = []

        def reply() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema, strict=True)], names)

        names = ["conv_id", *[x.split()[0] for x in OUTPUT.split(", ")]]
        types = {"bigint": pa.int64(), "string": pa.string()}
        schema = [types.get(kind.simpleString()), *[types[x.split()[1]] for x in OUTPUT.split(", ")]]
        while upcoming is not None:
            conv = upcoming["conv_id"]
            for row in repaired(conversation()):
                out.append((conv, *row))
                if len(out) >= REPLY_TURNS:
                    yield reply()
        if out:
            yield reply()

    ordered = with_faults(turns).withColumn("turn", F.col("turn").cast("long")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind.simpleString()}, {OUTPUT}")


def summarise(repaired_turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`'s result: ``gaps`` in the numbering of turns, turns with
    each fault, pairs of neighbouring roles out of order (``illegal``), the ``cost`` and initials
    (``audit``) of all edits, and a digest of the repaired ``role:text`` lines."""
    kind = repaired_turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []

        def reply() -> pa.RecordBatch:
            table = pa.Table.from_pylist(done, pa.schema([conv_type, *[pa.field(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())]))
            done.clear()
            return table.combine_chunks().to_batches()[0]

        conv_type = pa.field("conv_id", {"bigint": pa.int64(), "string": pa.string()}[kind])
        for conv, own in groupby(rows, lambda row: row["conv_id"]):
            total, audit, digest, first, initial, low, high, numbers = dict.fromkeys(counts, 0), [], hashlib.sha256(), True, None, None, None, 0
            for row in own:
                total["cost"] += row["cost"]
                audit.append(row["edit"][0].upper())
                if row["edit"] != "insert":
                    if row["fault"]:
                        total[row["fault"]] += 1
                    pair = None if initial is None else initial + row["given_role"][:1]
                    total["illegal"] += pair not in (None, "su", "ua", "au")
                    initial = row["given_role"][:1]
                    if row["turn"] is not None and row["turn"] != high:
                        low, high, numbers = row["turn"] if low is None else low, row["turn"], numbers + 1
                if row["edit"] != "delete":
                    digest.update(f"{'' if first else '\n'}{row['role']}:{row['text']}".encode())
                    first = False
            total["gaps"] = high - low + 1 - numbers if numbers else 0
            done.append({"conv_id": conv, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(done) >= REPLY_TURNS:
                yield reply()
        if done:
            yield reply()

    columns = ", ".join(f"{c} bigint" for c in counts)
    return repaired_turns.mapInArrow(run, f"conv_id {kind}, {columns}, audit string, repaired_sha256 string")
