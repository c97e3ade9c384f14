"""Pack token sequences into rows of fixed length with as little padding as can be had.

Documents go to groups of bounded size by a hash, and each group is packed best-fit decreasing.
Dual-feasible functions give a number of rows that no packing of the group can go below; a
group that needs no more is finished, with proof. Documents of the other groups are dealt out
among them anew and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored
from shelfwise.llm.columnar import pieces as bounded
from shelfwise.llm.columnar import ragged, texts_of
from shelfwise.llm.vocabulary import ENCODED_BYTES, encoder

GROUP_PIECES = 40_000
ROUNDS = 4


def cut(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids of each text's ids and ``end_id``.

    Only longer texts are cut; their first piece takes what is over, the others are full. Returns
    ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (ids as little-endian unsigned 32-bit
    integers). NULL text counts as empty and gives one piece with the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_text", ENCODED_BYTES):
            ids, bounds = encoder(vocabulary).encode(texts_of(batch.column("_text")))
            ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
            total = np.diff(bounds) + 1
            ends = np.cumsum(total)
            count = -(-total // capacity)
            of_text = np.repeat(np.arange(len(total)), count)
            piece = ragged(np.arange(int(count.max())), np.zeros(len(count), np.int64), count)
            first = total - (count - 1) * capacity
            start = np.where(piece == 0, 0, first[of_text] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[of_text], capacity)
            begin = (ends - total)[of_text] + start
            crc = [zlib.crc32(ids[b : b + n]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
            columns = [pa.array(piece, pa.int32()), *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
            yield pa.RecordBatch.from_arrays([batch.column("_key").take(pa.array(of_text)), *columns], [key, "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Rows that any packing of ``lengths`` needs at least.

    A dual-feasible function maps lengths so that whatever fits in one row still sums to one at
    most; the sum over all pieces is then a bound. Two families are combined: one rounds pieces
    over ``capacity - t`` up to a full row and drops those under ``t``, the other rounds to
    fractions of ``k``.
    """
    if not len(lengths):
        return 0
    length = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    best = 0
    for k in (0, 1, 2, 3, 5):
        if k:
            scaled = np.where((k + 1) * length % capacity == 0, k * length, capacity * ((k + 1) * length // capacity))
        else:
            scaled = length
        one = max(k, 1) * capacity
        total = np.concatenate(([0], np.cumsum(count * scaled)))
        above = np.concatenate((np.cumsum(count[::-1])[::-1], [0]))
        t = np.arange(capacity // 2 + 1)
        kept = total[capacity - t + 1] - total[t] + above[capacity - t + 1] * one
        best = max(best, -(-int(kept.max()) // one))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each piece: the longest first, each into the fullest row that has room."""
    row, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, rows = 0, 0  # bit r of rooms: some row has room for r ids
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, rows
            rows += 1
        row[i], offset[i] = at, capacity - room
        if room > n:
            with_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return row, offset


def pack(cut_pieces: DataFrame, capacity: int) -> DataFrame:
    """``cut_pieces`` (any columns, with ``length`` from 1 to ``capacity``) with ``sequence_id``, the row
    that each goes to, and ``offset``, its place there; rows are filled from 0 without gaps.

    Repeated rows are packed like others. An empty table gives an empty result. Columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    waiting = cut_pieces.drop("sequence_id", "offset")
    names = waiting.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in waiting.schema)
    done = []
    for turn in range(ROUNDS):
        count = waiting.count()
        groups = max(1, -(-count // GROUP_PIECES))
        packed = stored(
            waiting.withColumn("_group", F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(groups)))
            .groupBy("_group")
            .applyInPandas(_packer(names, capacity, turn << 56), f"{fields}, offset bigint, sequence_id bigint, gap bigint")
        )
        last = groups == 1 or turn == ROUNDS - 1
        done.append(packed if last else packed.filter("gap = 0"))
        waiting = packed.filter("gap > 0").select(*names)
        if last or waiting.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*names, "sequence_id", "offset")


def _packer(names: list[str], capacity: int, base: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group; ``gap`` is how many rows it takes beyond the bound."""

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        row, offset = best_fit(lengths, capacity)
        gap = int(row.max()) + 1 - lower_bound(lengths, capacity)
        rows = rows.assign(offset=offset, sequence_id=base + (int(group[0]) << 24) + row, gap=gap)
        return rows[[*names, "offset", "sequence_id", "gap"]]

    return run
