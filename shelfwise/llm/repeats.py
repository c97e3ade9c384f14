"""Remove text that stands in more than one place, down to the byte.

Every string of 200 bytes that occurs twice is found, across and within documents. Each such window
is named by an anchor, the gram in it with the least hash, so equal windows have equal anchors at
equal places, and one anchor stands for a stretch of neighbouring windows. Only stretches whose
anchor occurs again are looked at further:

* Stretches that are equal as a whole are repeated as a whole, which counting shows.
* Others share a part with some stretch. Their texts are sorted by what follows the anchor and
  by what precedes it. The sort is a merge sort of suffixes that compares two of them in
  logarithmic time: a binary search over hashes of their prefixes finds how far they agree. The
  bytes of neighbours are compared afterwards, so no hash collision goes unseen.
* Anchors with too many different surroundings for one task have their windows counted by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.materialize import written
from shelfwise.llm.columnar import mix, pieces, texts_of
from shelfwise.llm.sieve import passing, sieve

SLAB_BYTES = 1 << 19
SORT_BYTES = 1 << 20
REPLY_BYTES = 8 << 20
SURROUNDINGS = 10_000
BASE = 0x5851F42D4C957F2D
ORDER_BITS = 22


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base ** 2 and so on, modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of some bytes; any substring's hash follows in one step."""

    def __init__(self, data: np.ndarray):
        self.data = data
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[data] * powers(BASE, len(data)), dtype=np.uint64)))
        self.back = powers(pow(BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


class Stretches(NamedTuple):
    """Runs of neighbouring windows with one anchor: the first window's start, their number, how far
    the anchor lies behind that start, and hashes of the anchor and of all their bytes."""

    start: np.ndarray
    count: np.ndarray
    ahead: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def stretches(data: np.ndarray, edges: np.ndarray, length: int) -> Iterator[Stretches]:
    """Stretches of all windows of ``length`` bytes within the texts that begin at ``edges``."""
    gram = max(1, length // 3)
    width = length - gram + 1
    for at in range(0, len(data) - length + 1, SLAB_BYTES):
        part = data[at : at + SLAB_BYTES + length - 1]
        hashes = PrefixHashes(part)
        grams = mix((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.back[: len(part) - gram + 1])
        # the first of the least grams: its place takes the lowest bits
        order = (grams >> np.uint64(ORDER_BITS) << np.uint64(ORDER_BITS)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.pad(order, (0, -len(order) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - length + 1
        least = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows])
        anchor = (least & np.uint64(2**ORDER_BITS - 1)).astype(np.int64)
        own = np.arange(windows)
        inside = np.flatnonzero(own + at + length <= np.repeat(edges[1:], np.diff(edges))[at : at + windows])
        if not len(inside):
            continue
        new = np.flatnonzero((np.diff(anchor[inside], prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        start, count = inside[new], np.diff([*new, len(inside)])
        place = anchor[start]
        whole = mix(hashes.of(start, start + count + length - 1) + (count << 32 | place - start).astype(np.uint64))
        # anchors have small hashes, being the least; hashed again, they spread over all numbers
        yield Stretches(start + at, count, place - start, mix(~grams[place]), whole)


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


class Suffixes:
    """Suffixes of some bytes, each from a start to an end."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.hashes, self.starts, self.ends = PrefixHashes(data), starts, ends

    def agreed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes ``a`` and ``b`` have in common, by binary search over hashes."""
        left, right = self.starts[a], self.starts[b]
        most = np.minimum(self.ends[a] - left, self.ends[b] - right)
        found = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
            longer = np.minimum(found + step, most)
            same = self.hashes.of(left, left + longer) == self.hashes.of(right, right + longer)
            found = np.where(same, longer, found)
        return found

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones do where ``or_equal`` says so."""
        common = self.agreed(a, b)
        x, y = self.starts[a] + common, self.starts[b] + common
        done, other = x == self.ends[a], y == self.ends[b]
        data = self.hashes.data
        less = data[np.where(done, 0, x)] < data[np.where(other, 0, y)]
        return np.where(done, ~other | or_equal, ~other & less)

    def merge_sorted(self) -> np.ndarray:
        """Numbers of the suffixes in order. All pairs of runs of one size merge at the same time:
        each suffix finds its rank in the other run by binary search."""
        n = len(self.starts)
        order, at, size = np.arange(n), np.arange(n), 1
        while size < n:
            run = at // size
            other = (run ^ 1) * size
            low, high = np.zeros(n, np.int64), np.clip(n - other, 0, size)
            while len(left := np.flatnonzero(low < high)):
                middle = (low[left] + high[left]) // 2
                ahead = self.before(order[other[left] + middle], order[left], run[left] % 2 == 1)
                low[left] = np.where(ahead, middle + 1, low[left])
                high[left] = np.where(ahead, high[left], middle)
            merged = np.empty(n, np.int64)
            merged[run // 2 * 2 * size + at % size + low] = order
            order, size = merged, 2 * size
        return order

    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """The order, and how many bytes each suffix shares with the one before it, checked on the bytes."""
        order = self.merge_sorted()
        shared = np.concatenate(([0], self.agreed(order[:-1], order[1:])))
        if not np.array_equal(shared, self._compared(order)):  # two texts with one hash
            data = self.hashes.data
            order = np.array(sorted(range(len(order)), key=lambda i: data[self.starts[i] : self.ends[i]].tobytes()))
            shared = self._compared(order)
        return order, shared

    def _compared(self, order: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(order), np.int64)
        for at in range(1, len(order), 4096):
            a, b = order[at - 1 : at + 4095][: len(order[at : at + 4096])], order[at : at + 4096]
            most = np.minimum(self.ends[a] - self.starts[a], self.ends[b] - self.starts[b])
            step = np.arange(int(most.max()) + 1)
            inside = step < most[:, None]
            x, y = (np.where(inside, self.starts[i][:, None] + step, 0) for i in (a, b))
            shared[at : at + 4096] = (~inside | (self.hashes.data[x] != self.hashes.data[y])).argmax(axis=1)
        return shared


def repeated_windows(texts: pa.Array, ahead: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """For different stretches of any anchors, given as bytes: a row each, with True for each window
    (by its place in the stretch) that another of them holds too."""
    data, edges = _flat(texts)
    n, anchor = len(texts), edges[:-1] + ahead
    after, shared_after = Suffixes(data, anchor, edges[1:]).ranked()
    before, shared_before = Suffixes(data[::-1], len(data) - anchor, len(data) - edges[:-1]).ranked()
    found = np.zeros((n, int(count.max(initial=0))), bool)
    for back in range(int(ahead.max(initial=-1)) + 1):
        # windows that begin ``back`` bytes before their anchor are equal if both sides agree
        same = np.empty((2, n), np.int64)
        same[0, after] = np.cumsum(shared_after < length - back)
        same[1, before] = np.cumsum(shared_before < back)
        place = ahead - back
        held = np.flatnonzero((place >= 0) & (place < count))
        again = held[pd.Series(same[0, held] * (n + 1) + same[1, held]).duplicated(keep=False).to_numpy()]
        found[again, place[again]] = True
    return found


def _places(found: np.ndarray) -> pa.Array:
    row, place = np.nonzero(found)
    bounds = np.searchsorted(row, np.arange(len(found) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(place.astype(np.int32)))


def among(rows: DataFrame, others: DataFrame, inside: bool = True) -> DataFrame:
    """Rows whose ``doc`` may be among the ``others``, or those for which it certainly isn't. Texts that
    no join needs are left out before they are shuffled."""
    name, columns = F.xxhash64("doc"), rows.columns
    known = sieve(others.select(name.alias("name")), F.col("name"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = passing(known.value, batch.column("name").to_numpy().view(np.uint64))
            yield batch.select(columns).filter(pa.array(found == inside))

    return rows.withColumn("name", name).mapInArrow(run, rows.schema)


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes which also starts elsewhere.

    Strings are judged on the whole input, so no copy of a repeated passage stays. Returns ``key``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left (binary: a cut
    may fall within a character). NULL text counts as empty. Rows may share a key or lack one:
    each has its own result, and equal rows are copies of each other. Other columns take no part.
    """
    name = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("print"))
    rows = docs.select(name.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLAB_BYTES):
            for found in stretches(*_flat(texts_of(batch.column("text"))), length):
                anchor, times = np.unique(found.anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(times)], ["anchor", "n"])

    again = rows.mapInArrow(anchors, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    known = sieve(again, F.col("anchor"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLAB_BYTES):
            data, edges = _flat(texts_of(batch.column("text")))
            for found in stretches(data, edges, length):
                found = Stretches(*[x[passing(known.value, found.anchor)] for x in found])
                of = np.searchsorted(edges, found.start, side="right") - 1
                columns = [found.start - edges[of], found.count.astype(np.int32), found.ahead.astype(np.int32), found.anchor.view(np.int64), found.whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(of)), *map(pa.array, columns)], ["doc", *Stretches._fields])

    doc_type = rows.schema["doc"].dataType.simpleString()
    suspected = written(rows.mapInArrow(suspects, f"doc {doc_type}, start bigint, count int, ahead int, anchor bigint, whole bigint"))
    one = F.min(F.struct("doc", "start", "count", "ahead")).alias("one")
    different = written(suspected.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), one))
    shared = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("surroundings"), F.min("n").alias("least")).filter("surroundings > 1 AND least = 1")

    wanted = different.join(shared, "anchor").select("anchor", "whole", "one.*", (F.col("surroundings") > SURROUNDINGS).alias("many"))
    wanted = written(wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "whole", "start", "count", "ahead", "many")).alias("wanted")))
    texts = among(rows, wanted).join(wanted, "doc").select("wanted", F.col("text").cast("binary").alias("text"))

    def with_bytes(w: F.Column) -> F.Column:
        piece = F.substring("text", w["start"].cast("int") + 1, w["count"] + length - 1)
        return F.struct(*[w[c].alias(c) for c in ("anchor", "whole", "count", "ahead", "many")], piece.alias("bytes"))

    # pieces are cut before they become rows, so no row carries a whole text along
    surroundings = written(texts.select(F.explode(F.transform("wanted", with_bytes)).alias("w")).select("w.*"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(table: pa.Table) -> Iterator[pa.RecordBatch]:
            held = table.combine_chunks().to_batches()[0]
            found = repeated_windows(held.column("bytes"), held.column("ahead").to_numpy(), held.column("count").to_numpy(), length)
            yield pa.RecordBatch.from_arrays([held.column("anchor"), held.column("whole"), _places(found)], ["anchor", "whole", "places"])

        waiting = None
        for batch in batches:
            if batch.num_rows:
                batch = pa.Table.from_batches([batch])
                waiting = batch if waiting is None else pa.concat_tables([waiting, batch])
                if waiting.nbytes > SORT_BYTES:
                    anchor = waiting.column("anchor").to_numpy()
                    complete = int(np.searchsorted(anchor, anchor[-1]))
                    if complete:
                        yield from settled(waiting.slice(0, complete))
                        waiting = waiting.slice(complete)
        if waiting is not None and waiting.num_rows:
            yield from settled(waiting)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = _flat(batch.column("bytes"))
            count = batch.column("count").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = edges[row] + place
            window = mix(PrefixHashes(data).of(start, start + length))
            columns = [*[batch.column(c).take(pa.array(row)) for c in ("anchor", "whole")], pa.array(place.astype(np.int32)), pa.array(window.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "whole", "place", "window"])

    kind = "anchor bigint, whole bigint, places array<int>"
    columns = ["anchor", "whole", "count", "ahead", "bytes"]
    few = surroundings.filter("NOT many").select(columns).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, kind)
    windows = surroundings.filter("many").select(columns).mapInArrow(single, "anchor bigint, whole bigint, place int, window bigint")
    twice = windows.groupBy("anchor", "window").count().filter("count > 1").drop("count")
    many = windows.join(twice, ["anchor", "window"]).groupBy("anchor", "whole").agg(F.collect_list("place").alias("places"))
    everything = different.filter("n > 1").select("anchor", "whole", F.lit(None).cast("array<int>").alias("places"))
    partly = few.unionByName(many).filter("size(places) > 0").join(different.filter("n = 1").select("anchor", "whole"), ["anchor", "whole"])

    repeated = suspected.join(everything.unionByName(partly), ["anchor", "whole"])
    spans = written(repeated.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "places")).alias("spans")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, first, size = [], 0, 0
            spans = batch.column("spans")
            start, count, places = (spans.values.field(c) for c in ("start", "count", "places"))
            starts, counts, bounds = start.to_numpy(), count.to_numpy(), spans.offsets.to_numpy()
            whole, place_bounds, place = pc.is_null(places).to_numpy(zero_copy_only=False), places.offsets.to_numpy(), places.values.to_numpy()
            for k, text in enumerate(batch.column("text")):
                text = np.frombuffer(text.as_buffer() or b"", np.uint8)
                kept, removed, runs = text, 0, 0
                if bounds[k] < bounds[k + 1]:
                    own = slice(bounds[k], bounds[k + 1])
                    all_of, of = whole[own], starts[own]
                    single = np.repeat(of, np.diff(place_bounds[bounds[k] : bounds[k + 1] + 1])) + place[place_bounds[own.start] : place_bounds[own.stop]]
                    turns = np.bincount(np.concatenate((of[all_of], single)), minlength=len(text) + 1)
                    turns -= np.bincount(np.concatenate((of[all_of] + counts[own][all_of] + length - 1, single + length)), minlength=len(text) + 1)
                    gone = np.cumsum(turns[:-1]) > 0
                    kept, removed, runs = text[~gone], int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                done.append((len(text), removed, runs, kept.tobytes()))
                size += len(kept)
                if size > REPLY_BYTES or k == batch.num_rows - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, len(done)), *columns], [key, "n_bytes", "n_removed", "n_spans", "kept"])
                    done, first, size = [], k + 1, 0

    key_type = docs.schema[key].dataType.simpleString()
    binary = F.col("text").cast("binary")
    touched = among(rows, spans).join(spans, "doc", "left").select("doc.key", binary.alias("text"), "spans")
    touched = touched.mapInArrow(cut_out, f"`{key}` {key_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    none = F.lit(0).cast("long")
    whole = among(rows, spans, inside=False).select(
        F.col("doc.key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), binary.alias("kept")
    )
    return touched.unionByName(whole)
