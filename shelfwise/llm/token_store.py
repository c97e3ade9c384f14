"""Token ids of a corpus in binary shards, with constant-time access by document key.

A shard is two files. ``<name>.ids`` holds nothing but ids, little-endian, one document after the
other. ``<name>.idx`` holds the index: a minimal perfect hash function gives each key of the shard
its own slot, and the slot holds a fingerprint of the key (so that absent keys are told apart)
and the number of the document, whose place in the payload follows.

Shards cover ascending ranges of keys. A task writes its shard under a name of its own, and the
manifest lists the shards of the tasks that succeeded, so retried tasks leave no false data.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored
from shelfwise.llm.columnar import mix, pieces, texts_of
from shelfwise.llm.vocabulary import ENCODED_BYTES, encoder

SHARD_DOCUMENTS = 10_000
RANGE_SHARDS = 100
MOST_TASKS = 20_000
REPLY_BYTES = 4 << 20


def _salted(keys: np.ndarray, salt: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 1) % 2**64))


class PerfectHash(NamedTuple):
    """Slots 0 to n - 1 for n distinct keys.

    Keys are hashed into a bit array; those alone on their bit take it, the others try the next,
    smaller array. A key's slot is the number of set bits before its own.
    """

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, arrays, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (_salted(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        bits = np.concatenate([np.empty(0, "<u8"), *arrays])
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(np.array(sizes, np.int64), bits, np.cumsum(counts) - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; for keys that weren't there, any slot or -1."""
        slot = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = (_salted(keys[left], level) % np.uint64(size)).astype(np.int64) + base
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            slot[left[hit]] = (self.before[at >> 6] + np.bitwise_count(lower))[hit]
            left, base = left[~hit], base + size
        return slot


class ShardIndex(NamedTuple):
    """Per slot: the key's fingerprint and its first document; per document: where it begins."""

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray
    fingerprints: np.ndarray
    documents: np.ndarray
    copies: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        """``keys`` ascending; documents that share one lie side by side."""
        distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        order = np.argsort(hashed.slots(distinct))
        prints = (_salted(distinct, -1) >> np.uint64(32)).astype("<u4")
        return cls(*hashed, prints[order], first[order], copies[order], np.concatenate(([0], np.cumsum(lengths))))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key (0 if the shard hasn't the key)."""
        slot = PerfectHash(self.sizes, self.bits, self.before).slots(keys)
        match = (slot >= 0) & (self.fingerprints[slot] == (_salted(keys, -1) >> np.uint64(32)))
        return self.documents[slot], np.where(match, self.copies[slot], 0)


def shard_borders(keys: DataFrame) -> np.ndarray:
    """The last key of each full shard: every ``SHARD_DOCUMENTS``-th one of the one column ``keys``."""
    ranges = 1 + keys.count() // (SHARD_DOCUMENTS * RANGE_SHARDS)
    ordered = keys.repartitionByRange(ranges, *keys.columns).sortWithinPartitions(*keys.columns)
    # these ids hold the number of the partition, and in the lower 33 bits that of the row within it
    held = stored(ordered.withColumn("_id", F.monotonically_increasing_id()))
    held = held.withColumn("_range", F.shiftright("_id", 33)).withColumn("_place", F.col("_id").bitwiseAND(F.lit(2**33 - 1)) + 1)
    sizes = held.groupBy("_range").count()
    before = sizes.select("_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    ends = held.join(before, "_range").filter((F.col("_before") + F.col("_place")) % SHARD_DOCUMENTS == 0)
    return np.unique(np.array([row[0] for row in ends.select(*keys.columns).toLocalIterator()], np.int64))


def by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` in the order of shard and key, the shards dealt out evenly among tasks."""
    tasks = max(1, min(shards, MOST_TASKS))
    return rows.repartitionById(tasks, "_shard").sortWithinPartitions("_shard", "_key")


def write_store(docs: DataFrame, folder: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write every text's ids, each followed by ``end_id``, under ``folder`` (a new one, which all
    executors reach: a shared path or a URI that Arrow opens) in ascending order of the integer ``key``.

    NULL text counts as empty. Rows that share a key are all written; rows without one are not,
    since nothing could ask for them. Other columns take no part.
    """

    wide = 2 if max(end_id, encoder(vocabulary).size - 1) < 2**16 else 4
    rows = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text")).filter("_key IS NOT NULL")
    borders = shard_borders(rows.select("_key"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text", ENCODED_BYTES):
            ids, bounds = encoder(vocabulary).encode(texts_of(batch.column("_text")))
            raw = np.insert(ids, bounds[1:], end_id).astype(f"<u{wide}")
            ends = pa.array((bounds + np.arange(len(bounds))) * wide, pa.int32())
            payload = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends.buffers()[1], pa.py_buffer(raw)])
            shard = np.searchsorted(borders, batch.column("_key").to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), batch.column("_key"), payload], ["_shard", "_key", "_ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        current, name, keys, lengths, payload = None, "", [], [], None

        def finished() -> pa.RecordBatch:
            payload.close()
            index = ShardIndex.build(np.concatenate(keys), np.concatenate(lengths) // wide)
            held = io.BytesIO()
            np.savez(held, **index._asdict())
            with files.open_output_stream(f"{root}/{name}.idx") as out:
                out.write(held.getbuffer())
            row = {"shard": name, "first": int(keys[0][0]), "n_ids": int(index.starts[-1]), "id_bytes": wide}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            shard = batch.column("_shard").to_numpy()
            for number in np.unique(shard).tolist():
                if number != current:
                    if payload is not None:
                        yield finished()
                    current, name, keys, lengths = number, uuid.uuid4().hex, [], []
                    payload = files.open_output_stream(f"{root}/{name}.ids")
                start, end = np.searchsorted(shard, [number, number + 1]).tolist()
                own = batch.slice(start, end - start)
                keys.append(own.column("_key").to_numpy())
                lengths.append(pc.binary_length(own.column("_ids")).to_numpy())
                _, offsets, data = own.column("_ids").buffers()
                first, last = np.frombuffer(offsets, np.int32, end + 1)[[start, end]].tolist()
                payload.write(data.slice(first, last - first))
        if payload is not None:
            yield finished()

    encoded = rows.mapInArrow(encode, "_shard int, _key bigint, _ids binary")
    by_shard(encoded, len(borders) + 1).mapInArrow(write, "shard string, first bigint, n_ids bigint, id_bytes bigint").write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """What the store holds for the distinct values of the one integer column ``keys``.

    Returns a row for each document found: its key, ``start`` (ids of all documents before it)
    and ``ids`` (binary, little-endian unsigned 32-bit integers). Only the manifest, a row per
    shard, passes through Spark's driver.
    """
    key = keys.columns[0]
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("first").collect()
    firsts = np.array([s["first"] for s in shards], np.int64)
    ahead = np.cumsum([0, *[s["n_ids"] for s in shards]]).tolist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0)
            shard = np.searchsorted(firsts, wanted.to_numpy(), side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), wanted], ["_shard", "_key"]).filter(pa.array(shard >= 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        opened = None
        for batch in batches:
            shard, wanted = (batch.column(c).to_numpy() for c in ("_shard", "_key"))
            for number in np.unique(shard).tolist():
                if number != opened:
                    opened, name, wide = number, shards[number]["shard"], shards[number]["id_bytes"]
                    with files.open_input_file(f"{root}/{name}.idx") as index_file:
                        index = ShardIndex(**np.load(io.BytesIO(index_file.read())))
                    payload = files.open_input_file(f"{root}/{name}.ids")
                own = wanted[shard == number]
                first, copies = index.find(own)
                found, size = [], 0
                for k, document, count in zip(own.tolist(), first.tolist(), copies.tolist(), strict=True):
                    for d in range(document, document + count):
                        begin, end = int(index.starts[d]), int(index.starts[d + 1])
                        raw = payload.read_at((end - begin) * wide, begin * wide)
                        found.append((k, ahead[number] + begin, np.frombuffer(raw, f"<u{wide}").astype("<u4").tobytes()))
                        size += len(found[-1][2])
                        if size > REPLY_BYTES:
                            yield _batch(found, key)
                            found, size = [], 0
                if found:
                    yield _batch(found, key)

    wanted = keys.select(F.col(key).cast("long").alias("_key")).filter("_key IS NOT NULL").distinct()
    placed = wanted.mapInArrow(place, "_shard int, _key bigint")
    return by_shard(placed, len(shards)).mapInArrow(run, f"`{key}` bigint, start bigint, ids binary")


def _batch(found: list[tuple[int, int, bytes]], key: str) -> pa.RecordBatch:
    keys, starts, ids = zip(*found, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], [key, "start", "ids"])
