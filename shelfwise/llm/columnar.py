"""Arrow and numpy helpers for operators that work on whole texts inside Spark tasks.

A record batch from Spark can hold thousands of long texts. :func:`pieces` cuts it into runs of
bounded size, so the memory of a task follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PIECE_BYTES = 6 << 20


class Words(NamedTuple):
    """Words of several texts: a code per word into ``distinct``, and where each text begins."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def texts_of(column: pa.Array) -> pa.Array:
    """The column as text, with '' for NULL."""
    return pc.fill_null(column.cast(pa.string()), "")


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes at most. After the last one,
    memory that Arrow keeps for later is given back, as Spark lets idle Python processes live on."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.binary_length(texts_of(batch.column(column))).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // limit, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def words(texts: pa.Array) -> Words:
    """Runs of characters other than space and \\t to \\r, in order of appearance."""
    split = pc.ascii_split_whitespace(texts)
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    empty = pc.index(distinct, "").as_py()
    if empty >= 0:  # what stands before leading and after trailing white space
        real = codes != empty
        bounds = np.concatenate(([0], np.cumsum(real)))[bounds]
        codes = codes[real]
    return Words(codes, distinct, bounds)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each run between neighbouring ``bounds``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def word_keys(distinct: pa.Array) -> np.ndarray:
    """A 64-bit key for each text."""
    key = xxhash.xxh3_64_intdigest
    return np.fromiter((key(w) for w in distinct.to_pylist()), np.uint64, len(distinct))


def mix(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit keys over all bits (the finaliser of splitmix64)."""
    keys = keys.astype(np.uint64, copy=True)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys
