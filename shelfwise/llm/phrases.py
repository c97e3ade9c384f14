"""Phrases whose words stand together more often than chance explains.

Phrases form a trie: below each language its words, below each word those that follow it, and so on. The
trie is a table. A node is named by a 64-bit key, and a row holds a node's parent, its last word and how
often it occurs. It grows from the top: only below frequent nodes are longer phrases counted, and only
if all pairs of words in them are frequent. Tasks hand over keys and counts, never the text of a phrase.
What a phrase says is read from its path once it is known to be frequent, so each text is read three
times, and a phrase that is frequent everywhere isn't spelt out by every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.materialize import written
from shelfwise.llm.columnar import pieces, texts_of
from shelfwise.llm.sieve import passing, sieve

LONGEST = 5
#: Occurrences that a task gathers before it hands over their counts, and counts in one record batch.
TRIE_PHRASES = 4_000_000
CONTAINER = 200_000
TURN = 21
PIECE_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"


class PieceWords(NamedTuple):
    """Words of several texts: a code per word into ``distinct``, the number of the piece of text
    that it stands in, and the number of its text."""

    codes: np.ndarray
    distinct: pa.Array
    piece: np.ndarray
    text: np.ndarray


def piece_words(texts: pa.Array) -> PieceWords:
    """Lower-case A-Z and split; a phrase may not reach from one piece into the next."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    kind = np.zeros(256, np.uint8)
    kind[list(WORD_SEPARATORS)] = 1
    kind[list(PIECE_SEPARATORS)] = 2
    data = np.insert(lower[data], edges[1:], 10)
    kinds = kind[data]
    inside = np.concatenate(([False], kinds == 0, [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    bounds = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[kinds == 0])])
    coded = found.dictionary_encode()
    text = np.searchsorted(edges[1:] + np.arange(len(edges) - 1), starts)
    return PieceWords(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.cumsum(kinds == 2)[starts], text)


def text_keys(texts: pa.Array) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for each text, as unsigned numbers."""
    key = xxhash.xxh64_intdigest
    return np.fromiter((key(t, 42) for t in texts.cast(pa.binary()).to_pylist()), np.uint64, len(texts))


def below(parent: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of the nodes that are reached from ``parent`` by a word: its bits turned, then mixed with the word's."""
    return (parent << np.uint64(TURN) | parent >> np.uint64(64 - TURN)) ^ last


def below_column(parent: Column, last: Column) -> Column:
    """:func:`below` for columns."""
    return F.shiftleft(parent, TURN).bitwiseOR(F.shiftrightunsigned(parent, 64 - TURN)).bitwiseXOR(last)


def count_words(rows: DataFrame) -> DataFrame:
    """How often each word occurs per ``lang``. A row with NULL ``phrase`` gives the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def counted() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(waiting).group_by(["lang", "phrase"], use_threads=False).aggregate([("f", "sum")])
            waiting.clear()
            yield from table.rename_columns(["lang", "phrase", "f"]).to_batches(CONTAINER)

        for batch in pieces(batches, "text"):
            found = piece_words(texts_of(batch.column("text")))
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)[found.text]
            held, times = np.unique(lang * len(found.distinct) + found.codes, return_counts=True)
            of, word = np.divmod(held, max(len(found.distinct), 1))
            total = np.bincount(lang, minlength=len(langs.dictionary))
            for names, phrases, f in (
                (langs.dictionary.take(pa.array(of)), found.distinct.take(pa.array(word)), times),
                (langs.dictionary, pa.nulls(len(total), pa.string()), total),
            ):
                waiting.append(pa.table({"lang": names.cast(pa.string()), "phrase": phrases, "f": pa.array(f, pa.int64())}))
            if sum(map(len, waiting)) > TRIE_PHRASES:
                yield from counted()
        if waiting:
            yield from counted()

    return rows.mapInArrow(run, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def count_below(rows: DataFrame, lengths: range, known: list[Broadcast]) -> DataFrame:
    """How often each node occurs that stands for a phrase of one of the ``lengths``. ``known`` has a sieve of
    the frequent phrases of each shorter length, from 1; all such phrases in a longer one must pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieves, waiting = [k.value for k in known], []

        def counted() -> Iterator[pa.RecordBatch]:
            parent, last = (np.concatenate(w) for w in zip(*waiting, strict=True))
            waiting.clear()
            keys = below(parent, last)
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
            times, order = np.diff(first, append=len(keys)).astype(np.int32), order[first]
            for at in range(0, len(order), CONTAINER):
                some = order[at : at + CONTAINER]
                columns = [pa.array(parent[some].view(np.int64)), pa.array(last[some].view(np.int64)), pa.array(times[at : at + CONTAINER])]
                yield pa.RecordBatch.from_arrays(columns, ["parent", "last", "n"])

        for batch in pieces(batches, "text"):
            found = piece_words(texts_of(batch.column("text")))
            langs = batch.column("lang").dictionary_encode()
            words = below(text_keys(langs.dictionary)[langs.indices.to_numpy()][found.text], text_keys(found.distinct)[found.codes])
            at = np.flatnonzero(passing(sieves[0], words))
            keys = words[at]
            for length in range(2, lengths.stop):
                # both shorter phrases must have passed, and lie in one piece
                follows = np.flatnonzero(np.diff(at) == 1)
                follows = follows[found.piece[at[follows]] == found.piece[at[follows] + length - 1]]
                at, parent = at[follows], keys[follows]
                last = words[at + length - 1]
                keys = below(parent, last)
                if length in lengths:
                    waiting.append((parent, last))
                if length <= len(sieves):
                    frequent = passing(sieves[length - 1], keys)
                    at, keys = at[frequent], keys[frequent]
            if sum(len(parent) for parent, _ in waiting) > TRIE_PHRASES:
                yield from counted()
        if waiting:
            yield from counted()

    return rows.mapInArrow(run, "parent bigint, last bigint, n int").groupBy("parent", "last").agg(F.sum("n").alias("f"))


def frequent_phrases(rows: DataFrame, least: int) -> DataFrame:
    """Phrases of up to five words with ``least`` occurrences or more; NULL ``phrase``: all words of a ``lang``."""
    every = written(count_words(rows).filter((F.col("f") >= least) | F.col("phrase").isNull()))
    node = below_column(F.xxhash64("lang"), F.xxhash64("phrase"))
    words = level = every.filter("phrase IS NOT NULL").withColumn("node", node)
    ends, known = words.select(F.col("phrase").alias("word"), F.col("node").alias("last")), []
    for lengths in range(2, 3), range(3, LONGEST + 1):
        known.append(sieve(level, F.col("node")))
        counts = written(count_below(rows, lengths, known).filter(F.col("f") >= least))
        for _ in lengths:
            above = level.select("lang", "phrase", F.col("node").alias("parent"))
            named = counts.join(above, "parent").join(ends, "last")
            phrase, node = F.concat_ws(" ", "phrase", "word"), below_column(F.col("parent"), F.col("last"))
            level = written(named.select("lang", phrase.alias("phrase"), "f", node.alias("node")))
            every = every.unionByName(level.drop("node"))
    return every


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of two to five words in each language.

    Texts are lower-cased (A-Z) and split at punctuation and line ends; phrases lie within such a
    piece. A phrase that occurs ``a`` times is cut in two after each word: with ``l`` and ``r``
    occurrences of the parts among ``n`` words, its score is 1000 * a * n / (l * r), rounded down, for
    the cut that gives the least (the first such). Phrases under ``least`` occurrences don't count,
    nor do those that only occur within one longer phrase. Ties: more occurrences, then byte order.

    NULL ``text`` counts as empty and NULL ``lang`` as ``und``; repeated rows each count; other
    columns take no part. An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    every = frequent_phrases(rows, least)
    totals = every.filter("phrase IS NULL").select("lang", F.col("f").alias("n"))
    parts = every.filter("phrase IS NOT NULL")
    longer = parts.select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("f").alias("a")).filter(F.size("words") > 1)

    def part(start: int | F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    inner = F.explode(F.array(part(1, size - 1), part(2, size - 1)))
    whole = longer.filter(size > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = longer.join(whole, ["lang", "phrase"], "left").filter("within IS NULL OR within < a")

    cut = free.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cut = cut.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    worst = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "k")).alias("cut")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(worst)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.*")
