"""Score texts with a class-based bigram language model learned from the same table.

A word's probability is that of its class after the class before it, times the word's share of
its class. Frequent words get their classes by exchange: each moves to the class that makes the
class bigrams most likely, until none moves. Every other word joins the class that fits best
between the frequent words around it. Counts cover all training texts, and transitions are
counted once every word has its class.

Texts are cut into blocks, each with its own list of distinct words. Only these lists meet the
corpus-wide counts, so the shuffle follows the distinct words of blocks and not the tokens, and
a task holds the words of one block. How the texts are cut doesn't change the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored
from shelfwise.llm.columnar import pieces, texts_of, word_keys, words

BLOCK_BYTES = 16 << 20
CLASSES = 32
#: Classes 0 and 1 are the words not clustered by exchange, and the end of a text.
OTHER, END = 0, 1
#: Words with at least this share of all tokens are clustered by exchange: 5,000 at most.
FREQUENT = 1 / 5000
END_KEY = word_keys(pa.array(["\n"]))  # no word holds white space
WORDS_AT_ONCE = 40_000
#: Fits are multiples of this, so that their sums are exact in any order.
FIT_STEP = 2.0**-20


def unpacked(packed: bytes, kind: str, lengths: np.ndarray) -> np.ndarray:
    """The compressed numbers, one per token of texts of these lengths."""
    size = np.dtype(kind).itemsize * int(lengths.sum())
    return np.frombuffer(pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True), kind)


class Block(NamedTuple):
    """Tokens of some texts as codes into ``words``; an end, the last code, closes each text."""

    codes: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    learn: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        lengths = np.asarray(row["lengths"], np.int64)
        return cls(unpacked(row["codes"], "<i4", lengths), np.frombuffer(row["words"], "<i8"), lengths, np.asarray(row["learn"], bool))

    def before(self) -> np.ndarray:
        """The code before each token; a text follows an end."""
        return np.concatenate(([len(self.words) - 1], self.codes[:-1]))

    def learned(self) -> np.ndarray:
        """Whether each token belongs to a text to learn from."""
        return np.repeat(self.learn, self.lengths)


class Classes(NamedTuple):
    """Frequent words (sorted) with their classes, and bigram counts of classes."""

    words: np.ndarray
    classes: np.ndarray
    bigrams: np.ndarray

    def of_words(self, block: Block) -> np.ndarray:
        """Class of each of the block's words; OTHER for those that aren't frequent."""
        at = np.minimum(np.searchsorted(self.words, block.words), len(self.words) - 1)
        return np.where(self.words[at] == block.words, self.classes[at], OTHER)

    def neighbours(self, block: Block) -> dict:
        """How often each word of the block's training texts has each class before it (``side``
        is the class) and after it (``side`` is the class plus the number of classes)."""
        known, n = self.of_words(block), len(self.bigrams)
        learned = block.learned()
        word, left = block.codes[learned], known[block.before()[learned]]
        right = known[np.concatenate((block.codes[1:], [len(block.words) - 1]))[learned]]
        told = right != OTHER  # the left sides alone count the word
        at = word.astype(np.int64) * (2 * n)
        found, count = np.unique(np.concatenate((at + left, (at + n + right)[told])), return_counts=True)
        return {"word": block.words[found // (2 * n)], "side": (found % (2 * n)).astype(np.int32), "n": count}

    def fitted(self, words: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Class of each word: its own if it is frequent, else the one that fits best between its
        neighbours, of which ``seen`` has a row of counts per word."""
        smooth = self.bigrams + 0.5
        fit = np.log(smooth / smooth.sum(axis=1, keepdims=True) / smooth.sum(axis=0) * smooth.sum())
        fit[OTHER, :] = fit[:, OTHER] = 0
        weights = np.round(np.concatenate((fit, fit.T))[:, END + 1 :] / FIT_STEP) * FIT_STEP
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.classes[at], (seen @ weights).argmax(axis=1) + END + 1)


def blocks_of(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """Texts as blocks of word codes, a row per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text", BLOCK_BYTES):
            codes, distinct, bounds = words(pc.ascii_lower(texts_of(batch.column("_text"))))
            keys = np.concatenate((word_keys(distinct), END_KEY))
            codes = np.insert(codes.astype("<i4"), bounds[1:], len(keys) - 1)
            row = {
                "keys": batch.column("_key").to_pylist(),
                "learn": batch.column("_learn").to_pylist(),
                "lengths": np.diff(bounds) + 1,
                "codes": pa.compress(codes.tobytes(), codec="zstd", asbytes=True),
                "words": keys.tobytes(),
            }
            schema = pa.schema([("keys", pa.list_(batch.schema.field("_key").type)), ("learn", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()), ("words", pa.binary())])
            yield pa.RecordBatch.from_pylist([row], schema)

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.coalesce(learn, F.lit(True)).alias("_learn"))
    kind = rows.schema["_key"].dataType.simpleString()
    made = rows.mapInArrow(run, f"keys array<{kind}>, learn array<boolean>, lengths array<bigint>, codes binary, words binary")
    return stored(made.withColumn("block", F.monotonically_increasing_id()))


def each_block(blocks: DataFrame, make, schema: str) -> DataFrame:
    """Rows that ``make(block, id)`` gives, as a dict of columns, for every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                columns = make(Block.of(row), row["block"])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    return blocks.mapInArrow(run, schema)


def exchange(bigrams: np.ndarray, fixed: int, classes: int = CLASSES, turns: int = 15) -> np.ndarray:
    """Classes of the words of a bigram count matrix, the first ``fixed`` ones in classes of their own."""
    n = len(bigrams)
    of_word = np.arange(n) if n <= fixed else np.concatenate((np.arange(fixed), fixed + np.arange(n - fixed) % classes))
    total = fixed + classes
    member = np.eye(total)[of_word]
    grams = member.T @ bigrams @ member

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(turns):
        moved = 0
        for w in range(fixed, n):
            right = np.bincount(of_word, bigrams[w], total)
            left = np.bincount(of_word, bigrams[:, w], total)
            own, twice = of_word[w], bigrams[w, w]
            right[own] -= twice
            left[own] -= twice
            grams[own] -= right
            grams[:, own] -= left
            grams[own, own] -= twice
            gain = (h(grams + right) - h(grams)).sum(axis=1) + (h(grams.T + left) - h(grams.T)).sum(axis=1)
            inner = np.diag(grams)
            gain += h(inner + right + left + twice) - h(inner + right) - h(inner + left) + h(inner)
            # the word's neighbours count in their own classes' totals wherever it goes
            for side, more in ((grams.sum(axis=1) + left, right.sum()), (grams.sum(axis=0) + right, left.sum())):
                gain -= h(side + more + twice) - h(side)
            best = fixed + int(gain[fixed:].argmax())
            of_word[w] = best
            moved += best != own
            grams[best] += right
            grams[:, best] += left
            grams[best, best] += twice
        if not moved:
            break
    return of_word


def frequent_classes(blocks: DataFrame) -> Classes:
    """Cluster the frequent words by exchange, on bigram counts from all training texts."""

    def common(block: Block, _: int) -> dict:
        count = np.bincount(block.codes[block.learned()], minlength=len(block.words))
        some = count >= max(1, count.sum() * FREQUENT / 4)
        return {"word": block.words[some], "n": count[some], "total": np.eye(1, int(some.sum()), dtype=np.int64)[0] * count.sum()}

    counted = each_block(blocks, common, "word bigint, n bigint, total bigint")
    total = counted.agg(F.sum("total")).first()[0] or 0
    # blocks where a word is rare leave out a quarter of the threshold at most
    likely = counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= total * FREQUENT * 3 / 4).collect()
    likely = np.array([r["word"] for r in likely], np.int64)

    def exact(block: Block, _: int) -> dict:
        some = np.isin(block.words, likely)
        return {"word": block.words[some], "n": np.bincount(block.codes[block.learned()], minlength=len(block.words))[some]}

    found = each_block(blocks, exact, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= total * FREQUENT).collect()
    end = int(END_KEY.view(np.int64)[0])
    listed = np.array(sorted(r["word"] for r in found if r["word"] != end and r["n"]), np.int64)
    vocabulary = np.sort(np.append(listed, end))
    number = np.where(vocabulary == end, END, np.searchsorted(listed, vocabulary) + END + 1)
    size = len(listed) + END + 1
    plain = Classes(vocabulary, number, np.zeros((size, size)))

    def pairs(block: Block, _: int) -> dict:
        learned, known = block.learned(), plain.of_words(block)
        pair, n = np.unique(known[block.before()[learned]] * size + known[block.codes[learned]], return_counts=True)
        return {"pair": pair, "n": n}

    bigrams = np.zeros(size * size)
    for pair, n in each_block(blocks, pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        bigrams[pair] = n
    bigrams = bigrams.reshape(size, size)
    of_word = exchange(bigrams, END + 1)
    member = np.eye(END + 1 + CLASSES)[of_word]
    return Classes(vocabulary, of_word[number], member.T @ bigrams @ member)


def lexicon_of(blocks: DataFrame, classes: Classes) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word of the training texts, by its neighbours in all of them."""
    width = len(classes.bigrams)

    def placed(word: np.ndarray, side: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        for low in range(0, len(first), WORDS_AT_ONCE):
            starts = first[low : low + WORDS_AT_ONCE]
            part = slice(starts[0], first[low + WORDS_AT_ONCE] if low + WORDS_AT_ONCE < len(first) else len(word))
            row = np.searchsorted(starts, np.arange(part.start, part.stop), "right") - 1
            seen = np.bincount(row * (2 * width) + side[part], n[part], len(starts) * 2 * width).reshape(-1, 2 * width)
            count = seen[:, :width].sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (word[starts], count, classes.fitted(word[starts], seen).astype(np.int32))], ["word", "n", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)]
        for batch in batches:
            held = [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last word may go on
            if whole:
                yield from placed(*(c[:whole] for c in held))
                held = [c[whole:] for c in held]
        if len(held[0]):
            yield from placed(*held)

    sides = each_block(blocks, lambda block, _: classes.neighbours(block), "word bigint, side int, n bigint")
    return sides.repartition("word").sortWithinPartitions("word").mapInArrow(run, "word bigint, n bigint, class int")


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, by a model of those for which ``learn`` is true.

    Tokens are words (runs without space or \\t to \\r, A to Z in lower case) and one end per text.
    Returns ``key``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``, ``base_score``
    (add-one unigram model) and ``score``. Both models take all words not met in training for one
    more word. NULL text counts as empty: one end. Other columns take no part.
    """
    blocks = blocks_of(docs, key, text, learn)
    classes = frequent_classes(blocks)
    width = END + 1 + CLASSES

    lexicon = stored(lexicon_of(blocks, classes))
    of_class = lexicon.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"), F.sum((F.col("n") == 1).cast("long")).alias("once")).collect()
    sizes = np.zeros(width)
    for r in of_class:
        sizes[r["class"]] = r["n"]
    total, distinct, once = int(sizes.sum()), sum(r["words"] for r in of_class), sum(r["once"] for r in of_class)
    unmet = (once + 1) / (total + 2)  # by how many words were met once

    def classed(held: pa.Table, known: pa.Table) -> pa.Table:
        row = held.select(["lengths", "codes"]).to_pylist()[0]
        lengths = np.asarray(row["lengths"], np.int64)
        codes = unpacked(row["codes"], "<i4", lengths)
        size = codes[-1] + 1  # an end, the last code, closes the last text
        count, group = np.zeros(size), np.full(size, OTHER, np.uint8)
        at = known.column("at").to_numpy()
        count[at], group[at] = known.column("n").to_numpy(), known.column("class").to_numpy()
        base = np.log10((count + 1) / (total + distinct + 1))
        inside = np.full(len(count), math.log10(unmet))
        inside[at] = np.log10(count[at] / sizes[group[at]])
        starts = np.cumsum(lengths) - lengths
        own = held.select(["keys", "learn", "lengths"])
        for name, values in (("known", (count > 0).astype(np.int64)), ("base", base), ("inside", inside)):
            own = own.append_column(name, pa.array([np.add.reduceat(values[codes], starts)]))
        return own.append_column("classes", pa.array([pa.compress(group[codes].tobytes(), codec="zstd", asbytes=True)]))

    def places(block: Block, number: int) -> dict:
        return {"block": np.full(len(block.words), number), "at": np.arange(len(block.words), dtype=np.int32), "word": block.words}

    known = each_block(blocks, places, "block bigint, at int, word bigint").join(lexicon, "word").select("block", "at", "n", "class")
    kind = docs.schema[key].dataType.simpleString()
    columns = f"keys array<{kind}>, learn array<boolean>, lengths array<bigint>, known array<bigint>, base array<double>, inside array<double>, classes binary"
    texts = stored(blocks.drop("words").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(classed, columns))

    def steps(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of a block's texts, and for each token the class before it and its own as one number."""
        lengths = np.asarray(row["lengths"], np.int64)
        own = unpacked(row["classes"], "u1", lengths)
        return lengths, np.concatenate((own[-1:], own[:-1])).astype(np.int64) * width + own  # a text follows an end

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(width * width, np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                lengths, step = steps(row)
                seen += np.bincount(step[np.repeat(np.asarray(row["learn"], bool), lengths)], minlength=width * width)
        pair = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(seen[pair])], ["pair", "n"])

    follow = np.zeros(width * width)
    for pair, n in texts.select("learn", "lengths", "classes").mapInArrow(transitions, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        follow[pair] = n
    follow = follow.reshape(width, width)
    share = sizes / max(total, 1)
    after = (follow + width * share) / (follow.sum(axis=1, keepdims=True) + width)
    after[OTHER] = share  # after a word that was not met
    with np.errstate(divide="ignore"):
        log_after = np.log10(after) + math.log10(1 - unmet)
    log_after[:, OTHER] = 0  # a word that was not met has the same probability everywhere
    log_after = log_after.ravel()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                lengths, step = steps(one.select(["lengths", "classes"]).to_pylist()[0])
                model = np.add.reduceat(log_after[step], np.cumsum(lengths) - lengths)
                flat = {name: one.column(name).flatten() for name in ("keys", "lengths", "known", "base", "inside")}
                columns = [flat["keys"], flat["lengths"], flat["known"], flat["base"], pa.array(model + flat["inside"].to_numpy())]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_tokens", "n_known", "base_score", "score"])

    result = texts.mapInArrow(scored, f"`{key}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return result.select(key, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
