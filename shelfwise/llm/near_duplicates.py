"""Groups of documents that are copies of each other, or nearly.

Two documents are linked if their sets of word shingles overlap by 80% or more of their union,
and a group is whatever links connect. Finding the links takes five steps:

* Documents with equal sets are one from here on.
* One hash function deals a document's shingles to bins and keeps the least of each bin. Empty
  bins borrow from bins picked at random, the same way for every document. Bins in runs of
  ``ROWS`` name buckets in which similar documents meet almost surely.
* A document is compared with one member of its buckets only, a star and not all pairs, on full
  sets. The hub is the member that shares the most buckets, as an original does with its copies.
* Members of one hub that are still in different groups are compared if they differ from the hub
  in the same way; see :func:`_alike_around_hubs`.
* Buckets that hold several groups of different hubs get a star of their own: their first member is
  compared with all others, which are then told apart around it in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored
from shelfwise.llm.columnar import mix, pieces, sums, texts_of, word_keys, words

BANDS = 36
ROWS = 6
BINS = BANDS * ROWS
ROWS_PER_TASK = 20_000


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, ASCII case ignored, and their bounds.
    A shorter text is one run; a text without words has none."""
    codes, distinct, bounds = words(pc.ascii_lower(texts))
    keys = word_keys(distinct)[codes]
    n = np.diff(bounds)
    of_text = np.repeat(np.arange(len(n)), n)
    rest = np.repeat(bounds[1:], n) - np.arange(len(keys))  # words from here to the text's end
    padded = np.concatenate((keys, np.zeros(size, np.uint64)))
    run = np.zeros(len(keys), np.uint64)
    for k in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + np.where(rest > k, padded[k : k + len(keys)], np.uint64(k))
    begins = (rest >= size) | (rest == n[of_text])
    run, of_text = mix(run[begins]), of_text[begins]
    first = ~pd.Series(run ^ mix(of_text.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
    return run[first], np.concatenate(([0], np.cumsum(np.bincount(of_text[first], minlength=len(n)))))


def bands(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bucket names of each set, ``BANDS`` per row."""
    n = len(bounds) - 1
    none = np.uint64(2**64 - 1)
    least = np.full(n * BINS, none)
    np.minimum.at(least, np.repeat(np.arange(n), np.diff(bounds)) * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    least = least.reshape(n, BINS)
    filled = least.copy()
    open_rows = np.flatnonzero((least == none).any(axis=1) & (np.diff(bounds) > 0))
    turn = 0
    while len(open_rows):
        lender = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS * (turn + 1))) % np.uint64(BINS)).astype(np.int64)
        own = filled[open_rows]
        own = np.where(own == none, least[open_rows][:, lender], own)
        filled[open_rows] = own
        open_rows = open_rows[(own == none).any(axis=1)]
        turn += 1
    name = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
    for k in range(ROWS):
        name = mix(name + filled[:, k::ROWS])
    return name


def sketch(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, two hashes that stand for the set, and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            hashes, bounds = shingles(texts_of(batch.column("_text")), size)
            same = [sums(h.view(np.int64), bounds) for h in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
            names = bands(hashes, bounds).view(np.int64)
            buckets = pa.ListArray.from_arrays(pa.array(np.arange(len(names) + 1) * BANDS, pa.int32()), pa.array(names.ravel()))
            columns = [pa.array(np.diff(bounds), pa.int64()), *map(pa.array, same), buckets]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "n_shingles", "set_a", "set_b", "buckets"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>")


def full_sets(docs: DataFrame, nodes: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``node`` and ``shingles`` of the documents listed in ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text"):
            hashes, bounds = shingles(texts_of(batch.column("_text")), size)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "shingles"])

    rows = docs.select(F.col(key).alias("node"), F.col(text).alias("_text")).join(nodes, "node", "left_semi")
    kind = rows.schema["node"].dataType.simpleString()
    return rows.mapInArrow(run, f"node {kind}, shingles array<bigint>")


def narrow(df: DataFrame) -> DataFrame:
    """``df``, a table of ids, stored and read by as many tasks as its rows are worth: what the later
    steps pass on is small, and each task leaves files for every shuffle that it feeds."""
    rows = stored(df)
    return rows.coalesce(1 + rows.count() // ROWS_PER_TASK)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap by ``percent`` of their union."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links reach, for every linked node.

    Each node points to its least neighbour, pointers are followed once more, and what points to
    the same node becomes one; the links left between different ones go through this again.
    """
    labels = None
    while labels is None or not links.isEmpty():
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = ways.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up"))
        further = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        up = narrow(up.join(further, "up").select("node", "top"))
        if labels is None:
            labels = up.withColumnRenamed("top", "component")
        else:
            step = up.select(F.col("node").alias("component"), "top")
            labels = narrow(labels.join(step, "component", "left").select("node", F.coalesce("top", "component").alias("component")))
        ends = [up.select(F.col("node").alias(end), F.col("top").alias(f"top_{end}")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("top_a").alias("a"), F.col("top_b").alias("b"))
        links = narrow(moved.filter("a != b").distinct())
    return labels


def group(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the least key of its group, for every row.

    NULL and empty texts are linked with nothing. Rows with the same key should be copies; they
    get the same group. Rows without a key are grouped under the least key of an equal text, if
    there is one. Other columns take no part.
    """
    rows = stored(sketch(docs, size, key, text))
    same_set = rows.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("key").alias("node"))
    placed = stored(rows.join(same_set, ["set_a", "set_b", "n_shingles"], "left").select("key", "n_shingles", "node", "buckets"))
    entries = placed.filter("key = node").select("node", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("x"), F.max("node").alias("y"), F.count(F.lit(1)).alias("n")).filter("x < y")
    entries = stored(entries.join(shared.select("bucket", "n"), "bucket"))
    # the text that others were copied from shares the most buckets with the most documents
    order = entries.groupBy("node").agg((-F.sum("n")).alias("after")).select("node", F.struct("after", "node").alias("order"))
    entries = stored(entries.join(order, "node").select("bucket", "node", "order"))
    sets = stored(full_sets(docs, order.select("node"), size, key, text))

    hubs = entries.groupBy("bucket").agg(F.min("order").alias("hub"))
    star = entries.join(hubs, "bucket").groupBy("node").agg(F.min("hub").alias("hub"))
    star = narrow(star.select("node", F.col("hub.node").alias("hub")))
    entries = stored(entries.join(star, "node"))
    tested = star.filter("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    links = narrow(confirmed(tested, sets, percent))
    labels = components(links)
    around = _mixed(entries, labels, "component").select("node", "hub", "component").distinct()
    links, labels = _joined(links, labels, confirmed(_alike_around_hubs(around, sets, percent), sets, percent))

    mixed = _mixed(entries, labels, "component", "hub")
    first = mixed.groupBy("bucket").agg(F.min_by(F.struct("node", "component"), "order").alias("first"))
    others = narrow(mixed.join(first, "bucket").filter("node != first.node"))
    untested = others.filter("component != first.component").select(F.col("first.node").alias("a"), F.col("node").alias("b"))
    untested = untested.distinct().join(tested, ["a", "b"], "left_anti")
    links, labels = _joined(links, labels, confirmed(untested, sets, percent))
    left = others.select("bucket", "node", "order", "hub").join(first.select("bucket", F.col("first.node").alias("own_hub")), "bucket")
    around = _mixed(left, labels, "component", "hub").select("node", F.col("own_hub").alias("hub"), "component").distinct()
    links, labels = _joined(links, labels, confirmed(_alike_around_hubs(around, sets, percent), sets, percent))
    return (
        placed.join(labels, "node", "left")
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "node", "key").alias("component_id"))
    )


def _joined(links: DataFrame, labels: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All links with those ``found``, and the components that they make."""
    found = narrow(found)
    if found.isEmpty():
        return links, labels
    links = links.unionByName(found)
    return links, components(links)


def _mixed(entries: DataFrame, labels: DataFrame, *differ: str) -> DataFrame:
    """Members, with their group, of the buckets whose members differ in each column of ``differ``."""
    component = F.coalesce("component", "node").alias("component")
    labelled = entries.join(labels, "node", "left").select(*entries.columns, component)
    ends = [end(name).alias(f"{side}_{name}") for name in differ for side, end in (("least", F.min), ("most", F.max))]
    several = labelled.groupBy("bucket").agg(*ends).filter(" AND ".join(f"least_{name} < most_{name}" for name in differ))
    return narrow(labelled.join(several.select("bucket"), "bucket", "left_semi").distinct())


def _alike_around_hubs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of members of one hub but different groups that may be linked; no link is
    missed, if members linked to the hub are in its group.

    A member is described by its difference from the hub: shingles that only one of the two has.
    Let two members differ from the hub by d and e shingles, o of them the same: they differ from
    each other by d + e - 2 * o, so their sizes say how large o must be. It is never 0, as one
    of the two is not linked to the hub. Each difference is sorted by how rare its shingles are
    around the hub. Members meet in a shingle only if enough shingles follow it in both; most of
    a copy's changes are its own, so few do, however many copies the hub has.

    Texts made from one template all lack what the hub filled in, and would all meet there. But two
    members that have nothing in common beyond the hub's shingles are linked only if one of them has
    little beyond these; so members with more meet only in shingles that the hub lacks.
    """
    more, less = 100 + percent, 100 - percent
    core = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("core"))
    both = members.join(core, "hub").join(sets, "node")
    both = both.withColumn("new", F.array_except("shingles", "core")).withColumn("gone", F.array_except("core", "shingles"))
    apart = both.select(
        *["hub", "node", "component"],
        F.size("shingles").alias("n"),
        F.size("core").alias("n_hub"),
        F.size("new").alias("adds"),
        F.size("gone").alias("lacks"),
        F.posexplode(F.concat("new", "gone")).alias("at", "shingle"),
    )
    rows = apart.withColumns(
        {
            "new": F.expr("at < adds"),
            "d": F.expr("adds + lacks"),
            "little": F.expr(f"{more} * adds <= {less} * n"),
            "near": F.expr(f"{more} * (adds + lacks) <= {less} * (n + n_hub)"),
        }
    )
    rows = stored(rows.drop("at"))
    common = rows.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("members"))
    rarest = Window.partitionBy("hub", "node").orderBy("members", "shingle")
    rows = rows.join(common, ["hub", "shingle"]).withColumn("left", F.col("d") - F.row_number().over(rarest) + 1)
    # of the shingles that the hub lacks, those from here on, and all that only the hub has
    new_before = F.sum(F.col("new").cast("int")).over(rarest)
    rows = rows.withColumn("left_new", F.col("adds") - new_before + 1)
    rows = narrow(rows.filter("members > 1").drop("members"))

    names = ["node", "component", "n", "d", "lacks", "left", "left_new"]
    once = "component != component_a AND (near OR node_a < node)"

    def met(some: str, others: str, left: str, lacked: str) -> DataFrame:
        """Pairs of a member far from the hub and another, which may share ``left`` + ``lacked`` differences."""
        possible = f"{percent} * (d - {left} - {lacked}) <= {less} * n"
        far = rows.filter(f"NOT near AND {some} AND {possible}").select("hub", "shingle", *[F.col(c).alias(f"{c}_a") for c in names])
        others = rows.filter(f"{others} AND {possible} AND {2 * more} * ({left} + {lacked}) >= {more} * d - {less} * (n - n_hub)")
        least = f"least({left}, {left}_a)" + ("" if lacked == "0" else f" + least({lacked}, {lacked}_a)")
        enough = f"{more} * (d + d_a - 2 * ({least})) <= {less} * (n + n_a)"
        return far.join(others, ["hub", "shingle"]).filter(f"{once} AND {enough}").select(F.col("node_a").alias("a"), F.col("node").alias("b"))

    pairs = met("little", "true", "left", "0").unionByName(met("NOT little", "little", "left", "0"))
    pairs = pairs.unionByName(met("new AND NOT little", "new AND NOT little", "left_new", "lacks"))
    return narrow(pairs.distinct())


def kept(key: str = "doc_id") -> Column:
    """Whether a row of :func:`group` is the one of its group that stays."""
    return F.col(key).eqNullSafe(F.col("component_id"))


def deduplicate(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that stay: one of each group, and rows without a key."""
    grouped = group(docs, size, percent, key, text)
    gone = grouped.filter(~kept(key)).select(F.col(key))
    return docs.join(gone, key, "left_anti")
