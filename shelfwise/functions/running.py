"""Running totals per key that stay balanced when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one task,
and adaptive execution cannot split a window. Here each key is cut into
chunks by columns that follow the sort order (for receipts: the day, then a
block of document ids), so the rows of a hot key spread over many tasks:

1. running sums within each (key, chunk), a window partitioned by both;
2. the total of each (key, chunk), a grouped aggregate (partial per task);
3. the offset of each chunk, the sum of the totals of the key's earlier
   chunks, a window over the small per-chunk totals;
4. the offsets joined back on (key, chunk) and added.

The chunk columns are computed from the row, so every branch of the plan sees
the same chunks, however often a stage is re-run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunks: Mapping[str, Column],
                 sums: Mapping[str, Column]) -> DataFrame:
    """``df`` with, per ``keys`` and in ``order``, the inclusive running sum of each ``sums`` column.

    ``chunks`` maps chunk column names to expressions that never decrease
    along ``order`` within a key (NULLs first, as in ``order``). Keys compare
    NULL-safely. Each result has the type of a plain windowed sum.
    """
    chunk_names = list(chunks)
    part_cols = [*keys, *chunk_names]
    # One struct column for the (key, chunk) pair: struct equality treats NULL fields as equal, so
    # NULL keys group and join like any other value, and the join below can reuse the window's
    # partitioning on this column instead of shuffling the rows again.
    staged = df.select("*", *[c.alias(n) for n, c in chunks.items()],
                       *[c.alias(f"__v_{n}") for n, c in sums.items()])
    staged = staged.withColumn("__part", F.struct(*[F.col(c) for c in part_cols]))
    local_w = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.select("*", *[F.sum(f"__v_{n}").over(local_w).alias(f"__l_{n}") for n in sums])
    totals = staged.groupBy("__part").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums])
    before_w = Window.partitionBy(*[F.col(f"__part.{k}") for k in keys]).orderBy(
        *[F.col(f"__part.{c}").asc_nulls_first() for c in chunk_names]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *[F.coalesce(F.sum(f"__t_{n}").over(before_w), F.lit(0)).alias(f"__o_{n}")
                                        for n in sums])
    joined = local.join(offsets, "__part", "inner")
    types = dict(local.dtypes)
    return joined.select(*df.columns, *[(F.col(f"__l_{n}") + F.col(f"__o_{n}")).cast(types[f"__l_{n}"]).alias(n)
                                        for n in sums])
