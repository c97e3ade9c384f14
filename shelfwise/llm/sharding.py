"""Cut a table into training shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A row's place is its rank
as a fraction of its source, so every source spreads evenly over (0, 1); the rows in order of
that fraction are cut into shards of equal count, and each shard matches the overall mixture.

Ranks come without a window over a whole source or table. Rows are grouped into ranges of the
hash (then of the fraction), windows number the rows of one range, and running sums over the
small table of range counts give what lies before it. One source may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.materialize import stored

RANGE_ROWS = 20_000


def interleaved_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 17, **carry: Column
) -> DataFrame:
    """Give every row of ``docs`` a shard (0 to ``shards`` - 1) and a gapless slot in it.

    Returns ``key``, the columns of ``carry``, ``shard`` and ``slot``. Row counts of shards differ
    by one at most. A NULL source is a source of its own; rows with the same or a NULL key are
    rows like others; an empty table gives an empty result. Other columns of ``docs``, whatever
    their names, take no part.
    """
    rows = docs.select(
        F.col(key).alias("_key"),
        F.col(source).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_hash"),
        F.struct(F.lit(0).alias("_"), *[column.alias(name) for name, column in carry.items()]).alias("_carry"),
    )
    total = docs.count()
    ranges = max(1, -(-total // RANGE_ROWS))

    # 31 leading bits of the hash give the range, so ranges follow the order of the hash
    lead = F.shiftrightunsigned("_hash", 33)
    rows = rows.withColumn("_range", F.floor(lead * ranges / F.lit(2**31)))
    by_source = Window.partitionBy("_source")
    counts = (
        rows.groupBy("_source", "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("_source").alias("_s"),
            F.col("_range").alias("_r"),
            (F.sum("_n").over(by_source.orderBy("_range")) - F.col("_n")).alias("_before"),
            F.sum("_n").over(by_source).alias("_of"),
        )
    )
    within = Window.partitionBy("_source", "_range").orderBy(lead, "_hash", "_key")
    rank = F.col("_before") + F.col("_rank") - 1
    placed = stored(
        rows.withColumn("_rank", F.row_number().over(within))
        .join(counts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .select(
            "_key",
            "_hash",
            "_carry",
            ((2 * rank + 1) / (2 * F.col("_of"))).alias("_place"),
        )
        .withColumn("_part", F.least(F.floor(F.col("_place") * ranges), F.lit(ranges - 1)))
    )
    before = (
        placed.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col("_part").alias("_p"), (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_ahead"))
    )
    in_order = Window.partitionBy("_part").orderBy("_place", "_hash", "_key")
    position = F.col("_ahead") + F.col("_nth") - 1
    return (
        placed.withColumn("_nth", F.row_number().over(in_order))
        .join(before, F.col("_part") == F.col("_p"))
        .select(F.col("_key").alias(key), *[F.col("_carry")[name].alias(name) for name in carry], position.alias("_at"))
        .withColumn("shard", F.expr(f"CAST(_at * {shards} DIV {max(total, 1)} AS INT)"))
        .withColumn("slot", F.expr(f"_at - (CAST(shard AS BIGINT) * {total} + {shards - 1}) DIV {shards}"))
        .drop("_at")
    )
