"""Flattening nested documents.

``unnest`` zips only the needed fields of an array of structs before
exploding it, so the Parquet scan reads just those nested fields
(``ReadSchema`` shows the pruned struct) instead of the whole element.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(
    df: DataFrame,
    array: str,
    fields: Iterable[str] | Mapping[str, str],
    keep: Iterable[str | Column] = (),
    outer: bool = True,
    position: str | None = None,
    dedup: str | None = None,
) -> DataFrame:
    """One row per element of ``array`` with the chosen element fields.

    ``fields`` maps element field to output name (or lists fields kept under
    their own names). ``outer`` keeps documents whose array is empty or NULL
    as one row with NULL element fields. ``position`` adds the element's
    1-based position (NULL for such a missing element). ``dedup`` names a
    document key whose repeated deliveries are identical copies: only one
    copy of each is kept, after pruning to the needed columns and before
    the explode.
    """
    mapping = dict(fields) if isinstance(fields, Mapping) else {f: f for f in fields}
    names = list(mapping)
    zipped = F.arrays_zip(*[F.col(f"{array}.{f}").alias(f) for f in names])
    keep = list(keep)
    if dedup is not None:
        df = df.select(*keep, zipped.alias("__z")).dropDuplicates([dedup])
        keep = [c for c in df.columns if c != "__z"]
        zipped = F.col("__z")
    if position is None:
        gen = F.explode_outer(zipped) if outer else F.explode(zipped)
        out = df.select(*keep, gen.alias("__el"))
        pos = []
    else:
        gen = F.posexplode_outer(zipped) if outer else F.posexplode(zipped)
        out = df.select(*keep, gen.alias("__pos", "__el"))
        pos = [(F.col("__pos") + 1).cast("int").alias(position)]
    return out.select(
        *[c for c in out.columns if c not in ("__pos", "__el")],
        *pos,
        *[F.col("__el")[f].alias(mapping[f]) for f in names],
    )


def only(array: str, *fields: str) -> Column:
    """``array`` with only some fields of its structs, under its own name. A lambda over a raw array
    makes the scan read every field; over this one, just these."""
    return F.arrays_zip(*[F.col(f"{array}.{f}").alias(f) for f in fields]).alias(array)


def sorted_array(array: Column, key: str, descending: bool = False) -> Column:
    """Array of structs sorted by field ``key``, NULL keys last."""

    def cmp(a: Column, b: Column) -> Column:
        x, y = a[key], b[key]
        lt, gt = (1, -1) if descending else (-1, 1)
        return (
            F.when(x.isNull() & y.isNull(), 0)
            .when(x.isNull(), 1)
            .when(y.isNull(), -1)
            .when(x < y, lt)
            .when(x > y, gt)
            .otherwise(0)
        )

    return F.array_sort(array, cmp)


def array_mean(values: Column, sum_type: str = "decimal(28,4)", result_type: str = "decimal(22,8)") -> Column:
    """Mean of the non-NULL elements of a decimal array, NULL when there are none.

    Computed per row with ``aggregate`` (no explode, no shuffle) and rounded
    the way Spark's ``avg`` rounds a DECIMAL(18,4) column: the sum as
    ``sum_type`` divided by the count, cast to ``result_type``.
    """
    zero = F.struct(F.lit(0).cast("decimal(38,4)").alias("s"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        values, zero,
        lambda acc, x: F.when(x.isNull(), acc).otherwise(
            F.struct((acc["s"] + x).cast("decimal(38,4)").alias("s"), (acc["n"] + 1).alias("n"))),
        lambda acc: F.when(acc["n"] > 0, acc["s"].cast(sum_type) / acc["n"].cast("decimal(20,0)")),
    ).cast(result_type)


def fan_out(array: Column) -> Column:
    """How many rows an outer explode of ``array`` yields: its size, or 1 when empty or NULL."""
    return F.greatest(F.coalesce(F.size(array), F.lit(0)), F.lit(1)).cast("long")
