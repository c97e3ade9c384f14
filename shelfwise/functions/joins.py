"""Join shapes that stay balanced when a few keys carry most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_all_left(small: DataFrame, big: DataFrame, keys: list[str]) -> DataFrame:
    """``small LEFT JOIN big USING keys``, written so a hot key in ``big`` can be split.

    Adaptive execution may split a skewed partition only on the preserved side
    of an outer join. Here the preserved side is the small one, so the join is
    an inner join (splittable on both sides) plus the ``small`` rows with no
    partner, found by an anti join against the distinct keys of ``big``.
    Rows with a NULL key never match, as in a plain left join.
    """
    inner = small.join(big, keys, "inner")
    partners = big.select(*keys).distinct()
    lonely = small.join(partners, keys, "left_anti")
    for name, dtype in big.dtypes:
        if name not in keys:
            lonely = lonely.withColumn(name, F.lit(None).cast(dtype))
    return inner.unionByName(lonely)
