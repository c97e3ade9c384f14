"""Age and ratio buckets.

For a width ``w`` and cap, an age falls in slot ``i = floor((max(age, 1) - 1) / w)``
labelled ``i*w+1-(i+1)*w`` with sort key ``i``; from the cap on, the label is
``<cap>+`` and the key ``cap / w``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock-age schemes of the aging reports: (width, cap) in days.
STOCK_AGE_SCHEMES = ((30, 330), (45, 495), (60, 540), (90, 630), (120, 600), (180, 540))

# Open-order age schemes: (width, cap) in days.
ORDER_AGE_SCHEMES = ((15, 120), (30, 180), (60, 240), (90, 360))


def bucket_index(age: Column, width: int) -> Column:
    return F.floor((F.greatest(age, F.lit(1)) - 1) / F.lit(width)).cast("int")


def bucket_label(age: Column, width: int, cap: int) -> Column:
    i = bucket_index(age, width)
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age >= cap, F.lit(f"{cap}+"))
        .otherwise(F.concat((i * width + 1).cast("string"), F.lit("-"), ((i + 1) * width).cast("string")))
    )


def bucket_key(age: Column, width: int, cap: int) -> Column:
    return F.when(age.isNull(), F.lit(None).cast("int")).when(age >= cap, F.lit(cap // width)).otherwise(
        bucket_index(age, width)
    )


def exact_floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for decimals, exact at integer boundaries.

    A floating-point quotient can land on the wrong side of an integer; the
    estimate is corrected by comparing ``k * den`` with ``num`` exactly.
    NULL when ``den`` is 0 or NULL.
    """
    est = F.floor(num.cast("double") / den.cast("double")).cast("long")
    k = est.cast("decimal(20,0)")
    too_high = F.when(den > 0, k * den > num).otherwise(k * den < num)
    too_low = F.when(den > 0, (k + 1) * den <= num).otherwise((k + 1) * den >= num)
    return (
        F.when(den.isNull() | (den == 0), F.lit(None).cast("long"))
        .when(too_high, est - 1)
        .when(too_low, est + 1)
        .otherwise(est)
    )


def decile_label(index: Column) -> Column:
    """'a% - b%' for decile index 0..9 (a = 10 * index)."""
    a = index * 10
    return F.concat(a.cast("string"), F.lit("% - "), (a + 10).cast("string"), F.lit("%"))
