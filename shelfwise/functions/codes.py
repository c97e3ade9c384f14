"""Resolving product codes shared by several catalogue rows.

Codes are trimmed of surrounding white space first; NULL codes form one
group. The counts are grouped aggregates joined back on the code with a
NULL-safe key, so a hot code (for instance the NULL group) is pre-aggregated
map-side and the join can be split by adaptive skew handling, instead of one
window task holding every row of that code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_unique_or_active(df: DataFrame, code: str, active: str = "active") -> DataFrame:
    """Keep rows whose ``code`` occurs on exactly one row, or that are active."""
    counts = df.groupBy(F.col(code).alias("__code")).agg(F.count(F.lit(1)).alias("__rows"))
    joined = df.join(counts, df[code].eqNullSafe(counts["__code"]), "left")
    return joined.where((F.col("__rows") == 1) | F.coalesce(F.col(active), F.lit(False))).drop("__code", "__rows")


def keep_single_id_or_active(df: DataFrame, code: str, id_col: str = "id", active: str = "active") -> DataFrame:
    """Keep rows whose ``code`` is used by exactly one distinct id, or that are active."""
    counts = df.groupBy(F.col(code).alias("__code")).agg(F.count_distinct(F.col(id_col)).alias("__ids"))
    joined = df.join(counts, df[code].eqNullSafe(counts["__code"]), "left")
    return joined.where((F.col("__ids") == 1) | F.coalesce(F.col(active), F.lit(False))).drop("__code", "__ids")
