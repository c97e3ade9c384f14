"""Load check of the raw extracts.

For every extract: rows read, rows with a NULL key (the first column),
distinct non-NULL keys, and rows delivered more than once (rows minus
distinct whole rows; nested arrays compare element by element, in order).
Each table is read with its declared schema after its file schema was
checked, so a drifted extract fails the audit instead of being counted.

Only the key column is shuffled for the key counts. A row can only repeat
another row with the same key, so the whole-row grouping (the expensive
shuffle of nested rows) runs only over rows whose key occurs more than once or
is NULL, a small share of a table whose keys are mostly unique. Nothing is
collected on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schemas import TABLES
from shelfwise.sources.tables import read_table


def table_audit(df: DataFrame, name: str) -> DataFrame:
    """One audit row for table ``df``."""
    key = df.columns[0]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    shared = per_key.where((n > 1) | F.col(key).isNull()).select(F.col(key).alias("__k"))
    candidates = df.join(shared, df[key].eqNullSafe(shared["__k"]), "left_semi")
    repeats = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).select(
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint"))
    return per_key.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), n)), F.lit(0)).cast("bigint").alias("key_nulls"),
        F.count(F.col(key)).cast("bigint").alias("distinct_keys"),
    ).select(F.lit(name).alias("table_name"), "row_count", "key_nulls", "distinct_keys",
             repeats.scalar().alias("repeated_rows"))


def extract_load_audit(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """The audit of every extract in ``source_dir``; raises on a schema mismatch."""
    frames = [table_audit(read_table(spark, source_dir, name, check=True), name) for name in tables]
    return reduce(DataFrame.unionByName, frames)
