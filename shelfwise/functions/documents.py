"""Numbering the rows of a document and marking its first row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_row_marker(key_missing: Column, idx: Column) -> Column:
    """0 when the document key is missing, 1 on the document's first row,
    NULL otherwise; summing it counts documents that have a key."""
    return F.when(key_missing, F.lit(0)).when(idx == 1, F.lit(1)).otherwise(F.lit(None)).cast("int")
