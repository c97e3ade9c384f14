"""Loading the ERP extracts.

``ErpTables`` reads each extract lazily, with its declared schema, from a
folder holding one Parquet dataset per table (``<folder>/<table>.parquet``).
Nothing is read until a report asks for a table, and every read is a plain
Parquet scan, so date filters and column pruning reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import SCHEMAS, schema_of


class SchemaMismatch(ValueError):
    """An extract's files do not carry its declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read extract ``name`` with its declared schema.

    With ``check``, compare the schema stored in the files (a footer read, no
    data scan) with the declared one first and raise :class:`SchemaMismatch`.
    """
    path = table_path(source_dir, name)
    declared = schema_of(name)
    if check:
        stored = spark.read.parquet(path).schema
        if stored.simpleString() != declared.simpleString():
            raise SchemaMismatch(
                f"{name}: files have {stored.simpleString()}, declared {declared.simpleString()}"
            )
    return spark.read.schema(declared).parquet(path)


class ErpTables:
    """Lazy access to the extracts of one dataset: ``tables.sales_orders`` etc."""

    def __init__(self, spark: SparkSession, source_dir: str, check: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name, self.check)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
