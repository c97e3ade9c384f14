"""Storing an intermediate result that several branches of one plan read.

Spark re-runs a shared subplan once per branch unless the branches happen to
be identical after column pruning. :func:`stored` writes the result once to
the session's checkpoint folder (the cluster's shared storage) and returns a
DataFrame reading it, which also cuts the lineage: a lost executor costs a
re-read of the stored files, not a re-run of the scans and joins behind them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once: checkpointed when the session has a checkpoint folder, else kept
    with memory-and-disk persistence (recomputed from lineage if an executor is lost)."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the session's checkpoint folder and read back. Takes a fraction
    of a checkpoint's space where rows are many and narrow; without such a folder, as :func:`stored`."""
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return stored(df)
    path = f"{folder.rstrip('/')}/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
