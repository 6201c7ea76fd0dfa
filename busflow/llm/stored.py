"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busflow.session import run_dir


def stored_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and return the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the folder all executors share and return the written table.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    return stored_at(rows, run_dir(rows.sparkSession, name))


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the calling run wrote and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
