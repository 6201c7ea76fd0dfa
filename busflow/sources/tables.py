"""Scans of the stored tables, one Parquet dataset per table name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busflow import schemas
from busflow.session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; the declared schema is used when the table has one.

    The scan is lazy: filters and column selections that follow reach the Parquet
    reader as pushed filters and a pruned read schema.
    """
    prepare(spark)
    reader = spark.read
    if name in schemas.RAW_SCHEMAS:
        reader = reader.schema(schemas.RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream: files already there form the first
    micro-batches and files added later are picked up by later triggers."""
    prepare(spark)
    reader = spark.readStream.schema(schemas.RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    # A glob lets a single-file table and a folder of files be streamed alike.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


BUILD = "build"
CURRENT = "_current"


def write_replacing(df: DataFrame, path: str) -> str:
    """Store ``df`` as the new full contents of the table at ``path``.

    Each write is a new build folder (``<path>/build=<n>``, with ``n`` the write
    time in microseconds).  Its number goes to ``<path>/_current`` once it is
    complete, and readers of :func:`read_current` see only the newest build
    listed there.  Earlier builds stay where they are: replacing a table never
    deletes files.
    """
    import time

    path, build = path.rstrip("/"), int(time.time() * 1_000_000)
    out = f"{path}/{BUILD}={build}"
    df.write.mode("errorifexists").parquet(out)
    df.sparkSession.range(build, build + 1, 1, 1).toDF(BUILD).write.mode("append").parquet(f"{path}/{CURRENT}")
    return out


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete build of a table written by :func:`write_replacing`, even if it has no rows."""
    from pyspark.sql import functions as F

    path = path.rstrip("/")
    newest = spark.read.parquet(f"{path}/{CURRENT}").agg(F.max(BUILD)).first()[0]
    return spark.read.parquet(f"{path}/{BUILD}={newest}")
