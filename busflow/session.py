"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, as every instant in the feeds is UTC, and keep adaptive execution on.

    A JSON object may repeat a key; its last value counts, so one such object
    doesn't make a whole response invalid.  Many files are listed by a few tasks a core,
    not by a task each.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the folder all executors share, taken from ``spark.checkpoint.dir``.

    Checkpoints, stored tables and landing folders of a run live below it.  When
    the setting is missing on a local session (tests, a laptop) a fresh folder is
    made and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="busflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CHECKPOINT_KEY, root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared root, unique to this call."""
    return f"{shared_root(spark)}/busflow/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Steps that run pandas code on executors (landing files, keyed fetches)
    need it.  When the package is installed on the executors this adds one
    small zip to the job; it is made once per application.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="busflow-pyfiles-")
    zip_path = os.path.join(out_dir, "busflow.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _shipped.add(app)
