"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busflow.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` in the links ``a``-``b``.

    Every round gives each node the smallest root among its neighbours, then lets it
    take over the root of its root, so long chains shrink quickly.  Rounds end when
    nothing changes.  Links and roots stay in stored tables; only the number of
    changes comes to the driver.  Nodes without a link aren't listed.
    """
    ways = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.select(ways).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = stored(roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("root", "near").alias("root"), F.col("root").alias("was")), "roots")
        if lower.where("root != was").isEmpty():
            return roots
        above = lower.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = stored(lower.join(above, "root").select("node", F.least("root", "top").alias("root")), "roots")
