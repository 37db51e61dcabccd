"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link, other than the roots: root is its smallest relative.

    links has two columns of ids. Each pass attaches the neighbours of a node to its smallest
    neighbour, first the larger and then the smaller ones; paths shrink by half or more, so the
    number of passes follows the logarithm of the longest path. Each pass is written out once.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct(), "components")
    before = _state(links)
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("root"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = materialize(small.union(least).distinct(), "components")
        after = _state(links)
        if after == before:
            return links
        before = after
