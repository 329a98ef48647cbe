"""Connected components of a graph given as a table of links.

Alternates two star contractions. The large step links every larger neighbour of a
node to the smallest node around it, the small step does the same with the smaller
neighbours. Each pass roughly squares how far the smallest node of a component reaches,
so long chains settle in a few passes whatever the order of their ids. Links never
outnumber the input, and both steps only take a minimum per node and join it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import write_stage


def _link_to_smallest(links: DataFrame) -> DataFrame:
    """Replace the neighbours of each node by the smallest node around it.

    The minimum per node is stored first: both join sides are then plain shuffles, which
    adaptive execution can split when one node holds a large share of all links.
    """
    smallest = write_stage(
        links.groupBy("node").agg(F.min("near").alias("_min")).select("node", F.least("node", "_min").alias("root")),
        "roots",
    )
    return links.join(smallest, "node")


def _descending(links: DataFrame) -> DataFrame:
    return links.where("node > near").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Self-links and NULL ends are ignored, repeated links count once. A node that only
    links to itself is not returned.
    """
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    current = write_stage(
        pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links"
    )
    seen = _fingerprint(current)
    while seen[0]:
        both_ways = current.unionByName(current.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _link_to_smallest(both_ways).where("near > node")
        current = write_stage(
            _descending(large.select(F.col("near").alias("node"), F.col("root").alias("near"))), "links"
        )
        small = _link_to_smallest(current)
        ends = small.select(F.explode(F.array("node", "near")).alias("node"), F.col("root").alias("near"))
        current = write_stage(_descending(ends), "links")
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current.select("node", F.col("near").alias("component")).unionByName(
        current.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    )
