"""Groups of nodes that links connect, directly or over others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeaudit.llm.tables import written

#: Links that a task joins to groups at once, in memory.
AT_ONCE = 200_000


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("node != other").distinct()


def _stars(links: pa.Table) -> pa.RecordBatch:
    """Each node of these links with the smallest node that they connect it to."""
    nodes, ends = np.unique(np.concatenate([links.column(c).to_numpy() for c in ("node", "other")]), return_inverse=True)
    first, second = ends.reshape(2, -1)
    least = np.arange(len(nodes))
    while (apart := least[first] != least[second]).any():
        a, b = least[first[apart]], least[second[apart]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (further := least[least] != least).any():
            least[further] = least[least[further]]
    moved = least != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[least[moved]])], names=["node", "other"])


def _joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links as stars, as far as links that stand together connect them."""
    held, count = [], 0
    for batch in rows:
        if held and count + batch.num_rows > AT_ONCE:
            yield _stars(pa.Table.from_batches(held))
            held, count = [], 0
        held.append(batch)
        count += batch.num_rows
    if count:
        yield _stars(pa.Table.from_batches(held))


def _to_smallest(both_ways: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = both_ways.groupBy("node").agg(F.min("other").alias("least"))
    joined = both_ways.join(smallest, "node").where("other > node")
    return _pairs(joined.select(F.col("other").alias("node"), F.least("least", "node").alias("other")))


def _within(downwards: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    smallest = downwards.groupBy("node").agg(F.min("other").alias("least"))
    moved = downwards.join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return _pairs(moved.union(smallest.select("node", F.col("least").alias("other"))))


def _are_stars(downwards: DataFrame) -> bool:
    """Whether each node has one smaller neighbour only, and that one has none."""
    ends = downwards.select("node", F.lit(1).alias("down")).union(downwards.select("other", F.lit(0)))
    counted = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("links"))
    return not counted.agg(F.max(F.expr("down > 0 and links > 1"))).first()[0]


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node connected to it (``other``), for every node but those smallest ones.

    ``links`` has one row (``node``, ``other``) per link, in any direction.
    Tasks join the links that they hold. Where there are more than one task
    takes, links are then moved towards smaller nodes until each group is a star
    around its smallest node. That takes a number of rounds that grows with the
    logarithm of the nodes, and never more rows than links and nodes. Links of
    a node with itself and repeated links change nothing; no links give no rows.
    """
    links = written(links.select("node", "other").where("node != other"), "links")
    while True:
        tasks = -(-links.count() // AT_ONCE)
        links = written(links.coalesce(max(1, tasks)).mapInArrow(_joined, "node long, other long"), "links")
        if tasks <= 1 or _are_stars(links):
            return links
        links = written(_within(_to_smallest(links.union(links.select("other", "node")).distinct())), "links")
