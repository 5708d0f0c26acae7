"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.session import fresh_path
from scrubline.sources.files import write_and_read_back


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``links`` holds one row per link; the order of its ends, repeated links and links of a
    node to itself do not matter, links with a null end are ignored. Returns ``node`` and
    ``component`` for all nodes that occur in a link.

    Each round first links the larger neighbours of a node to its smallest neighbour, then
    its smaller neighbours to the smallest one. Links are replaced, never added, so a round
    is never larger than its input, and long chains halve at least, so the number of rounds
    grows with the logarithm of the longest chain. Rounds end when nothing changes.
    """
    spark = links.sparkSession
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    alone = ends.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_and_read_back(edges, fresh_path(spark, "links"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = write_and_read_back(_to_smallest(both, larger=True), fresh_path(spark, "links"))
        edges = write_and_read_back(_to_smallest(edges, larger=False), fresh_path(spark, "links"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    labelled = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).unionByName(alone)
    return labelled.groupBy("node").agg(F.min("component").alias("component"))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of the node and its neighbours.

    With ``larger`` only the neighbours above the node move; otherwise ``edges`` must run
    from the larger to the smaller end, and the node itself moves along with them.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = edges.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components_by_key(df: DataFrame, node_col: str, keys: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Group rows that share a key, directly or through other rows.

    ``keys`` holds ``(name, key, present)``: rows whose ``present`` is true and whose ``key``
    values (a struct, compared exactly through its JSON text) are equal belong together.
    Each row is linked to the smallest row of its key only, so a key shared by many rows
    gives as many links as rows. Returns ``(node_col, component, component_size)``.
    """
    held = None
    for name, key, present in keys:
        part = df.where(present).select(
            F.col(node_col).alias("node"), F.struct(F.lit(name).alias("kind"), F.to_json(key).alias("key")).alias("key")
        )
        held = part if held is None else held.unionByName(part)
    held = write_and_read_back(held, fresh_path(df.sparkSession, "keys"))
    first = held.groupBy("key").agg(F.min("node").alias("first"))
    links = held.join(first, "key").select("node", "first")
    labels = connected_components(links, "node", "first")
    nodes = df.select(F.col(node_col).alias("node")).distinct().join(labels, "node", "left")
    nodes = nodes.select("node", F.coalesce("component", "node").alias("component"))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select(F.col("node").alias(node_col), "component", "component_size")
