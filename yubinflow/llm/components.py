"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.llm.shared import saved


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it reaches.

    Returns ``node, component`` for the nodes that have an edge to another
    node and aren't themselves the smallest of their component.  Edges with
    a null end or from a node to itself say nothing and are ignored.

    Alternates two steps until nothing changes: every node first links its
    larger neighbours to its smallest one, then its smaller neighbours.  Each
    step keeps the components and shortens all paths, so a few rounds leave
    one star around each smallest node.  Both steps are aggregations and
    joins on a node, so a node with very many edges can be split.  No side of
    a join is sent whole to every task, however small its files are.
    """
    links = saved(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(),
        "links",
    )
    before = _content(links)
    while before[0]:
        links = saved(_link_smaller(_link_larger(links)), "links")
        after = _content(links)
        if after == before:
            break
        before = after
    return links


def _content(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("component", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.join(lowest.hint("merge"), "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "low").alias("component"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("component").alias("low"))
    lower = links.join(lowest.hint("merge"), "node").where("component > low").select("component", "low")
    return lower.union(lowest).toDF("node", "component").distinct()
