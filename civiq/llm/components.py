"""Connected components of a link table, computed with Spark joins.

Every task first reduces the links it holds to a forest (one row per node), so a group of
millions of linked rows enters the shuffles as stars, not as chains or cliques.  Alternating
large-star and small-star steps then join the forests; the table of links is checkpointed
after each round, so lineage stays short and lost executors cost one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.session import shared_dir

#: Links held in a task before they are reduced to a forest.
_CHUNK = 1_000_000


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by (a[i], b[i]), the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new[new], new):
            new = new[new]
        root = new
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    root = local_roots(len(nodes), ends[: len(u)], ends[len(u):])
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    u = v = np.empty(0, np.int64)
    for batch in batches:
        u = np.concatenate([u, batch["u"].to_numpy(np.int64)])
        v = np.concatenate([v, batch["v"].to_numpy(np.int64)])
        if len(u) > _CHUNK:
            u, v = _forest(u, v)
            if len(u) > _CHUNK // 2:  # a forest that stays large is passed on as it is
                yield pd.DataFrame({"u": u, "v": v})
                u = v = np.empty(0, np.int64)
    u, v = _forest(u, v)
    yield pd.DataFrame({"u": u, "v": v})


def connected_components(links: DataFrame, forests: bool = True) -> DataFrame:
    """``(id, component)`` for every node of ``links``.

    ``links`` has two integer columns; their order and repeated or reversed rows do not
    matter.  ``component`` is the smallest id a node reaches.  Rows with a null are no links;
    a row that links a node with itself only lists that node's component if others link it.
    Without ``forests`` the links are not reduced in Python first, and only joins are used.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = (links.select(F.col(a).cast("bigint").alias("u"), F.col(b).cast("bigint").alias("v"))
             .filter("u <> v"))
    if forests:
        edges = edges.mapInPandas(_forests, "u bigint, v bigint")
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(lowest, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u <> v").distinct().checkpoint())
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
