"""Near-duplicate vectors through an index of pivot permutations.

A bounded sample of the vectors serves as reference points (pivots).  Each vector is described
by the ordered list of its nearest pivots and filed under each of them.  Vectors in one list
that share enough pivots are candidates, and their cosine in double precision decides.  A long
list is cut into blocks, and every pair of blocks is a task group of its own, so no list, however
long, has to fit one task and no candidate is dropped.  Only counts and a forest of links leave
a task, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.components import connected_components, local_roots
from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Most pivots; they are sent to every executor, so this bounds that broadcast.
MAX_PIVOTS = 8192
#: Vectors compared at once; longer lists are cut into blocks of about this size.
BLOCK = 1024


def _unit(vectors) -> np.ndarray:
    m = np.array([np.asarray(v, np.float64) for v in vectors])
    scale = np.abs(m).max(axis=1, keepdims=True)  # squares of very large or small parts stay finite
    m /= scale
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _describe(pivots: dict[int, np.ndarray], nearest: int):
    """Adds each vector's ordered nearest pivots."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                near = np.argsort(-(_unit(rows["embedding"]) @ pivots[size].T), axis=1, kind="stable")
                yield rows.assign(near=list(near[:, :nearest].astype(np.int32)))
    return describe


def _compare(threshold: float, shared: int):
    """Links within one pair of blocks of one pivot's list."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, first, second = key[-3:]
        left = np.flatnonzero(rows["block"].to_numpy() == first)
        right = left if first == second else np.flatnonzero(rows["block"].to_numpy() == second)
        unit, near = _unit(rows["embedding"]), np.stack(rows["near"])
        used, near = np.unique(near, return_inverse=True)
        has = np.zeros((len(rows), len(used)), np.float32)
        np.put_along_axis(has, near.reshape(len(rows), -1), 1, axis=1)
        lower = has[:, used < pivot]
        # a pair is compared in the list of the lowest pivot that both have
        link = (has[left] @ has[right].T >= shared) & (lower[left] @ lower[right].T == 0)
        link &= unit[left] @ unit[right].T >= threshold
        if first == second:
            np.fill_diagonal(link, False)
        copies = rows["copies"].to_numpy(np.int64)
        n = np.zeros(len(rows), np.int64)
        np.add.at(n, left, link @ copies[right])
        if first != second:
            np.add.at(n, right, copies[left] @ link)
        a, b = np.nonzero(link)
        ids = rows["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        root = local_roots(len(ids), place[left[a]], place[right[b]])[place]
        out = pd.DataFrame({"id": ids, "root": ids[order][root], "n": n})
        return out[out["n"] > 0]
    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.93, nearest: int = 6,
                           shared: int = 2) -> DataFrame:
    """Per row of ``vectors``: ``(id_col, n_links, component_id, kept)``.

    Two vectors link when their labels are equal and their cosine is at least ``threshold``.
    A row links with nothing if its label or vector is null, or if the vector is empty, zero or
    holds a null or a component that is not finite; vectors of different lengths never link.
    Exact copies (ties included) are compared once and counted in ``n_links`` each.  A null id
    keeps its row, without a component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("embedding"),
                          F.col(label_col).alias("label"))
    sound = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.expr(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(embedding, x -> x <> 0)"))
    distinct = (sound.groupBy("label", "embedding").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                .withColumnRenamed("rep", "id").checkpoint())

    # as many pivots as the square root of the rows keep the lists as short as that
    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("embedding")).count().collect()}
    pivots = {}
    for size, count in sizes.items():
        wanted = min(MAX_PIVOTS, max(nearest, math.isqrt(count)))
        sample = (distinct.filter(F.size("embedding") == size).orderBy(F.xxhash64("id"), "id", F.xxhash64("label"))
                  .limit(wanted).select("embedding").collect())
        pivots[size] = _unit([r[0] for r in sample])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    described = distinct.mapInPandas(
        _describe(pivots, nearest), ", ".join(f"{c} {k}" for c, k in kinds.items()) + ", near array<int>").checkpoint()
    filed = described.withColumn("size", F.size("embedding")).withColumn("pivot", F.explode("near"))
    lists = ["label", "size", "pivot"]
    blocks = filed.groupBy(*lists).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter(
        "blocks > 0")
    pairs = (filed.join(blocks, lists)
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    links = (pairs.groupBy(*lists, "first", "second")
             .applyInPandas(_compare(threshold, shared), "id bigint, root bigint, n bigint").checkpoint())

    found = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("id", "root"))
    known = (distinct.join(found, "id", "left").join(groups, "id", "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    keyed = known.select(F.xxhash64("label", "embedding").alias("h"), F.struct("label", "embedding").alias("k"),
                         "n_links", "component_id")
    linked = sound.select("id", F.xxhash64("label", "embedding").alias("h"), F.struct("label", "embedding").alias("k"))
    named = linked.join(keyed, ["h", "k"]).select("id", "n_links", "component_id")
    alone = rows.join(sound.select("id").distinct(), "id", "left_anti").select(
        "id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return named.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
