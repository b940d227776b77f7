"""Documents whose word-shingle sets overlap: an exact Jaccard join that skips along set relations.

1. Equal sets are joined as one.
2. Candidate groups.  Sets that can link share one of their rarest shingles.  Longer documents
   look only at shingles whose hash falls in a fixed share of all values; the number of rare
   shingles filed is raised by over five standard deviations to make up for that, so a pair is
   missed with a chance below one in a million.  Filed neighbours connect into groups, and every
   link lies inside a group.  Samples also let documents meet that share only common passages;
   where these chain many together, all shingles are looked at, which parts them again.
3. Each group's sets are compared through index lists ordered by set size, in which all
   positions outside the sizes that can link are skipped.  A set that links with one already
   answered starts from that set's overlaps and only adds and subtracts the lists of the
   shingles in which the two differ.
4. Only a forest of links leaves a task; large groups are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq.llm.components import connected_components
from civiq.llm.joins import counted
from civiq.llm.words import chunks, mix, shingle_sets
from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Least number of shingles from which a share of them is filed instead of all.
SAMPLED_FROM = 64
#: Groups of more sets are formed again from all shingles.
LARGE = 256
#: Most sets, and about the most shingles, in a block of a group.
BLOCK = 4096
BLOCK_SHINGLES = 1_000_000
DESCRIBED = "id bigint, n bigint, f1 bigint, f2 bigint, levels array<struct<quota int, keys array<bigint>>>"


def _levels(n: int, percent: int) -> set[int]:
    """Sampling levels (1 of 2^level shingles) at which a set of ``n`` can meet its partners.
    A pair meets at the level of its larger set."""
    level = lambda size: max(0, (max(1, size) - 1) // SAMPLED_FROM).bit_length()
    return set(range(level(n), level(n * 100 // percent) + 1))


def _filed(percent: int, sampled: bool = True):
    """Per document: set size, fingerprint and the sampled shingles, or all, with the number to file."""
    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for start, data in chunks(batch["text"]):
                rows = []
                for doc, found in zip(ids[start:], shingle_sets(data)):
                    n = len(found)
                    levels = [] if sampled else [(n * (100 - percent) // 100 + 1, found.view(np.int64))]
                    for level in _levels(n, percent) if n and sampled else ():
                        keys = found[(found >> np.uint64(40)) % np.uint64(1 << level) == 0]
                        missing = n * (100 - percent) / 100 / (1 << level)
                        quota = int(missing) + 1 if level == 0 else int(missing + 5 * missing ** 0.5 + 6)
                        levels.append((quota, mix(keys + np.uint64(level)).view(np.int64)))
                    both = found.sum(dtype=np.uint64), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                    rows.append((doc, n, *(int(x.view(np.int64)) for x in both), levels))
                yield pd.DataFrame(rows, columns=["id", "n", "f1", "f2", "levels"])
    return filed


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, data in chunks(batch["text"]):
            part = batch.iloc[start: start + len(data)].drop(columns="text")
            yield part.assign(shingles=[s.tobytes() for s in shingle_sets(data)])


class _Lists:
    """Index lists of some sets, each list in order of set size."""

    def __init__(self, sets: list[np.ndarray], vocabulary: int):
        self.n = len(sets)
        place = np.repeat(np.arange(self.n), [len(s) for s in sets])
        self.keys = np.sort(np.concatenate(sets).astype(np.int64) * self.n + place)
        self.place = (self.keys % self.n).astype(np.int32)

    def counts(self, shingles: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``shingles`` each set has; positions outside low..high are skipped."""
        at = shingles.astype(np.int64) * self.n
        start, end = np.searchsorted(self.keys, at + low), np.searchsorted(self.keys, at + high)
        size = end - start
        where = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        return np.bincount(self.place[where], minlength=self.n)


def linked_sets(sets: list[np.ndarray], second: np.ndarray | None, percent: int) -> np.ndarray:
    """For sets in order of size, a label that is equal for sets joined by links.

    Without ``second`` all sets are compared; with it, those it marks only with the others.
    """
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(flat, np.cumsum(sizes)[:-1])
    index = np.arange(len(sets)) if second is None else np.flatnonzero(second)
    asked = index if second is None else np.flatnonzero(~second)
    lists, within = _Lists([sets[i] for i in index], len(values)), sizes[index]
    label = np.arange(len(sets))
    answered: dict[int, tuple[np.ndarray, int, int]] = {}
    similar: dict[int, int] = {}
    to_place = {int(i): k for k, i in enumerate(index)}
    for q in asked.tolist():
        n = int(sizes[q])
        low = int(np.searchsorted(within, -(-n * percent // 100)))
        high = int(np.searchsorted(within, n * 100 // percent, side="right"))
        base = answered.get(similar.get(q, -1))
        if base and base[1] <= low and base[2] >= high:
            old, new = sets[similar[q]], sets[q]
            gone, come = np.setdiff1d(old, new, True), np.setdiff1d(new, old, True)
            overlap = base[0] + lists.counts(come, low, high) - lists.counts(gone, low, high)
            reach = low, high
        else:  # answered a little wider, so that similar sets can start from here
            reach = (int(np.searchsorted(within, n * percent // 100 * percent // 100)),
                     int(np.searchsorted(within, n * 100 // percent * 100 // percent + 2, side="right")))
            overlap = lists.counts(sets[q], *reach)
        hit = low + np.flatnonzero(100 * overlap[low:high] >= percent * (n + within[low:high] - overlap[low:high]))
        partners = index[hit]
        if second is None:
            later = [p for p in partners.tolist() if p > q and p not in similar]
            if later:
                answered[q] = overlap, *reach
                similar.update(dict.fromkeys(later, q))
        joined = np.unique(np.append(label[partners], label[q]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label


def _compare(percent: int):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        order = np.argsort([len(s) for s in sets], kind="stable")
        second = None if key[1] == key[2] else (rows["block"].to_numpy() == key[2])[order]
        label = linked_sets([sets[i] for i in order], second, percent)
        ids = rows["id"].to_numpy()[order]
        out = pd.DataFrame({"a": ids, "b": ids[label]})
        return out[out["a"] != out["b"]]
    return compare


def _neighbours(described: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents next to each other among those that file a shingle."""
    filed = (described.select("id", "n", F.posexplode("levels").alias("level", "l"))
             .select("id", "n", "level", "l.quota", F.size("l.keys").alias("sampled"), F.explode("l.keys").alias("key")))
    # shingles of one document only are the rarest; they count, but nobody shares them
    shared = filed.withColumn("df", F.count("*").over(Window.partitionBy("key"))).filter("df > 1")
    of_doc = Window.partitionBy("id", "level")
    rare = (shared.withColumn("alone", F.col("sampled") - F.count("*").over(of_doc))
            .withColumn("rank", F.row_number().over(of_doc.orderBy("df", "key")))
            .filter("alone + rank <= quota"))
    before = Window.partitionBy("key").orderBy("n", "id")
    return (rare.select("id", F.lag("id").over(before).alias("other"), "n", F.lag("n").over(before).alias("m"))
            .filter(F.col("m") * 100 >= F.col("n") * percent).select("id", "other"))


def _groups(docs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """``(id, grp)`` of the documents that may link with another; links lie inside groups."""
    groups = connected_components(_neighbours(distinct, percent)).withColumnRenamed("component", "grp")
    large = groups.groupBy("grp").count().filter(F.col("count") > LARGE).select("grp").checkpoint()
    if large.isEmpty():
        return groups
    whole = (docs.join(counted(groups.join(large, "grp", "left_semi").select("id")), "id", "left_semi").dropDuplicates(["id"])
             .mapInPandas(_filed(percent, sampled=False), DESCRIBED))
    parted = connected_components(_neighbours(whole, percent)).withColumnRenamed("component", "grp")
    return groups.join(large, "grp", "left_anti").select("id", "grp").union(parted)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``(id_col, n_shingles, component_id)``.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of at
    least ``percent``/100; ``component_id`` is the smallest id reachable by links.  A null, empty
    or blank text has no shingles and links with nothing; one with under five words is one
    shingle.  Exact copies link.  Rows that repeat an id are returned each; a null id links with
    nothing and has no component.  Other columns are ignored.  Shingles are compared by 64-bit hash.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = docs.mapInPandas(_filed(percent), DESCRIBED).checkpoint()
    prints = described.filter("n > 0 and id is not null").groupBy("n", "f1", "f2").agg(F.min("id").alias("rep"))

    distinct = described.join(prints.select(F.col("rep").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    groups = _groups(docs, distinct, percent).join(distinct.select("id", "n"), "id").checkpoint()

    blocks = groups.groupBy("grp").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = groups.join(blocks, "grp").drop("n").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).checkpoint()
    sets = docs.join(counted(placed), "id").dropDuplicates(["id"]).mapInPandas(
        _sets, "id bigint, grp bigint, blocks int, block int, shingles binary")
    pairs = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    links = pairs.groupBy("grp", "first", "second").applyInPandas(_compare(percent), "a bigint, b bigint")

    classes = connected_components(links)
    named = (prints.join(classes, prints["rep"] == classes["id"], "left")
             .select("n", "f1", "f2", F.coalesce("component", "rep").alias("component")))
    return (described.drop("levels").join(named, ["n", "f1", "f2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
