"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows a classifier is fitted on, picked by a hash of their id.
SAMPLE = 20_000


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept for evaluation, by CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(labels: DataFrame, id_col: str, label_col: str, folds: int, fold: int) -> DataFrame:
    """At most ``SAMPLE`` rows ``(id, label)`` outside the held-out fold, with a label of 0 or 1.

    An id with several labels counts once, with the largest.
    """
    return (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(id_col, folds, fold))
            .groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.max(label_col).cast("int").alias("label"))
            .orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
