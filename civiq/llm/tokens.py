"""Token counts of whole texts under a byte-level vocabulary, without shuffling a piece of text.

Lengths in tokens come from two tiers.  A compact table of the pieces that are frequent in a small
sample goes to every executor; each Python worker keeps a second table of the pieces it had to
encode itself.  The tables only save work: a piece in neither is encoded, so counts are exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.pretokens import Pieces, Remembered, chunks, look_up
from civiq.sources.tables import read_table

#: Texts that the table of frequent pieces is learned from, and the longest of them in bytes.
SAMPLE, SAMPLE_BYTES = 1_000, 20_000
#: Slots of the table of frequent pieces, and of the one that a worker fills.
FREQUENT, OWN = 1 << 15, 1 << 20


class Counter:
    """Counts tokens as the tokenizer's own ``encode`` does; special strings in a text are one token."""

    def __init__(self, path: str, frequent: Remembered):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.tables = [frequent, Remembered(OWN)]

    def lengths(self, texts: list[str]) -> np.ndarray:
        return np.array([len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        total = np.zeros(len(texts), np.int64)
        for start, part in chunks(texts):
            pieces = Pieces(part)
            lengths = look_up(pieces.hashes, self.tables, lambda at: self.lengths([pieces.text(i) for i in at]))
            sums = np.concatenate([[0], np.cumsum(lengths)])
            total[start: start + len(part)] = sums[pieces.first[1:]] - sums[pieces.first[:-1]]
            whole = [i for i, text in enumerate(part) if pieces.unknown[i] or self.special.search(text)]
            if whole:
                total[start + np.array(whole)] = self.lengths([part[i] for i in whole])
        return total


def frequent_lengths(texts: list[str], path: str) -> Remembered:
    """A table of the pieces that occur more than once in ``texts``, the most frequent ones first."""
    counter, table = Counter(path, Remembered(1)), Remembered(FREQUENT)
    for _, part in chunks(texts):
        pieces = Pieces(part)
        hashes, first, n = np.unique(pieces.hashes, return_index=True, return_counts=True)
        order = np.argsort(n, kind="stable")  # later entries take the places of earlier ones
        order = order[n[order] > 1]
        table.put(hashes[order], counter.lengths([pieces.text(i) for i in first[order]]))
    return table


_COUNTERS: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text.

    ``vocabulary`` is the path of a byte-level tokenizer's file that every executor can read.  Null
    and empty texts have none.  Rows are counted each for itself, so repeated rows, null ids and
    further columns are kept as they are; a column named ``count_col`` is replaced.
    """
    spark, text = docs.sparkSession, F.col(text_col).cast("string")
    sample = docs.select(text.alias("text")).filter(F.octet_length("text") <= SAMPLE_BYTES).take(SAMPLE)
    frequent = spark.sparkContext.broadcast(frequent_lengths([r["text"] for r in sample], vocabulary))

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if vocabulary not in _COUNTERS:
            _COUNTERS[vocabulary] = Counter(vocabulary, frequent.value)
        for batch in batches:
            yield pd.Series(_COUNTERS[vocabulary].count([t or "" for t in batch]))

    return docs.withColumn(count_col, F.pandas_udf(counted, "bigint")(text))


def byte_vocabulary() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Per row of ``documents``: ``(doc_id, n_bytes, n_tokens, over_limit)``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return count_tokens(docs, byte_vocabulary()).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
