"""Toxic texts, also where words are disguised.

Disguise is treated as a noisy channel: letters are replaced by look-alikes, repeated, or set
apart.  A Viterbi search over all readings of a suspicious stretch finds the one that a character
language model of the corpus holds likeliest.  Words of the restored text are then weighed by how
much more often labelled toxic texts use them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.labels import held_out, training_sample
from civiq.llm.words import chunks, mix, shingle_sets
from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "(": "c"}
_SWAPPED = re.compile(r"[a-z][0-9@$!|+(]+[a-z]|[a-z][0-9@$|+(]|[0-9@$|+(][a-z]")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<![a-z])[a-z](?:[ ._*-][a-z]){3,}(?![a-z])")
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 300_000
#: Most words that are weighed, those of the strongest evidence first; they are sent to every executor.
TELLING = 50_000
#: Character classes: a to z, any other letter, and whatever ends a word.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27
_SIZE = 28


def _trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(_SIZE ** 3, np.int64)
    for batch in batches:
        for _, data in chunks(batch["text"]):
            c = _CLASS[np.frombuffer(b"  " + b"  ".join(data) + b"  ", np.uint8)]
            total += np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"gram": seen, "n": total[seen]})


class Restorer:
    """Finds the likeliest plain reading of disguised words."""

    def __init__(self, trigrams: np.ndarray):
        counts = trigrams.reshape(_SIZE, _SIZE, _SIZE) + 0.1
        self.cost = -np.log(counts / counts.sum(axis=2, keepdims=True))

    @staticmethod
    def _code(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 27

    def read(self, signs: str) -> str:
        """Viterbi search; a state is the last two letters read."""
        paths = {("", ""): (0.0, "")}
        for i, sign in enumerate(signs):
            letters = LOOK_ALIKES.get(sign, sign if sign.isalpha() else "")
            again = i > 0 and signs[i - 1] == sign
            following: dict[tuple[str, str], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                options = [((b, x), cost + 0.1 + self.cost[self._code(a) if a else 0, self._code(b) if b else 0, self._code(x)],
                            text + x) for x in letters]
                if again or not letters:  # a repeated letter or a sign between letters may be left out
                    options.append(((a, b), cost + 0.5, text))
                for state, price, read in options:
                    if state not in following or price < following[state][0]:
                        following[state] = price, read
            paths = following
        ends = [(cost + self.cost[self._code(a) if a else 0, self._code(b) if b else 0, 0], text)
                for (a, b), (cost, text) in paths.items()]
        return min(ends)[1]

    def plain(self, token: str) -> set[str]:
        """The words of a token in lower case; of a disguised one, also the restored word."""
        words = set(_WORD.findall(token))
        if _SWAPPED.search(token) or _DRAWN_OUT.search(token):
            signs = token.strip(".,:;?!*#%&\"'-")
            words |= {self.read(signs), self.read(re.sub(r"(.)\1+", r"\1", signs))}
        return words


class Reader(dict):
    """Features by token: its words and their beginnings of four and five letters.  Given
    ``telling``, others are left out."""

    def __init__(self, restorer: Restorer, telling=None):
        super().__init__()
        self.restorer, self.telling = restorer, telling

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= _REMEMBERED:
            self.clear()
        words = self.restorer.plain(token)
        found = words | {w[:n] + "*" for w in words for n in (4, 5) if len(w) >= n}
        self[token] = out = tuple(found if self.telling is None else found & self.telling)
        return out

    def read(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        tokens = set(text.split())
        tokens.update(re.sub(r"[ ._*-]", "", m[0]) for m in _SPACED.finditer(text))
        return set().union(*map(self.__getitem__, tokens))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest shingle hashes under eight orders, by which copies of a text are known."""
    orders = mix(np.arange(1, 9, dtype=np.uint64))
    for batch in batches:
        for start, data in chunks(batch["text"]):
            least = [[int(mix(s ^ o).min().view(np.int64)) for o in orders] if len(s) else [] for s in shingle_sets(data)]
            yield pd.DataFrame({"id": batch["id"].iloc[start: start + len(data)], "least": least})


def _used(restorer: Restorer):
    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(restorer)
        for batch in batches:
            seen = Counter(), Counter()
            for label, text in zip(batch["label"], batch["text"]):
                seen[label].update(reader.read(text) | {""})
            yield pd.DataFrame([(f, label, n) for label in (0, 1) for f, n in seen[label].items()],
                               columns=["feature", "label", "n"])
    return used


def _scored(restorer: Restorer, weights: dict[str, float], start: float):
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(restorer, weights.keys())
        for batch in batches:
            total = [start + sum(weights[f] for f in reader.read(t)) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "score": 1 / (1 + np.exp(-np.clip(np.array(total, float), -30, 30)))})
    return scored


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", folds: int = 5, fold: int = 0) -> DataFrame:
    """Per row of ``docs``: ``(id_col, held_out, score, predicted)``, the score from 0 to 1.

    The character model covers all texts; word weights come from up to ``labels.SAMPLE`` labelled
    rows outside the held-out fold.  A word counts only if chance would hardly make any word of
    the sample so frequent among toxic texts.  Null and empty texts get the score of a text
    without such words; if no text is labelled, every score is a third, so nothing counts as
    toxic.  Repeated rows are scored each; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = np.zeros(_SIZE ** 3)
    for gram, n in texts.select("text").mapInPandas(_trigrams, "gram int, n bigint").groupBy("gram").sum("n").collect():
        counts[gram] = n
    restorer = Restorer(counts)

    sample = {r["id"]: r["label"] for r in training_sample(labels, id_col, label_col, folds, fold).collect()}

    def labelled() -> DataFrame:
        # only these texts are sent to Python, as most tables hold far more texts than the sample
        return texts.join(F.broadcast(docs.sparkSession.createDataFrame(list(sample.items()), "id bigint, label int")), "id")

    # copies of one toxic text would make all its words look toxic, so each text counts once
    seen: set[int] = set()
    toxic_texts = labelled().filter("label = 1").select("id", "text")
    for doc, least in sorted(toxic_texts.mapInPandas(_sketches, "id bigint, least array<bigint>").collect()):
        if not seen.isdisjoint(least):
            sample.pop(doc, None)
        seen.update(least)
    used = (labelled().select("label", "text").mapInPandas(_used(restorer), "feature string, label int, n bigint").groupBy("feature")
            .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("n")).checkpoint())
    whole = used.filter("feature = ''").first()
    toxic, clean = (whole["toxic"], whole["n"] - whole["toxic"]) if whole else (0, 0)
    share = (toxic + 1) / (toxic + clean + 3)  # a third if nothing is labelled
    # Chernoff's bound on the chance of such a count, for as many words as there are
    rate = F.col("toxic") / F.col("n")
    surprise = F.col("n") * (rate * F.log(rate / share) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0))
    # a beginning shared with other words must be all but certain
    least_rate = F.when(F.col("feature").endswith("*"), 0.95).otherwise(0.5)
    telling = (used.filter((F.col("feature") != "") & (rate > least_rate) & (surprise > math.log(max(1, used.count())) + 1))
               .orderBy(F.desc(surprise), "feature").limit(TELLING).collect())
    weights = {r["feature"]: math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["n"] - r["toxic"] + 0.5) / (clean + 1))
               for r in telling}
    return (texts.mapInPandas(_scored(restorer, weights, math.log(share / (1 - share))), "id bigint, score double")
            .select(F.col("id").alias(id_col), held_out("id", folds, fold).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
