"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored: the network predicts a word's class, and the corpus' counts give
the word within its class.  The most frequent words are classes of their own, the others share
the class of their ending.  Each task trains a copy of the network on its documents by truncated
backpropagation, with the state carried from window to window, and Spark averages the copies.
Word counts cover all training documents; rare words' counts are joined, not broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.labels import held_out
from civiq.llm.words import chunks
from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Most frequent words whose counts every task holds.
HEAD = 150_000
#: Classes in all, and those that are one word each.
CLASSES, SINGLE = 128, 48
HIDDEN, LANES, WINDOW = 24, 512, 16
#: Documents that the network starts on, before all tasks go on from there; one of each partition at least.
FIRST = 500
#: The token that ends a text; no word is empty.
END = b""
#: Marks after a word that are no part of its ending.
PUNCTUATION = b".,;:!?\"')"


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter[bytes] = Counter()
    for batch in batches:
        for _, data in chunks(batch["text"]):
            seen[END] += len(data)
            seen.update(b" ".join(data).lower().split())
            if len(seen) > 500_000:
                yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
                seen.clear()
    yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})


def _frequent(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words, at most ``HEAD``, down to a count that no word is above and left out."""
    level = F.floor(F.log("n") * 20).cast("int")  # single counts at first, then 5 % wide
    left, least = HEAD, None
    for at, words in sorted(counts.groupBy(level).count().collect(), reverse=True):
        left -= words
        if left < 0:
            break
        least = at
    if least is None:
        return []
    return sorted(((bytes(w), n) for w, n in counts.filter(level >= least).collect()), key=lambda r: (-r[1], r[0]))


class Classes:
    """Class of every word: its own, or that of its last two bytes before punctuation."""

    def __init__(self, head: list[tuple[bytes, int]]):
        self.own = {w: i for i, (w, _) in enumerate(head[:SINGLE])}
        endings: Counter[bytes] = Counter()
        for word, n in head[SINGLE:]:
            endings[self._ending(word)] += n
        self.shared = {e: SINGLE + 1 + i for i, (e, _) in enumerate(endings.most_common(CLASSES - SINGLE - 1))}

    @staticmethod
    def _ending(word: bytes) -> bytes:
        return word.rstrip(PUNCTUATION)[-2:]

    def of(self, word: bytes) -> int:
        own = self.own.get(word)
        return self.shared.get(self._ending(word), SINGLE) if own is None else own


def _mass(classes: Classes):
    """Sum of the smoothed counts of each class."""
    def mass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES)
        for batch in batches:
            np.add.at(total, [classes.of(w) for w in batch["word"]], batch["n"].to_numpy() + 0.1)
        yield pd.DataFrame({"k": np.arange(CLASSES), "mass": total})
    return mass


class _Index(dict):
    """Place of a frequent word; for others, which have no class of their own, -1 - their class."""

    def __init__(self, words: dict[bytes, int], classes: Classes):
        super().__init__(words)
        self.endings = {ending: -1 - k for ending, k in classes.shared.items()}

    def __missing__(self, word: bytes) -> int:
        return self.endings.get(word.rstrip(PUNCTUATION)[-2:], -1 - SINGLE)


def _encode(head: list[tuple[bytes, int]], classes: Classes):
    """Per text: its classes, what frequent words add to the score, and its other words."""
    index = _Index({w: i for i, (w, _) in enumerate(head)}, classes)
    own = np.array([classes.of(w) for w, _ in head] or [0], np.int64)
    logs = np.log10(np.array([n for _, n in head] or [0]) + 0.1)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, data in chunks(batch["text"]):
                rows = []
                for text in data:
                    words = text.lower().split()
                    words.append(END)
                    at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
                    rare = at < 0
                    frequent = at[~rare]
                    kinds = np.where(rare, -1 - at, own[at])
                    rows.append((len(words), kinds.astype(np.uint8).tobytes(), len(frequent), logs[frequent].sum(),
                                 [words[i] for i in np.flatnonzero(rare).tolist()]))
                part = batch[["id", "held_out"]].iloc[start: start + len(data)].reset_index(drop=True)
                yield part.join(pd.DataFrame(rows, columns=["n_tokens", "classes", "known", "logs", "rare"]))
    return encode


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    out = np.exp(np.negative(x, out=x), out=x)
    out += 1
    return np.reciprocal(out, out=out)


_ONES = np.ones(CLASSES, np.float32)


class Network:
    """Gated recurrent units over word classes, in numpy."""

    def __init__(self, weights: np.ndarray | None = None):
        h, k = HIDDEN, CLASSES
        shapes = {"enter": (k, 3 * h), "carry": (h, 3 * h), "leave": (h, k), "bias": (1, k)}
        size = sum(a * b for a, b in shapes.values())
        if weights is None:
            weights = np.random.default_rng(2023).normal(0, 0.1, size)
        self.weights, self.slope = weights.astype(np.float32), np.zeros(size, np.float32)
        self.mean, self.square, self.steps = np.zeros(size, np.float32), np.zeros(size, np.float32), 0
        at = 0
        for name, (a, b) in shapes.items():
            setattr(self, name, self.weights[at: at + a * b].reshape(a, b))
            setattr(self, f"d_{name}", self.slope[at: at + a * b].reshape(a, b))
            at += a * b

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after a token, and the gates that led to it."""
        h, entered = HIDDEN, self.enter[token]
        gates = _sigmoid(entered[:, : 2 * h] + state @ self.carry[:, : 2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(entered[:, 2 * h:] + (reset * state) @ self.carry[:, 2 * h:])
        return state + update * (new - state), update, reset, new

    def classes(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of the next class, their exponentials and the sums of these."""
        out = state @ self.leave
        out += self.bias
        np.clip(out, -80, 80, out=out)  # what single precision can take the exponential of
        odds = np.exp(out)
        return out, odds, odds @ _ONES

    def learn(self, tokens: np.ndarray, state: np.ndarray) -> np.ndarray:
        """One window of backpropagation; ``tokens`` are the lanes' inputs and, last, a target more."""
        h, passed = HIDDEN, []
        lanes, length = np.arange(len(tokens)), tokens.shape[1] - 1
        for t in range(length):
            before = state
            state, update, reset, new = self.step(before, tokens[:, t])
            passed.append((before, update, reset, new, state))
        self.slope[:] = 0
        back = np.zeros_like(state)
        entered = np.zeros((length, len(tokens), 3 * h), np.float32)
        for t in reversed(range(length)):
            before, update, reset, new, after = passed[t]
            _, error, total = self.classes(after)
            share = np.float32(1 / (len(tokens) * length))
            error *= (share / total)[:, None]
            error[lanes, tokens[:, t + 1]] -= share
            self.d_leave += after.T @ error
            self.d_bias += error.sum(axis=0)
            back += error @ self.leave.T
            to_new = back * update * (1 - new * new)
            to_reset = to_new @ self.carry[:, 2 * h:].T
            gates = np.hstack([back * (new - before) * update * (1 - update), to_reset * before * reset * (1 - reset)])
            self.d_carry[:, : 2 * h] += before.T @ gates
            self.d_carry[:, 2 * h:] += (reset * before).T @ to_new
            entered[t, :, : 2 * h], entered[t, :, 2 * h:] = gates, to_new
            back = back * (1 - update) + to_reset * reset + gates @ self.carry[:, : 2 * h].T
        used = tokens[:, :-1].T.ravel()
        order = np.argsort(used, kind="stable")
        which, first = np.unique(used[order], return_index=True)
        self.d_enter[which] = np.add.reduceat(entered.reshape(-1, 3 * h)[order], first, axis=0)
        self.steps += 1  # Adam
        self.mean += 0.1 * (self.slope - self.mean)
        self.square += 0.01 * (self.slope ** 2 - self.square)
        scale = np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        self.weights -= 0.01 * scale * self.mean / (np.sqrt(self.square) + 1e-8)
        return state

    def train(self, texts: list[np.ndarray], end: int) -> int:
        """Goes over all texts once, as parallel lanes of text after text."""
        stream = np.concatenate([[end], *texts]).astype(np.int64)
        lanes = max(1, min(LANES, len(stream) // (4 * WINDOW)))
        length = -(-(len(stream) - 1) // lanes)
        stream = np.append(stream, np.full(lanes * length + 1 - len(stream), end))
        state = np.zeros((lanes, HIDDEN), np.float32)
        rows = np.lib.stride_tricks.sliding_window_view(stream, length + 1)[::length]
        for at in range(0, length, WINDOW):
            state = self.learn(rows[:, at: at + WINDOW + 1], state)
        return len(stream)

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log-likelihood of each text's classes, all texts side by side."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat, start = np.concatenate([texts[i] for i in order]).astype(np.int64), np.cumsum(sizes) - sizes
        total, state, token = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), end)
        for t in range(sizes[0]):
            n = np.searchsorted(-sizes, -t)  # texts longer than t
            state = self.step(state[:n], token[:n])[0]
            token = flat[start[:n] + t]
            out, _, odds = self.classes(state)
            total[:n] += out[np.arange(n), token] - np.log(odds)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _trained(weights: np.ndarray, end: int):
    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, seen = Network(weights), 0
        for batch in batches:
            if len(batch):
                seen += network.train([np.frombuffer(c, np.uint8) for c in batch["classes"]], end)
        if seen:
            yield pd.DataFrame({"k": np.arange(len(network.weights)), "w": network.weights * float(seen), "seen": float(seen)})
    return trained


def _scored(weights: np.ndarray, end: int, mass: np.ndarray):
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, logs = Network(weights), np.log10(mass)
        for batch in batches:
            for at in range(0, len(batch), 5000):
                part = batch.iloc[at: at + 5000]
                texts = [np.frombuffer(c, np.uint8) for c in part["classes"]]
                within = np.array([logs[t].sum() for t in texts])
                yield pd.DataFrame({"row": part["row"], "kinds": network.score(texts, end) / np.log(10) - within})
    return scored


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10,
                    fold: int = 0) -> DataFrame:
    """Per row of ``docs``: ``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)``.

    Scores are log10 probabilities of the whole text with its end: ``base_score`` by smoothed word
    frequencies, ``score`` by the network.  Both learn from the rows outside the held-out fold; a
    null id is never held out.  Null and empty texts are their end alone.  Repeated rows count and
    are scored each; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("held_out", held_out("id", folds, fold))
    counts = (texts.filter("not held_out").select("text").mapInPandas(_counts, "word binary, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0").checkpoint())
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = _frequent(counts)
    classes = Classes(head)
    mass = np.full(CLASSES, 0.1)
    for k, m in counts.mapInPandas(_mass(classes), "k int, mass double").groupBy("k").sum("mass").collect():
        mass[k] += m

    encoded = texts.mapInPandas(_encode(head, classes), "id bigint, held_out boolean, n_tokens bigint, classes binary, "
                                "known bigint, logs double, rare array<binary>").checkpoint()
    encoded = encoded.withColumn("row", F.monotonically_increasing_id())
    learned, end = encoded.filter("not held_out").select("classes"), classes.of(END)

    def averaged(part: DataFrame, weights: np.ndarray) -> np.ndarray:
        rows = (part.mapInPandas(_trained(weights, end), "k int, w double, seen double").groupBy("k")
                .agg(F.sum("w") / F.sum("seen")).orderBy("k").collect())
        return np.array([r[1] for r in rows]) if rows else weights

    start = Network()
    start.bias[:] = np.log(mass / mass.sum())  # before it learns, it knows how frequent classes are
    # a row's number holds its place within its partition in the lower 33 bits
    place = F.col("row").bitwiseAND((1 << 33) - 1)
    first = encoded.filter(~F.col("held_out") & (place < -(-FIRST // max(1, encoded.rdd.getNumPartitions()))))
    weights = averaged(learned, averaged(first.select("classes").repartition(1), start.weights))

    # rare words' counts
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs")))
    kinds = encoded.select("row", "classes").mapInPandas(_scored(weights, end, mass), "row bigint, kinds double")
    whole = encoded.drop("classes", "rare").join(kinds, "row").join(rare, "row", "left")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return whole.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (distinct + 1)))).alias("base_score"),
        (logs + F.col("kinds")).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods of the ``documents`` table."""
    return score_documents(read_table(spark, data_dir, "documents"))
