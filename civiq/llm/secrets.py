"""Secrets in texts: known patterns, and strings that follow the format of known credentials.

Credentials found by the patterns are the labelled examples.  For each kind, and for other long
strings with digits, a probabilistic automaton is inferred from a prefix tree by merging states
whose frequencies are compatible.  A string is reported when a credential automaton finds it
likelier than the automaton of other strings does.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Most distinct examples of each kind that an automaton is inferred from, picked by hash.
EXAMPLES = 1000
#: Signs of an example that an automaton learns from; strings are scored whole, however long.
DEPTH = 128
KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
#: Other strings worth scoring: 16 or more signs of the usual encodings, a digit among them.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
_SIGNS = str.maketrans({**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdef", "f"),
                        **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "Z")})
_SPAN = "array<struct<kind string, start int, end int, value string>>"


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, credential)`` of all pattern matches, in code points."""
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        base, other = [], []
        for text in batch["text"]:
            known = known_secrets(text or "")
            base.append(known)
            other.append([("format", *m.span(), m[0]) for m in _STRING.finditer(text or "")
                          if not any(s < m.end() and m.start() < e for _, s, e, _ in known)])
        yield pd.DataFrame({"id": batch["id"], "base": base, "other": other})


class Automaton:
    """A probabilistic automaton over signs' classes, inferred by merging prefix-tree states.

    The tree is ``DEPTH`` signs deep; an example that goes on beyond it has no end there.
    """

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            state = 0
            for sign in example[:DEPTH].translate(_SIGNS):
                if sign not in self.next[state]:
                    self.next[state][sign] = len(self.next)
                    self.next.append({})
                    self.taken.append({})
                    self.ends.append(0)
                self.taken[state][sign] = self.taken[state].get(sign, 0) + 1
                state = self.next[state][sign]
            self.ends[state] += len(example) <= DEPTH
        self.slack = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge()

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(self.taken[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states and all that follow them agree within Hoeffding's bound."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            bound = self.slack * (n ** -0.5 + m ** -0.5)
            if bound < 1:  # else even opposite frequencies agree
                if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                    return False
                for sign in self.taken[a].keys() | self.taken[b].keys():
                    if abs(self.taken[a].get(sign, 0) / n - self.taken[b].get(sign, 0) / m) > bound:
                        return False
                todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to ``into``."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.ends[into] += self.ends[state]
            for sign, count in self.taken[state].items():
                self.taken[into][sign] = self.taken[into].get(sign, 0) + count
                if sign in self.next[into]:
                    todo.append((self.next[into][sign], self.next[state][sign]))
                else:
                    self.next[into][sign] = self.next[state][sign]

    def _merge(self) -> None:
        kept = [0]
        while True:
            edge = next(((k, sign, to) for k in kept for sign, to in self.next[k].items() if to not in kept), None)
            if edge is None:
                break
            state, sign, tree = edge
            like = next((k for k in kept if self._compatible(k, tree)), None)
            if like is None:
                kept.append(tree)
            else:
                self.next[state][sign] = like
                self._fold(like, tree)
        # nothing leads back into the tree, so only the states kept are held and sent to tasks
        number = {state: i for i, state in enumerate(kept)}
        self.next = [{sign: number[to] for sign, to in self.next[k].items()} for k in kept]
        self.taken, self.ends = [self.taken[k] for k in kept], [self.ends[k] for k in kept]

    def score(self, text: str) -> float:
        """Log-likelihood of a string's format; signs never seen in a state stay possible."""
        state, total = 0, 0.0
        for sign in text.translate(_SIGNS):
            seen = self.taken[state].get(sign, 0) if state is not None else 0
            total += math.log((seen + 0.01) / (self._visits(state) + 1)) if state is not None else math.log(0.01)
            state = self.next[state].get(sign) if state is not None else None
        return total + (math.log((self.ends[state] + 0.01) / (self._visits(state) + 1)) if state is not None else math.log(0.01))


def _report(credentials: list[Automaton], others: Automaton | None):
    known: dict[str, bool] = {}

    def scored(text: str) -> bool:
        return max(a.score(text) for a in credentials) > (others.score(text) if others else 0)

    def likely(text: str) -> bool:
        if len(text) > DEPTH:  # long strings would fill the memory and hardly return
            return scored(text)
        if text not in known:
            if len(known) > 100_000:
                known.clear()
            known[text] = scored(text)
        return known[text]

    def listed(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, base, other in batch.itertuples(index=False):
                base = [(s["kind"], s["start"], s["end"]) for s in base]
                added = [(s["kind"], s["start"], s["end"]) for s in other if credentials and likely(s["value"])]
                kinds = [s[0] for s in base]
                spans = sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append((doc, *(kinds.count(k) for k in KINDS[:3]), hashlib.sha256(listed(base).encode()).hexdigest(),
                             listed(spans)))
            yield pd.DataFrame(rows, columns=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return report


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(id_col, n_assign, n_access, n_hex, base_sha256, spans)``.

    ``spans`` lists ``kind:start:end`` of pattern matches and of strings with a credential's
    format (kind ``format``); ``base_sha256`` is the digest of the pattern matches' list.  A null
    or empty text has none.  Null ids and repeated rows are reported as they are; other columns
    are ignored.  Without any pattern match there is nothing to learn formats from.
    """
    shared_dir(docs.sparkSession)
    scanned = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
               .mapInPandas(_scan, f"id bigint, base {_SPAN}, other {_SPAN}").checkpoint())
    strings = (scanned.select(F.explode(F.concat("base", "other")).alias("s"))
               .groupBy("s.kind", "s.value").count())
    picked = (strings.withColumn("r", F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")))
              .filter(F.col("r") <= EXAMPLES).select("kind", F.substring("value", 1, DEPTH + 1).alias("value")).collect())
    examples = {k: [r["value"] for r in picked if r["kind"] == k] for k in KINDS}
    credentials = [Automaton(examples[k]) for k in KINDS[:3] if examples[k]]
    others = Automaton(examples["format"]) if examples["format"] else None
    return scanned.mapInPandas(_report(credentials, others), "id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                               "base_sha256 string, spans string").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return find_secrets(read_table(spark, data_dir, "documents"))
