"""Cuts whole texts where a byte-level tokenizer does, and remembers what each piece encodes to.

A byte-level vocabulary merges only within pieces: a run of letters, of numbers, of other signs or
of white space, each with the blank before it.  Pieces are cut and hashed with a few numpy
operations per character; only pieces not met before are given to the tokenizer.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np

from civiq.llm.words import mix

#: Characters handled at once; a longer text is handled alone.
_CHUNK = 1 << 19

_SPACE, _LETTER, _OTHER, _NUMBER, _UNKNOWN, _BREAK = range(6)
#: Code points from here on are rare enough to be left to the tokenizer.
_TOP = 0x32400
_BLANKS = {9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
_KINDS = {"L": _LETTER, "N": _NUMBER}


class _Tables:
    kind = value = powers = np.empty(0, np.uint64)

    @classmethod
    def load(cls) -> None:
        categories = [unicodedata.category(chr(c)) for c in range(_TOP)]
        cls.kind = np.array([_UNKNOWN if c == "Cn" else _KINDS.get(c[0], _OTHER) for c in categories] + [_UNKNOWN], np.uint8)
        cls.kind[sorted(_BLANKS)] = _SPACE
        cls.value = mix(np.arange(1, _TOP + 2, dtype=np.uint64))

    @classmethod
    def upto(cls, n: int) -> np.ndarray:
        if len(cls.powers) < n:
            cls.powers = np.full(max(n, 1 << 12), 0x9E3779B97F4A7C15, np.uint64)
            cls.powers[0] = 1
            cls.powers = np.cumprod(cls.powers, dtype=np.uint64)
        return cls.powers


class Pieces:
    """The pieces of some texts: ``start`` and ``end`` in ``joined``, ``hashes``, and the number of
    the first piece of each text (one more at the end).

    ``unknown`` marks texts with letters that the installed Unicode tables do not know; their
    pieces may be cut wrongly, so they are for the tokenizer to encode as a whole.
    """

    def __init__(self, texts: list[str]):
        if not len(_Tables.kind):
            _Tables.load()
        self.joined = "\n" + "\n".join(texts) + "\n"
        code = np.minimum(np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32), _TOP)
        kind = _Tables.kind[code]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        kind[bounds] = _BREAK

        opens = np.empty(len(kind), bool)
        opens[0], opens[1:] = True, kind[1:] != kind[:-1]
        # of several blanks before a word, the last one stands alone, or with the word if it is a space
        last = np.flatnonzero((kind[:-1] == _SPACE) & opens[1:] & (kind[1:] != _BREAK))
        opens[last] = True
        opens[last[code[last] == 32] + 1] = False
        self._contract(code, kind, opens)
        opens[bounds] = True

        at = np.flatnonzero(opens)
        piece = kind[at] != _BREAK
        self.start, self.end = at[piece], np.append(at[1:], len(kind))[piece]
        self.first = np.searchsorted(self.start, bounds)
        size = np.diff(np.append(at, len(kind)))
        within = np.arange(len(kind)) - np.repeat(at, size)
        value = _Tables.value[code] * _Tables.upto(int(size.max()))[within]
        sums = np.add.reduceat(value, at)[piece]
        self.hashes = mix(sums + (self.end - self.start).astype(np.uint64)) | np.uint64(1)
        self.unknown = np.add.reduceat(kind == _UNKNOWN, bounds)[:-1] > 0

    @staticmethod
    def _contract(code: np.ndarray, kind: np.ndarray, opens: np.ndarray) -> None:
        """Cuts after 's, 't, 'm, 'd, 're, 've and 'll, where no space stands before them."""
        mark = np.flatnonzero((code[:-1] == ord("'")) & opens[:-1] & (kind[1:] == _LETTER))
        one, two = code[mark + 1], code[np.minimum(mark + 2, len(code) - 1)]
        length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for pair in ("re", "ve", "ll"):
            length[(one == ord(pair[0])) & (two == ord(pair[1]))] = 2
        mark, length = mark[length > 0], length[length > 0]
        opens[mark + 1] = False
        after = mark + 1 + length
        opens[after[kind[after] == _LETTER]] = True

    def text(self, piece: int) -> str:
        return self.joined[self.start[piece]: self.end[piece]]


def chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Position of the first text, and runs of texts of about half a million characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > _CHUNK:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


class Remembered:
    """A table of fixed size from hashes to numbers; a new entry takes the place of an older one."""

    def __init__(self, slots: int):
        self.keys, self.values = np.zeros(slots, np.uint64), np.zeros(slots, np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(20)) % np.uint64(len(self.keys))).astype(np.int64)

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        slots = self._slots(hashes)
        self.keys[slots], self.values[slots] = hashes, values

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered numbers, and which of them are right."""
        slots = self._slots(hashes)
        return self.values[slots], self.keys[slots] == hashes


def look_up(hashes: np.ndarray, tables: list[Remembered], encode: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The number of each hash, from the first table that has it; ``encode`` gives those of the
    rest by their positions, once for each distinct one, and the last table remembers them."""
    values, open_ = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
    for table in tables:
        found, right = table.find(hashes[open_])
        values[open_[right]] = found[right]
        open_ = open_[~right]
    if len(open_):
        distinct, first, same = np.unique(hashes[open_], return_index=True, return_inverse=True)
        new = encode(open_[first])
        values[open_] = new[same]
        tables[-1].put(distinct, new)
    return values
