"""A bounded in-task table from space-separated units of text to their token ids.

Byte-level BPE splits a text before every space that a non-space character
follows, so such units encode independently of their neighbours. Encoding each
distinct unit once and looking up the rest gives the ids of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

BEFORE_WORD = re.compile(r" (?=\S)")


class UnitTable(dict):
    """Maps units to row numbers; a text's first unit is keyed as a one-element tuple.

    ``encode`` takes a list of strings and returns (flat ids, ids per string).
    The table is emptied between calls once it holds ``limit`` units.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 700_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list = []
        self.ids = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.counts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def __missing__(self, unit) -> int:
        if isinstance(unit, str) and not unit[:1].strip():
            return -1  # the space before it belongs to a run of white space
        row = self[unit] = len(self)
        self.new.append(unit)
        return row

    def _rows(self, text: str) -> list[int]:
        for split in (lambda: text.split(" "), lambda: BEFORE_WORD.split(text)):
            units: list = split()
            units[0] = (units[0],)
            rows = list(map(self.__getitem__, units))
            if -1 not in rows:
                break
        return rows

    def _encode_new(self) -> None:
        ids, counts = self.encode([u[0] if isinstance(u, tuple) else " " + u for u in self.new])
        first, last = len(self) - len(self.new), len(self)
        if last > len(self.starts):
            self.starts = np.resize(self.starts, last * 2)
            self.counts = np.resize(self.counts, last * 2)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, (self.used + len(ids)) * 3 // 2)
        self.counts[first:last] = counts
        self.starts[first:last] = self.used + np.cumsum(counts) - counts
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.new = []

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The flat ids of all texts, and the end of each text's ids."""
        if len(self) > self.limit:
            self._reset()
        rows: list[int] = []
        ends = []
        for text in texts:
            rows += self._rows(text)
            ends.append(len(rows))
        if self.new:
            self._encode_new()
        at = np.array(rows, np.int64)
        counts = self.counts[at]
        total = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[at] - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]
        return ids, total[np.array(ends, np.int64) - 1] if texts else np.zeros(0, np.int64)
