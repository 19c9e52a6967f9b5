"""A run-length compressed index of byte strings, for finding what they repeat.

The Burrows-Wheeler transform lists the byte before each suffix, in the order of the
suffixes.  In repetitive strings it has few runs.  Where two neighbouring suffixes lie in
one run, their common beginning is one byte shorter than that of the suffixes one byte
earlier; so all matching statistics follow from the suffixes at the ends of runs.
"""

from __future__ import annotations

import numpy as np

_PLACE = 21  # bits of a place in the indexed text
_MOST = (1 << _PLACE) - 8


class RunIndex:
    """Index of up to two million bytes in strings of which each may be found in all others.

    ``text`` holds the strings, each after a separator, and ``starts`` where they begin.
    ``ends`` has the places of two neighbouring suffixes for each border between runs, and
    ``common`` the length of their common beginning where it reaches ``least`` bytes.
    """

    def __init__(self, strings: list[bytes], least: int):
        sizes = np.array([len(s) for s in strings])
        self.starts = np.cumsum(sizes + 1) - sizes
        if int(sizes.sum()) + len(strings) > _MOST:
            raise ValueError("too many bytes for one index")
        symbols = np.frombuffer(b"\0" + b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int64) + 1
        symbols[self.starts - 1] = symbols[-1] = 0
        names = np.zeros(257, dtype=np.int64)
        used = np.unique(symbols)
        names[used] = np.arange(len(used))
        self.text = names[symbols]
        # Bytes left to the next separator; nothing behind it counts.
        borders = np.append(self.starts - 1, len(self.text) - 1)
        room = np.repeat(borders[1:], np.diff(borders)) - np.arange(borders[-1])
        self.room = np.append(room, 0)
        self.room[self.starts - 1] = 0
        order, levels = self._sorted(int(sizes.max(initial=1)))
        before = self.text[order - 1]
        border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
        self.runs = len(border) + 1
        a, b = order[border], order[border + 1]
        reach = np.minimum(self.room[a], self.room[b]) >= least
        self.ends, self.common = self._common(a[reach], b[reach], levels, least)

    def _sorted(self, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Places of all suffixes in order, equal ones by place, and their ranks by ever longer beginnings."""
        text = self.text
        places, separators = np.arange(len(text)), len(self.starts) + 1
        bits = max(int(text.max()).bit_length(), 1)
        known = 2 * _PLACE // bits
        padded = np.append(text, np.zeros(known, dtype=np.int64))
        key = np.zeros(len(text), dtype=np.int64)
        for k in range(known):
            key <<= bits
            key |= np.where(self.room > k, padded[k:k + len(text)], 0)
        levels = []
        while True:
            key <<= _PLACE
            key |= places
            key.sort()
            order = key & ((1 << _PLACE) - 1)
            key >>= _PLACE
            rank = np.zeros(len(text), dtype=np.int32)
            rank[order[1:]] = np.cumsum(key[1:] != key[:-1], dtype=np.int32)
            levels.append((known, rank))
            if known >= longest:
                return order[separators:], levels
            key = rank.astype(np.int64)
            key <<= _PLACE
            key[:-known] |= np.where(self.room[:-known] > known, rank[known:], 0)
            known *= 2

    def _common(self, a: np.ndarray, b: np.ndarray, levels: list[tuple[int, np.ndarray]],
                least: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of suffixes that share at least ``least`` bytes, and how many."""
        far = [rank for known, rank in levels if known <= least]
        if far:
            same = far[-1][a] == far[-1][b]
            a, b = a[same], b[same]
        x, y = a.copy(), b.copy()
        for known, rank in reversed(levels):
            step = np.where(rank[x] == rank[y], np.minimum(known, self.room[x]), 0)
            x, y = x + step, y + step
        while (more := (self.text[x] == self.text[y]) & (self.text[x] > 0)).any():
            x, y = x + more, y + more
        long = x - a >= least
        return np.stack([a[long], b[long]]), (x - a)[long]

    def repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """String number, first byte and end of each stretch whose windows of ``least`` bytes are all found elsewhere."""
        change = np.zeros(len(self.text) + 1, dtype=np.int64)
        for places in self.ends:
            np.add.at(change, places, 1)
            np.add.at(change, places + self.common, -1)
        covered = np.diff(np.append(0, np.cumsum(change)) > 0)
        first, end = np.flatnonzero(covered)[::2], np.flatnonzero(covered)[1::2]
        string = np.searchsorted(self.starts, first, side="right") - 1
        return string, first - self.starts[string], end - self.starts[string]
