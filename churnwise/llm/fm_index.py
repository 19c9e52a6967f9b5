"""A compressed full-text index of word sequences that is searched backwards.

The index holds only the word before each suffix, in the order of the suffixes, as a
wavelet matrix: one bit vector per bit of the word numbers, with the number of set bits
before each block of 64.  That takes one and a half bits for each bit of a word number,
about four bytes a word, besides the list of different words.  Neither the indexed text
nor the places of its suffixes are kept.  Many places are searched at the same time.
"""

from __future__ import annotations

import numpy as np

_LONGEST = 32


class _Bits:
    """A bit vector that counts the zeros before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int32)).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def rank0(self, places: np.ndarray) -> np.ndarray:
        block, rest = places >> 6, (places & 63).astype(np.uint64)
        below = self.words[block] & ((np.uint64(1) << rest) - np.uint64(1))
        return places - self.before[block] - np.bitwise_count(below)


class FMIndex:
    """Index of several word sequences, for matches of up to 32 words.

    ``segments`` are arrays of 64-bit word keys; no match reaches over their borders.
    """

    def __init__(self, segments: list[np.ndarray]):
        sizes = np.array([len(s) + 1 for s in segments])
        self.vocabulary, numbers = np.unique(np.concatenate(segments), return_inverse=True)
        text = np.zeros(int(sizes.sum()), dtype=np.int64)  # zeros part the segments
        inside = np.ones(len(text), dtype=bool)
        inside[np.cumsum(sizes) - 1] = False
        text[inside] = numbers + 1
        rank, known = text, 1
        while known < _LONGEST:
            following = np.append(rank[known:], np.zeros(known, dtype=np.int64))
            _, rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)
            known *= 2
        last = text[np.argsort(rank, kind="stable") - 1]
        symbols = np.arange(len(self.vocabulary) + 2)
        first = np.searchsorted(np.sort(text), symbols)
        self.levels, origin = [], np.zeros(len(symbols), dtype=np.int64)
        for level in range(int(symbols[-1]).bit_length() - 1, -1, -1):
            ones = (last >> level) & 1 == 1
            bits = _Bits(ones)
            self.levels.append((level, bits))
            origin = self._descend(bits, (symbols >> level) & 1 == 1, origin)
            last = np.concatenate([last[~ones], last[ones]])
        self.shift = first - origin
        self.size = len(text)

    @staticmethod
    def _descend(bits: _Bits, ones: np.ndarray, places: np.ndarray) -> np.ndarray:
        zeros = bits.rank0(places)
        return np.where(ones, bits.zeros + places - zeros, zeros)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more word in front."""
        both, ones = np.concatenate([low, high]), np.concatenate([symbols, symbols])
        for level, bits in self.levels:
            both = self._descend(bits, (ones >> level) & 1 == 1, both)
        both = both + self.shift[ones]
        return both[:len(low)], both[len(low):]

    def matching(self, words: np.ndarray, ends: np.ndarray, most: int, times: int = 2) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of streamed words: how many of the ``most`` words before each of ``ends``
        are found together at least ``times`` times in the index, and where their interval begins.

        Equal strings of ``most`` words have the same interval, different ones never do.
        """
        symbols = np.searchsorted(self.vocabulary, words)
        symbols[symbols == len(self.vocabulary)] = 0
        symbols = np.where(self.vocabulary[symbols] == words, symbols + 1, len(self.vocabulary) + 1)
        lengths, lows, highs = (np.full(len(ends), n, dtype=np.int64) for n in (0, 0, self.size))
        live = np.arange(len(ends))
        for length in range(1, most + 1):
            symbol = symbols[ends[live] - length]
            # Places with the same match so far and the same word before it go on together.
            _, one, group = np.unique(lows[live] * len(self.shift) + symbol, return_index=True, return_inverse=True)
            low, high = self.extend(symbol[one], lows[live[one]], highs[live[one]])
            found = (high - low >= times)[group]
            live, group = live[found], group[found]
            lengths[live], lows[live], highs[live] = length, low[group], high[group]
        return lengths, lows
