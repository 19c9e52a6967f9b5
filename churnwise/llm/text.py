"""Vectorized word handling for the text operators.

Texts are handled a batch at a time as one UTF-8 buffer.  Words are the runs of
bytes other than the ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return).  Each word gets a 64-bit key, so that
sequences of words can be compared and counted as integer arrays.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

# An odd multiplier has an inverse modulo 2**64, which lets one running sum over
# the whole buffer give the polynomial hash of any slice of it.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 16
_PUNCTUATION_TO_BLANKS = bytes(32 if chr(i) in string.punctuation else i for i in range(256))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STEP), _powers(_BASE_INVERSE, _STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit of the result depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def slice_keys(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit keys of the byte slices ``buffer[start:end]``, equal for equal slices.

    Slices must be shorter than 65,536 bytes to be hashed in one piece; longer
    ones are folded from pieces of that length.
    """
    keys = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return keys
    lengths = ends - starts
    long = lengths >= _STEP
    if long.any():
        for i in np.flatnonzero(long):
            cuts = np.arange(starts[i], ends[i], _STEP // 2)
            parts = slice_keys(buffer, cuts, np.minimum(cuts + _STEP // 2, ends[i]))
            keys[i] = mix(sequence_keys(parts, len(parts)))[0]
        short = ~long
        keys[short] = slice_keys(buffer, starts[short], ends[short])
        return keys
    # Running sums restart in each block of _STEP bytes; a slice touches two blocks at most.
    size = -(-(len(buffer) + 1) // _STEP) * _STEP
    padded = np.zeros(size, dtype=np.uint64)
    padded[1:len(buffer) + 1] = buffer
    padded[1:len(buffer) + 1] += np.uint64(1)
    blocks = padded.reshape(-1, _STEP)
    blocks *= _UP
    sums = np.add.accumulate(blocks, axis=1).ravel()
    first, last = starts // _STEP, ends // _STEP
    low, high = starts % _STEP, ends % _STEP
    same = first == last
    tail = np.where(same, sums[ends], sums[np.minimum(first * _STEP + _STEP - 1, size - 1)]) - sums[starts]
    keys = tail * _DOWN[low]
    over = np.flatnonzero(~same)
    if len(over):
        # Bytes past the border continue the power series where the first block stopped.
        keys[over] += sums[ends[over]] * _UP[_STEP - 1 - low[over]] * np.uint64(_BASE)
    return mix(keys ^ (lengths.astype(np.uint64) << np.uint64(48)))


def sequence_keys(words: np.ndarray, length: int) -> np.ndarray:
    """Keys of all runs of ``length`` consecutive word keys (before mixing)."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += words[k:k + count]
    return out


class Words:
    """The words of a batch of texts.

    ``keys`` holds one key per word, ``starts`` and ``ends`` the byte positions
    in ``buffer``, and ``bounds`` the index of each text's first word, with the
    total at the end.  ``lower`` lower-cases A-Z; ``plain`` treats ASCII punctuation
    as white space.
    """

    def __init__(self, texts: Sequence[str | None], lower: bool = False, plain: bool = False):
        raw = [b"" if t is None or t != t else t.encode("utf-8", "surrogatepass") for t in texts]
        joined = b"\n".join(raw)
        if lower:
            joined = joined.lower()
        if plain:
            joined = joined.translate(_PUNCTUATION_TO_BLANKS)
        self.raw = joined
        self.buffer = buffer = np.frombuffer(joined, dtype=np.uint8)
        text_ends = np.cumsum(np.fromiter((len(x) + 1 for x in raw), dtype=np.int64, count=len(raw))) \
            if raw else np.zeros(0, dtype=np.int64)
        inside = np.zeros(len(buffer) + 2, dtype=np.int8)
        inside[1:-1] = ~((buffer == 32) | ((buffer >= 9) & (buffer <= 13)))
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, text_ends)]).astype(np.int64)
        self.keys = slice_keys(buffer, self.starts, self.ends)

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, ascending within a text, and the texts' bounds.

    A text with fewer than ``length`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    counts = np.diff(words.bounds)
    runs = mix(sequence_keys(words.keys, length))
    texts = words.owner()
    # Runs that start too close to the end of their text would reach into the next one.
    whole = np.arange(len(runs)) + length <= words.bounds[1:][texts[:len(runs)]]
    keys, owners = runs[whole], texts[:len(runs)][whole]
    few = np.flatnonzero((counts > 0) & (counts < length))
    if len(few):
        alone = np.array([mix(sequence_keys(words.keys[words.bounds[i]:words.bounds[i + 1]], int(counts[i])))[0]
                          + np.uint64(counts[i]) for i in few], dtype=np.uint64)
        keys, owners = np.concatenate([keys, alone]), np.concatenate([owners, few])
    order = np.argsort(keys)
    order = order[np.argsort(owners[order], kind="stable")]
    keys, owners = keys[order], owners[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[fresh], owners[fresh]
    return keys, np.searchsorted(owners, np.arange(len(counts) + 1))


def slices(texts: Sequence[str | None], max_chars: int = 1 << 19) -> Iterator[slice]:
    """Split a batch into runs of rows of bounded total length; a longer text gets a run of its own."""
    start, total = 0, 0
    for i, t in enumerate(texts):
        size = len(t) if isinstance(t, str) else 0
        if i > start and total + size > max_chars:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))
