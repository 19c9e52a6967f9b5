"""Fast token ids of many texts from a byte-level tokenizer.

Most of a corpus consists of words seen before.  Texts are cut before single blanks,
where such a tokenizer always splits; each distinct piece is encoded once per
worker, and the ids of whole texts are gathered from those of their pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np
import tiktoken

from churnwise.llm.text import slice_keys

# First bytes of UTF-8 sequences that may be white space beyond ASCII.
_MAYBE_BLANK = np.zeros(256, dtype=bool)
_MAYBE_BLANK[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True


_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _faster(path: str):
    """The same encoder in ``tiktoken``, which merges by token number; None if the file doesn't number tokens so."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
    level = stored.get("pre_tokenizer") or {}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    if (level.get("type") != "ByteLevel" or level.get("add_prefix_space") or not level.get("use_regex", True)
            or stored.get("normalizer") or any(vocabulary.get(a + b) != 256 + i for i, (a, b) in enumerate(pairs))):
        return None
    # Printable characters stand for their own byte, the others for the remaining bytes in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"] for t in stored.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): n for token, n in vocabulary.items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceTokenizer:
    """Ids of texts, equal to those of ``tokenizers`` for a byte-level BPE file without special tokens.

    The pieces seen are kept, at most about ``keep`` of them.
    """

    def __init__(self, path: str, keep: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_file(path), keep
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)  # each character of a token stands for one byte
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        plain = _faster(path)

        def encode(text: str) -> list[int]:
            if plain is None or any(t in text for t in specials):
                return self.tokenizer.encode(text, add_special_tokens=False).ids
            return plain(text)

        self.encode_text = encode
        self._forget()

    def _forget(self) -> None:
        # Keys of the pieces seen, ascending, and where the ids of each lie in ``flat``.
        self.seen = np.zeros(0, dtype=np.uint64)
        self.starts, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.flat, self.used = np.zeros(1 << 20, dtype=np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        spaced = [i for i, p in enumerate(pieces) if p[:1] == b" "]
        other = [i for i, p in enumerate(pieces) if p[:1] != b" "]
        joined = b"".join([pieces[i] for i in spaced]).decode("utf-8", "surrogatepass")
        ids = np.array(self.encode_text(joined), dtype=np.uint32)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(pieces[i]) for i in spaced])) + 1
        rest = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch(
            [pieces[i].decode("utf-8", "surrogatepass") for i in other], add_special_tokens=False)]
        ids = np.concatenate([ids, *rest])
        counts = np.zeros(len(keys), dtype=np.int64)
        order = np.array([*spaced, *other], dtype=np.int64)
        counts[order] = np.concatenate([np.diff(ends, prepend=0), [len(x) for x in rest]])
        starts = np.zeros(len(keys), dtype=np.int64)
        starts[order] = self.used + np.cumsum(counts[order]) - counts[order]
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        at = np.searchsorted(self.seen, keys)
        self.seen = np.insert(self.seen, at, keys)
        self.starts, self.counts = np.insert(self.starts, at, starts), np.insert(self.counts, at, counts)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the bounds of each text's ids."""
        raw = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
        sizes = np.array([len(x) for x in raw], dtype=np.int64)
        ends = np.cumsum(sizes)
        joined = b"".join(raw)
        if not joined:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(raw) + 1, dtype=np.int64)
        buffer = np.frombuffer(joined, dtype=np.uint8)
        cut = np.zeros(len(buffer), dtype=bool)
        cut[:-1] = (buffer[:-1] == 32) & ~_MAYBE_BLANK[buffer[1:]]
        cut[ends[sizes > 0] - 1] = False
        cut[(ends - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(buffer))
        keys, first, piece = np.unique(slice_keys(buffer, starts, stops), return_index=True, return_inverse=True)
        if len(self.seen) + len(keys) > max(self.keep, len(keys)):
            self._forget()
        at = np.searchsorted(self.seen, keys)
        new = np.flatnonzero(np.append(self.seen, np.uint64(0))[at] != keys) if len(self.seen) else np.arange(len(keys))
        if len(new):
            self._learn(keys[new], [joined[a:b] for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist(),
                                                                strict=True)])
        of = np.searchsorted(self.seen, keys)[piece]
        counts = self.counts[of]
        total = np.cumsum(counts)
        at = np.repeat(self.starts[of] - total + counts, counts) + np.arange(total[-1])
        bounds = np.append(0, total)[np.searchsorted(starts, np.append(0, ends))]
        return self.flat[at], bounds
