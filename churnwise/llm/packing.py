"""Packing of documents into training sequences, with similar documents side by side.

A document's vector is the sum of a fixed pseudo-random direction for each of its
tokens, kept to a few dimensions.  Documents are sorted along a Hilbert curve through
that space, so neighbours on the curve share vocabulary, and are packed in that order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.staging import Stage
from churnwise.llm.text import mix, slices
from churnwise.llm.tokens import PieceTokenizer

_DIMENSIONS, _BITS = 4, 15
_tokenizers: dict[str, PieceTokenizer] = {}


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (rows of coordinates below 2**bits)."""
    x = [np.array(c, dtype=np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ flips) >> level) & 1)
    return key


def curve_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hilbert key of each text from its token ids; texts without any get the middle of the space."""
    seeds = np.arange((int(ids.max()) if len(ids) else 0) + 1, dtype=np.uint64)
    coordinates = []
    for d in range(_DIMENSIONS):
        direction = mix(seeds * np.uint64(_DIMENSIONS) + np.uint64(d)).view(np.int64) / 2.0 ** 63
        total = np.append(0.0, np.cumsum(direction[ids]))
        coordinates.append(total[bounds[1:]] - total[bounds[:-1]])
    vectors = np.stack(coordinates, axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(((np.clip(vectors, -1, 1) + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64), _BITS)


def _tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, key, ids (little-endian unsigned numbers, with the end id) and their width in bytes, 2 where all fit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _tokenizers.setdefault(tokenizer, None) or PieceTokenizer(tokenizer)
        _tokenizers[tokenizer] = pieces
        for batch in batches:
            texts = batch["text"].tolist()
            for rows in slices(texts, 1 << 20):
                ids, bounds = pieces.encode(texts[rows])
                width = 2 if max(int(ids.max(initial=0)), end_id) < 1 << 16 else 4
                end = np.array([end_id], dtype=f"<u{width}").tobytes()
                raw, at = ids.astype(f"<u{width}").tobytes(), (width * bounds).tolist()
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[rows], "key": curve_keys(ids, bounds), "width": width,
                                    "ids": [raw[a:b] + end for a, b in zip(at[:-1], at[1:], strict=True)]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, key long, width int, ids binary")


def pack_documents(documents: DataFrame, *, tokenizer: str | None = None, length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file for ``tokenizers``; by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  Each document's ids end
    with ``end_id``; a null or empty text has that id alone.  ``length`` must be a
    power of two.

    Returns doc_id, start (ids of the document before the piece), length, doc_tokens,
    sequence_id, offset (place in the sequence) and ids (little-endian unsigned 32-bit
    numbers).  Every sequence is full, except that each task splits the tokens left at
    its end into sequences whose lengths are powers of two, so nothing needs padding.
    Repeated rows are each packed.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stage = Stage(documents.sparkSession, "packing")
    ready = stage.write("tokens", _tokenized(documents, tokenizer, end_id))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, waiting, filled = TaskContext.get().partitionId() << 40, [], 0

        def laid(pieces: list, number: int) -> Iterator[tuple]:
            offset = 0
            for doc, start, ids, total in pieces:
                yield doc, start, len(ids) // 4, total, number, offset, ids
                offset += len(ids) // 4

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            out = []
            for doc, width, ids in zip(batch["doc_id"].tolist(), batch["width"].tolist(), batch["ids"], strict=True):
                if width == 2:
                    ids = np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()
                start, total = 0, len(ids) // 4
                while start < total:
                    size = min(total - start, length - filled)
                    waiting.append((doc, start, ids[4 * start:4 * (start + size)], total))
                    start, filled = start + size, filled + size
                    if filled == length:
                        out.extend(laid(waiting, sequence))
                        sequence, waiting, filled = sequence + 1, [], 0
            yield pd.DataFrame(out, columns=names)
        out, size = [], length
        while filled:
            while size > filled:
                size //= 2
            taken, room = [], size
            while room:
                doc, start, ids, total = waiting.pop(0)
                taken.append((doc, start, ids[:4 * room], total))
                if len(ids) > 4 * room:
                    waiting.insert(0, (doc, start + room, ids[4 * room:], total))
                room -= len(taken[-1][2]) // 4
            out.extend(laid(taken, sequence))
            sequence, filled = sequence + 1, filled - size
        yield pd.DataFrame(out, columns=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (ready.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").drop("key")
            .mapInPandas(run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                              "offset long, ids binary"))
