"""Removal of long byte strings that occur more than once in the corpus.

All windows of a set number of bytes are compared.  A window belongs to the anchor with
the smallest hash among the short strings in it, so equal windows have equal anchors.  A run of
windows around one place of an anchor is a piece.  Pieces whose anchor occurs nowhere else are unique.  The
others are gathered by anchor: each task builds a run-length index over its pieces and
marks the stretches that other pieces, or a copy of the same one, also hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.run_index import RunIndex
from churnwise.llm.staging import Stage, join_keys
from churnwise.llm.text import mix, slice_keys, slices

_ANCHOR = 32
# Anchors with more different pieces than one index takes are replaced by anchors twice as long.
_PIECES = 2_500
_INDEX_BYTES = 250_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECE = ["anchor", "piece", "windows"]


def _encoded(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each one begins, with the total at the end."""
    raw = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)])


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (8 or more) from each place on."""
    count = len(data) - 7
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(count, dtype=np.uint64)
    for k in range(min(8, count)):
        out[k::8] = np.frombuffer(data[k:k + (len(data) - k) // 8 * 8].tobytes(), dtype="<u8")[:len(out[k::8])]
    out *= _ODD
    out ^= out >> np.uint64(32)
    known = 8
    while known < length:
        step = min(known, length - known)
        if len(out) <= step:
            return out[:0]
        out = out[:-step] * _ODD + out[step:]
        out ^= out >> np.uint64(29)
        known += step
    return mix(out)


def _pieces(data: np.ndarray, bounds: np.ndarray, window: int, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first byte, number of windows, anchor and key of each piece."""
    least = hashes = _hashes(data, length)
    covered, width = 1, window - length + 1
    while covered < width:  # the smallest of ever longer stretches
        step = min(covered, width - covered)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        covered += step
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + window <= bounds[1:][texts])
    if not len(whole):
        return (np.zeros(0, dtype=np.int64),) * 5
    anchor, texts = least[whole], texts[whole]
    # The next window starts a piece if its anchor differs, or is the same string at its next place.
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (texts[1:] != texts[:-1])
                                     | (hashes[whole[:-1]] == anchor[:-1])))
    counts = np.diff(np.append(first, len(whole)))
    start = whole[first]
    return (texts[first], start - bounds[texts[first]], counts, anchor[first].view(np.int64),
            slice_keys(data, start, start + counts + window - 1).view(np.int64))


def _cut(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Pieces of whole texts, or of their stretches of windows (first and windows) in a column ``parts``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            column = batch["text"].tolist()
            for rows in slices(column):
                data, bounds = _encoded(column[rows])
                docs, offsets = batch["doc_id"].to_numpy()[rows], np.zeros(len(bounds) - 1, dtype=np.int64)
                if "parts" in batch:
                    found = [(base + part["start"], part["windows"], doc, part["start"]) for parts, base, doc in
                             zip(batch["parts"].iloc[rows], bounds[:-1].tolist(), docs.tolist(), strict=True) for part in parts]
                    data, bounds = (np.concatenate([data[a:a + n + window - 1] for a, n, *_ in found]),
                                    np.cumsum([0, *(n + window - 1 for _, n, *_ in found)]))
                    docs, offsets = (np.array([f[i] for f in found], dtype=np.int64) for i in (2, 3))
                text, start, count, anchor, key = _pieces(data, bounds, window, length)
                yield pd.DataFrame({"doc_id": docs[text], "start": start + offsets[text], "windows": count,
                                    "anchor": anchor, "piece": key})

    return texts.mapInPandas(run, "doc_id long, start int, windows int, anchor long, piece long")


def _found(pieces: DataFrame, window: int) -> DataFrame:
    """Stretches (first, end) of each piece that are found elsewhere, from pieces with their bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None

        def search() -> pd.DataFrame:
            # Two copies of a piece are as good as thousands for telling that its windows recur.
            strings = [data for *_, data in held] + [data for *_, n, data in held if n > 1]
            string, first, end = RunIndex(strings, window).repeated()
            own = string < len(held)
            out = pd.DataFrame([row[:4] for row in held], columns=[*_PIECE, "n"]).iloc[string[own]]
            return out.assign(first=first[own], end=end[own])

        for batch in batches:
            for anchor, piece, windows, n, data in batch[[*_PIECE, "n", "data"]].itertuples(index=False, name=None):
                if anchor != last and size >= _INDEX_BYTES:
                    yield search()
                    held, size = [], 0
                held.append((anchor, piece, windows, n, data))
                size, last = size + len(data), anchor
        if held:
            yield search()

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "piece")
            .mapInPandas(run, "anchor long, piece long, windows int, n long, first int, end int"))


def repeated_stretches(texts: DataFrame, stage: Stage, window: int) -> DataFrame:
    """Per doc_id, the stretches of bytes whose windows all occur elsewhere: an array of structs with first and end."""
    length, source, found, number = _ANCHOR, texts, None, 0
    while True:
        cut = stage.write(f"cut-{number}", _cut(source, window, length))
        different = cut.groupBy(*_PIECE).agg(F.min(F.struct("doc_id", "start")).alias("at"), F.count("*").alias("n"))
        same = Window.partitionBy("anchor")
        pieces = stage.write(f"pieces-{number}", different.withColumns(
            {"pieces": F.count("*").over(same), "all": F.sum("n").over(same)}).where("all > 1"))
        crowded = pieces.where(F.col("pieces") > _PIECES)
        last = length == window or crowded.isEmpty()
        wanted = (pieces if last else pieces.where(F.col("pieces") <= _PIECES)).groupBy(F.col("at.doc_id").alias("doc_id")).agg(
            F.collect_list(F.struct("at.start", *_PIECE, "n")).alias("parts"))

        def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for text, parts in zip(batch["text"], batch["parts"], strict=True):
                    data = text.encode("utf-8", "surrogatepass")
                    out += [(p["anchor"], p["piece"], p["windows"], p["n"], data[p["start"]:p["start"] + p["windows"] + window - 1])
                            for p in parts]
                yield pd.DataFrame(out, columns=[*_PIECE, "n", "data"])

        ready = texts.join(wanted, "doc_id").mapInPandas(gather, "anchor long, piece long, windows int, n long, data binary")
        marks = stage.write(f"marks-{number}", _found(ready, window).groupBy(*_PIECE).agg(
            F.max("n").alias("n"), F.collect_list(F.struct("first", "end")).alias("marks")))
        ranges = join_keys(cut, marks, _PIECE).select("doc_id", F.explode(F.transform("marks", lambda m: F.struct(
            (F.col("start") + m["first"]).alias("first"), (F.col("start") + m["end"]).alias("end")))).alias("range"))
        found = ranges if found is None else found.union(ranges)
        if last:
            return found.groupBy("doc_id").agg(F.collect_list("range").alias("ranges"))
        source = texts.join(join_keys(cut, crowded.select(*_PIECE, "n"), _PIECE).groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "windows")).alias("parts")), "doc_id")
        length, number = min(2 * length, window), number + 1


def drop_repeated_bytes(documents: DataFrame, *, window: int = 200) -> DataFrame:
    """Documents without the bytes that lie in strings of ``window`` bytes (32 or more) found more than once.

    Texts count as UTF-8 bytes.  Every place of a repeated string goes, also within one
    document and where the places overlap.  Strings are judged on the texts as given.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches of removed bytes), kept (the
    remaining bytes, which may part characters) and kept_sha256.  Null texts count as empty.
    An empty table gives none.  Document ids must be unique integers; other columns are ignored.
    """
    if window < _ANCHOR:
        raise ValueError(f"window must be {_ANCHOR} bytes or more")
    stage = Stage(documents.sparkSession, "bytes")
    texts = stage.write_keyed("texts", documents.select("doc_id", "text"), "doc_id")
    ranges = stage.write("ranges", repeated_stretches(texts, stage, window))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, found in zip(batch["doc_id"].tolist(), batch["text"], batch["ranges"], strict=True):
                data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
                kept, end, removed, spans = [], 0, 0, 0
                for first, stop in sorted((r["first"], r["end"]) for r in (found if found is not None else ())):
                    if first > end or not spans:
                        kept.append(data[end:first])
                        end, spans = first, spans + 1
                    removed, end = removed + max(stop - end, 0), max(stop, end)
                kept = b"".join([*kept, data[end:]])
                out.append((doc, len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.join(ranges, "doc_id", "left").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
