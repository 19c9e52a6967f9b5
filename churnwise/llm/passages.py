"""Removal of passages that also occur earlier in the corpus.

Windows of a set number of words are compared.  Each belongs to an anchor, the
smallest key among its five-word runs, so equal windows have equal anchors.  A run of
windows with one anchor is a segment.  Segments whose anchor occurs nowhere else are
new; repeats of a whole segment are known from its key.  The words of the remaining
segments are gathered by anchor into shards.  Each shard has a compressed index of its
segments; they are streamed backwards through it, which gives the length of the repeated
string before each word, and windows where it reaches the full length are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.fm_index import FMIndex
from churnwise.llm.staging import Stage, join_keys
from churnwise.llm.text import Words, mix, sequence_keys, slice_keys, slices

_RUN = 5
_SHARD_WORDS = 400_000
# An anchor with more different segments than this has its windows compared by key, spread over all tasks.
_COMMON = 5_000
_SEGMENT = ["anchor", "segment", "windows"]


def _segments(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor and key of each segment, and if it has its anchor twice."""
    runs = mix(sequence_keys(words.keys, _RUN))
    width = window - _RUN + 1
    least, covered = runs, 1
    while covered < width:  # the smallest of ever longer stretches
        step = min(covered, width - covered)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        covered += step
    texts = words.owner()[:len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + window <= words.bounds[1:][texts])
    if not len(whole):
        return (np.zeros(0, dtype=np.int64),) * 6
    anchor, texts = least[whole], texts[whole]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (texts[1:] != texts[:-1]))
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(whole)))
    start = whole[first]
    keys = slice_keys(words.keys, start, start + counts + window - 1)
    inside = counts + width - 1
    begin = np.cumsum(inside) - inside
    same = runs[np.repeat(start - begin, inside) + np.arange(inside.sum())] == np.repeat(anchor[first], inside)
    return (texts[first], start - words.bounds[texts[first]], counts, anchor[first].view(np.int64),
            keys.view(np.int64), np.add.reduceat(same.astype(np.int64), begin) > 1)


def _kept(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, list[bytes]]:
    """Words, removed words and the kept words of a text without the given ranges of words."""
    words = text.split()
    if not len(ranges):
        return len(words), 0, words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    bounds = np.array([tuple(r) for r in ranges], dtype=np.int64)
    np.add.at(change, bounds[:, 0], 1)
    np.add.at(change, bounds[:, 1], -1)
    keep = np.cumsum(change)[:-1] == 0
    return len(words), len(words) - int(keep.sum()), list(compress(words, keep.tolist()))


def repeated_ranges(texts: DataFrame, stage: Stage, window: int) -> DataFrame:
    """Ranges of words (doc_id, first, end) covered by windows that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same document.
    Ranges of a document may touch or overlap.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            column = batch["text"].tolist()
            for rows in slices(column):
                text, start, count, anchor, key, twice = _segments(Words(column[rows]), window)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[rows][text], "start": start, "windows": count,
                                    "anchor": anchor, "segment": key, "twice": twice})

    segments = stage.write("segments", texts.mapInPandas(
        cut, "doc_id long, start int, windows int, anchor long, segment long, twice boolean"))
    # A segment that has its anchor twice may repeat windows itself.
    same = Window.partitionBy("anchor")
    firsts = stage.write("firsts", segments.groupBy(*_SEGMENT).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"), F.max("twice").alias("twice"))
        .withColumns({"variants": F.count("*").over(same), "all": F.sum("n").over(same), "twice": F.max("twice").over(same)})
        .where("all > 1 or twice"))
    repeats = (join_keys(segments.drop("twice"), firsts.where("n > 1").select(*_SEGMENT, "n", "first"), _SEGMENT)
               .where(F.struct("doc_id", "start") != F.col("first")))
    unclear = firsts.where("variants > 1 or twice").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("first.start", "windows", "anchor", (F.col("variants") > _COMMON).alias("common")))
        .alias("parts"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            column = batch["text"].tolist()
            for rows in slices(column):
                words, out = Words(column[rows]), []
                for doc, parts, base in zip(batch["doc_id"].iloc[rows].tolist(), batch["parts"].iloc[rows],
                                            words.bounds[:-1].tolist(), strict=True):
                    for part in parts:
                        start, count = part["start"], part["windows"]
                        own = words.keys[base + start:base + start + count + window - 1]
                        if part["common"]:
                            keys = mix(sequence_keys(own, window)).view(np.int64).tolist()
                            out.extend((key, doc, start + i, None) for i, key in enumerate(keys))
                        else:
                            out.append((part["anchor"], doc, start, own.tobytes()))
                yield pd.DataFrame(out, columns=["anchor", "doc_id", "start", "words"])

    ready = stage.write("ready", texts.join(unclear, "doc_id").mapInPandas(
        gather, "anchor long, doc_id long, start int, words binary"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None

        def found() -> pd.DataFrame:
            held.sort(key=lambda row: row[:2])
            segments = [words for _, _, words in held]
            sizes = np.array([len(words) for words in segments])
            counts = sizes - window + 1
            segment = np.repeat(np.arange(len(held)), counts)
            inner = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
            ends = (np.cumsum(sizes) - sizes)[segment] + inner + window
            lengths, places = FMIndex(segments).matching(np.concatenate(segments), ends, window)
            whole = np.flatnonzero(lengths == window)
            # The windows are in order, so the first one of each interval is the earliest of its kind.
            again = np.delete(whole, np.unique(places[whole], return_index=True)[1])
            docs, starts = (np.array([row[i] for row in held], dtype=np.int64) for i in (0, 1))
            first = starts[segment[again]] + inner[again]
            return pd.DataFrame({"doc_id": docs[segment[again]], "first": first, "end": first + window})

        for batch in batches:
            for anchor, doc, start, words in batch.itertuples(index=False, name=None):
                if anchor != last and size >= _SHARD_WORDS:
                    yield found()
                    held, size = [], 0
                held.append((doc, start, np.frombuffer(words, dtype=np.uint64)))
                size, last = size + len(words) // 8, anchor
        if held:
            yield found()

    partly = (ready.where("words is not null").repartition("anchor").sortWithinPartitions("anchor")
              .mapInPandas(search, "doc_id long, first int, end int"))
    single = ready.where("words is null").select("anchor", "doc_id", "start")
    earliest = single.groupBy("anchor").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    common = (single.join(earliest.where("n > 1"), "anchor").where(F.struct("doc_id", "start") != F.col("first"))
              .select("doc_id", F.col("start").alias("first"), (F.col("start") + window).alias("end")))
    return (repeats.select("doc_id", F.col("start").alias("first"),
                           (F.col("start") + F.col("windows") + (window - 1)).alias("end")).union(partly).union(common))


def drop_repeated_passages(documents: DataFrame, *, window: int = 20) -> DataFrame:
    """Documents without the words of passages that occur earlier in the corpus.

    A word goes if one of the windows of ``window`` words around it also starts earlier:
    in a document with a smaller id, or before in the same one.  Windows are judged on
    the texts as given.  Words are parted by ASCII white space and compared as they are.

    Returns doc_id, n_words, n_removed, kept_text (the kept words joined by blanks) and
    kept_sha256 of its UTF-8 bytes.  Null texts have no words.  Document ids must be
    unique integers; other columns are ignored.
    """
    stage = Stage(documents.sparkSession, "passages")
    texts = stage.write_keyed("texts", documents.select("doc_id", "text"), "doc_id")
    ranges = stage.write("ranges", repeated_ranges(texts, stage, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "end")).alias("ranges")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, found in zip(batch["doc_id"].tolist(), batch["text"], batch["ranges"], strict=True):
                raw = text.encode("utf-8") if isinstance(text, str) else b""
                spans = [] if found is None else [(r["first"], r["end"]) for r in found]
                total, removed, words = _kept(raw, spans)
                kept = b" ".join(words)
                out.append((doc, total, removed, kept.decode("utf-8"), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return texts.join(ranges, "doc_id", "left").mapInPandas(
        run, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
