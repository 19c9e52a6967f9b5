"""Search of training documents for passages of benchmark items.

Every document is cut into overlapping passages, and every passage is a query
against a BM25 index of the items.  Upper bounds skip what cannot reach the
threshold: first whole passages, by the largest weight of each of their terms, then
blocks of items, by the largest weight of each term in the block.  What is left is
scored in full, and a match counts only if the words of the item's question and of
its answer really occur in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import Words, mix, sequence_keys, slices

ITEMS_PER_INDEX = 20_000
_BLOCK = 16
_SHINGLE = 5


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer: the answer is its last line, or its last sentence if it has one line.

    An item that is a single sentence is all question.
    """
    text = (text or "").strip()
    if "\n" in text:
        question, _, answer = text.rpartition("\n")
        return question, answer
    cut = [m.end() for m in re.finditer(r"[.!?]\s+", text)]
    return (text[:cut[-1]], text[cut[-1]:]) if cut else (text, "")


class ItemIndex:
    """A BM25 index of benchmark items whose weights are shares of each item's own full score."""

    def __init__(self, texts: Sequence[str], k1: float = 1.2, b: float = 0.75):
        words = Words(texts, lower=True, plain=True)
        self.lengths = np.diff(words.bounds)
        self.vocabulary, terms = np.unique(words.keys, return_inverse=True)
        pairs, counts = np.unique(terms * np.int64(len(texts)) + words.owner(), return_counts=True)
        self.term_of, self.items = pairs // max(len(texts), 1), pairs % max(len(texts), 1)
        found = np.bincount(self.term_of, minlength=len(self.vocabulary))
        idf = np.log1p((len(texts) - found + 0.5) / (found + 0.5))
        norm = k1 * (1 - b + b * self.lengths / max(self.lengths.mean() if len(texts) else 1, 1))
        weight = idf[self.term_of] * counts * (k1 + 1) / (counts + norm[self.items])
        own = np.bincount(self.items, weight, minlength=len(texts))
        self.weights = weight / own[self.items]
        self.first = np.searchsorted(self.term_of, np.arange(len(self.vocabulary) + 1))
        # Largest weight of each term in each block of items, and over all of them.
        blocks, start = np.unique(self.term_of * np.int64(len(texts)) + self.items // _BLOCK, return_index=True)
        self.block_weights = np.maximum.reduceat(self.weights, start) if len(start) else self.weights
        self.block_of = blocks % max(len(texts), 1)
        self.first_block = np.searchsorted(blocks // max(len(texts), 1), np.arange(len(self.vocabulary) + 1))
        self.highest = np.maximum.reduceat(self.weights, self.first[:-1]) if len(self.vocabulary) else self.weights
        parts = [split_item(t) for t in texts]
        self.questions = [_runs([q]) for q, _ in parts]
        self.answers = [_runs([a]) for _, a in parts]

    def search(self, terms: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Items whose score for these distinct terms reaches the threshold, and the scores."""
        spans = _spans(self.first_block[terms], self.first_block[terms + 1])
        bound = np.bincount(self.block_of[spans], self.block_weights[spans], minlength=1)
        open_blocks = bound >= threshold
        if not open_blocks.any():
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        spans = _spans(self.first[terms], self.first[terms + 1])
        spans = spans[open_blocks[self.items[spans] // _BLOCK]]
        score = np.bincount(self.items[spans], self.weights[spans], minlength=1)
        items = np.flatnonzero(score >= threshold)
        return items, score[items]


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All indices of the ranges [start, end), one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _runs(texts: Sequence[str]) -> tuple[int, np.ndarray]:
    """Length and distinct keys of a text's runs of five words, or of all its words if it has fewer."""
    keys = Words(texts, lower=True, plain=True).keys
    length = min(_SHINGLE, len(keys))
    return length, np.unique(mix(sequence_keys(keys, length))) if length else np.zeros(0, dtype=np.uint64)


def _overlap(part: tuple[int, np.ndarray], passage: np.ndarray) -> float:
    length, runs = part
    return float(np.isin(runs, mix(sequence_keys(passage, length))).mean()) if length else 1.0


def _matches(index: ItemIndex, texts: Sequence[str], threshold: float, overlap: float) -> Iterator[tuple]:
    """(text number, item number, first word, score, question overlap, answer overlap) of each match."""
    words = Words(texts, lower=True, plain=True)
    if not len(index.vocabulary) or not len(words.keys):
        return
    terms = np.searchsorted(index.vocabulary, words.keys)
    terms[terms == len(index.vocabulary)] = 0
    known = np.flatnonzero(index.vocabulary[terms] == words.keys)
    terms, texts_of = terms[known], words.owner()[known]
    # A passage is two neighbouring halves, each as long as the longest item, so each
    # possible place of an item lies within one.
    half = int(index.lengths.max())
    number = (known - words.bounds[texts_of]) // half
    starts = np.cumsum(np.concatenate([[0], np.diff(words.bounds) // half + 2]))
    halves = starts[texts_of] + number
    # Common terms together add at most a quarter of the threshold, so a passage must get the rest from others.
    order = np.argsort(index.highest)
    common = order[np.cumsum(index.highest[order]) <= threshold / 4]
    high = index.highest.copy()
    high[common] = 0
    reach = np.bincount(halves, high[terms], minlength=starts[-1] + 1)
    best: dict[tuple[int, int], tuple] = {}
    for p in np.flatnonzero(reach[:-1] + reach[1:] >= threshold * 0.75 - 1e-9):
        low, end = np.searchsorted(halves, [p, p + 2])
        if low == end or texts_of[low] != texts_of[end - 1]:
            continue
        text = int(texts_of[low])
        items, scores = index.search(np.unique(terms[low:end]), threshold - 1e-9)
        first = int(words.bounds[text] + max(p - starts[text], 0) * half)
        passage = words.keys[first:min(first + 2 * half, int(words.bounds[text + 1]))]
        for item, score in zip(items.tolist(), scores.tolist(), strict=True):
            question, answer = _overlap(index.questions[item], passage), _overlap(index.answers[item], passage)
            if question >= overlap and answer >= overlap:
                row = (min(question, answer), score, question, answer, -(first - int(words.bounds[text])))
                best[text, item] = max(best.get((text, item), row), row)
    for (text, item), (_, score, question, answer, start) in best.items():
        yield text, item, -start, score, question, answer


def find_benchmark_passages(documents: DataFrame, items: DataFrame, *, threshold: float = 0.5,
                            overlap: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``threshold`` is the least BM25 score as a share of the score that the item's own
    text would get; ``overlap`` the least share of the question's and of the answer's
    five-word sequences (the whole part if it is shorter) found in the passage.
    Letter case and ASCII punctuation don't count.

    Returns one row per pair: doc_id, item_id, first_word (of the passage), score,
    question_overlap, answer_overlap.  Null or empty documents and items match
    nothing; items that repeat a text are each reported.  More than 20,000 items are
    searched in several indexes of at most about that many, one pass over the documents each.
    """
    items = items.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    parts = -(-items.count() // ITEMS_PER_INDEX)
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (items, "item_id")))
    schema = (f"doc_id {doc_type}, item_id {item_type}, first_word long, score double, question_overlap double, "
              "answer_overlap double")
    found = documents.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()
        rows = rows[[bool(len(Words([t], plain=True).keys)) for t in rows["text"]]]
        if not len(rows):
            continue
        index = documents.sparkSession.sparkContext.broadcast((ItemIndex(rows["text"].tolist()), rows["item_id"].tolist()))

        def run(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            built, ids = index.value
            for batch in batches:
                for rows in slices(batch["text"].tolist()):
                    docs = batch["doc_id"].iloc[rows].tolist()
                    yield pd.DataFrame([(docs[t], ids[i], *rest) for t, i, *rest in
                                        _matches(built, batch["text"].iloc[rows].tolist(), threshold, overlap)],
                                       columns=["doc_id", "item_id", "first_word", "score", "question_overlap",
                                                "answer_overlap"])

        found = found.union(documents.select("doc_id", "text").mapInPandas(run, schema))
    return found
