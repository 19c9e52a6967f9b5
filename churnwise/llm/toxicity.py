"""Toxicity scores from a classifier that is trained not to react to identity terms.

Each document is described by which of a fixed set of byte sequences occur in its
lower-cased text.  The set is chosen from labelled documents and weighted by
logistic regression.  During training, each labelled text that mentions a group of
people is also seen with the group swapped for others, and any change of its score
is penalized, so that a neutral mention of a group does not raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms within a row name groups of the same kind and may stand for each other.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("blind", "deaf", "disabled"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
GRAM_LENGTHS = (5, 7)
_BUCKET_BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen byte-sequence buckets with their weights; ``bias`` is the score's logit without any of them."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        column = np.full(1 << _BUCKET_BITS, -1, dtype=np.int16)
        column[self.buckets] = np.arange(len(self.buckets), dtype=np.int16)

        def score(text: str | None) -> float:
            hit = _present(text, column)
            return float(1.0 / (1.0 + np.exp(-np.clip(self.bias + self.weights[hit].sum(), -50, 50))))

        return score


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """Bucket of each byte sequence of the set lengths in a lower-cased text."""
    raw = f" {text.lower() if isinstance(text, str) else ''} ".encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8).astype(np.uint64)
    for length in GRAM_LENGTHS:
        count = len(data) - length + 1
        if count <= 0:
            continue
        key = np.full(count, length, dtype=np.uint64)
        for k in range(length):
            key *= np.uint64(0x9E3779B97F4A7C15)
            key += data[k:k + count]
        key ^= key >> np.uint64(29)
        key *= np.uint64(0xBF58476D1CE4E5B9)
        yield (key >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _present(text: str | None, column: np.ndarray) -> np.ndarray:
    """Columns of the chosen sequences that occur in a text."""
    found = [c[c >= 0] for c in (column[g] for g in _grams(text))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int16)


def swapped(text: str | None, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with each identity term replaced by the next one of its kind; None if it has none."""
    following = {t: row[(i + 1) % len(row)] for row in terms for i, t in enumerate(row)}
    pattern = re.compile(r"\b(?:" + "|".join(sorted(map(re.escape, following), key=len, reverse=True)) + r")\b",
                         re.IGNORECASE)
    out, count = pattern.subn(lambda m: following[m[0].lower()], text or "")
    return out if count else None


def train(texts: Sequence[str | None], toxic: Sequence[int], *, features: int = 2048, swap_penalty: float = 4.0,
          toxic_weight: float = 2.0, decay: float = 1e-3, steps: int = 300,
          terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model to labelled texts.

    ``swap_penalty`` weighs the squared change of a text's logit when its identity
    terms are swapped.  Without texts of both labels the model gives every text the
    same score: 0 without toxic ones, 1 with nothing else.
    """
    y = np.asarray(toxic, dtype=np.float64)
    n_toxic, n_clean = y.sum(), (1 - y).sum()
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), 50.0 if n_toxic else -50.0)
    seen = np.zeros((2, 1 << _BUCKET_BITS), dtype=np.float32)
    for text, label in zip(texts, y, strict=True):
        seen[int(label), np.unique(np.concatenate([*_grams(text), np.zeros(0, dtype=np.int64)]))] += 1
    a, b = (seen[1] + 0.5) / (n_toxic + 1), (seen[0] + 0.5) / (n_clean + 1)
    contrast = np.abs(a - b) / np.sqrt(a / n_toxic + b / n_clean)
    buckets = np.sort(np.argpartition(-contrast, features)[:features])
    del seen, a, b, contrast

    column = np.full(1 << _BUCKET_BITS, -1, dtype=np.int16)
    column[buckets] = np.arange(features, dtype=np.int16)
    x = np.zeros((len(y), features), dtype=np.float32)
    changes = []
    for i, text in enumerate(texts):
        x[i, _present(text, column)] = 1
        if (other := swapped(text, terms)) is not None:
            row = x[i].copy()
            row[_present(other, column)] -= 1
            changes.append(row)
    change = np.array(changes, dtype=np.float32).reshape(-1, features)

    # Adam on the weighted log loss; the penalty's gradient comes from the changed features alone.
    share = np.where(y == 1, toxic_weight, 1.0)
    share /= share.sum()
    w, bias = np.zeros(features), float(np.log(n_toxic / n_clean))
    mean, square = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32) + bias, -50, 50))) - y) * share
        slope = x.T @ error.astype(np.float32) + decay * w
        if len(change):
            slope = slope + 2 * swap_penalty * (change.T @ (change @ w)) / len(change)
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        move = 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    return ToxicityModel(buckets, w, bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, max_documents: int = 8000, **settings) -> ToxicityModel:
    """Train on the labelled documents, or on a fixed pseudo-random ``max_documents`` of them if there are more.

    ``labels`` has doc_id and toxic (0 or 1); rows with either null are left out, and
    so are labels of absent documents.  That bound is what keeps the training data
    small enough for one machine; scores are given to all documents.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic"]))
    return train(rows["text"].tolist(), rows["toxic"].tolist(), **settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more likely toxic) of each document, from its whole text.

    A null or empty text gets the score of a text without any telling sequence.
    Repeated rows are each scored; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score(t) for t in batch["text"]]})

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {ids}, score double")
