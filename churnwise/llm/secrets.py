"""Search for secrets in texts, with false alarms removed by a random forest.

Candidates are values assigned to a name or quoted after one, whatever they look like,
passwords in addresses, private key blocks, and other runs of characters that aren't plain
words.  Each is described by its length, its character transitions, how much of it
dictionary words cover, the path it was found in and the words next to it.  The forest learns from labelled findings which of these
mark real secrets.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.staging import Stage, if_small

_QUOTED = r'''"(?:\\.|[^"\\\n])+"|'(?:\\.|[^'\\\n])+'|`[^`\n]+`'''
_NAMED = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----.{1,20000}?-----END [A-Z ]*PRIVATE KEY-----"
    r"|://[^\s/:@]*:(?P<login>[^\s/]+)@"
    rf"|(?<=[\w\"'\])}}])(?:[ \t]*(?:=>|:=|=+|:(?!//))[ \t]*(?:(?P<quoted>{_QUOTED})|(?P<bare>(?:(?!&[\w\-]+=)[^\s\"'`])+))"
    rf"|[ \t]+(?P<after>{_QUOTED}))", re.DOTALL)
# Eight or more characters with a digit, a sign or a capital inside, or a word of sixteen letters.
_FREE = re.compile(r"""(?<![^\s"'`<>()\[\]{},;])(?:(?=[^\W\d_]*(?:[\d_]|[^\w\s"'`<>()\[\]{},;]+\w|(?<=[a-z])[A-Z]))"""
                   r"""[^\s"'`<>()\[\]{},;]{8,}|[^\W\d_]{16,})""")
_WORD = re.compile(r"[A-Za-z]+")
_NEIGHBOURS = 32
_PATHS = 8
_FINDING = "doc_id long, start int, value string, features array<double>"


def common_words(documents: DataFrame, count: int = 5000) -> list[str]:
    """The most frequent words of four to twelve letters, as a dictionary."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word")
    top = documents.select(words).groupBy("word").count().orderBy(F.desc("count"), "word").limit(count)
    return [row["word"] for row in top.collect()]


def _named_values(text: str, first: int, last: int, inner: bool = False) -> list[tuple[int, int]]:
    """Values with a name; of an address that is such a value, the password and parameters in it, if there are any."""
    named = []
    for m in _NAMED.finditer(text, first, last):
        kind = m.lastgroup
        start, end = m.span(kind or 0)
        if kind in ("quoted", "after"):
            start, end = start + 1, end - 1
        elif kind == "bare":
            end = start + len(text[start:end].rstrip(".,;)]}"))
        if start < end:
            parts = [] if inner or text.find("://", start, end) < 0 else _named_values(text, start, end, inner=True)
            named += parts or [(start, end)]
    return named


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order; they don't overlap.

    A value without quotes ends at a blank or quote, and without the punctuation that closes it.
    """
    named = _named_values(text, 0, len(text))
    found, at = list(named), 0
    for m in _FREE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".,;:?"))
        while at < len(named) and named[at][1] <= start:
            at += 1
        if end - start >= 8 and (at == len(named) or named[at][0] >= end):
            found.append((start, end))
    return sorted(found)


class _Describer:
    def __init__(self, dictionary: Sequence[str]):
        self.words = frozenset(dictionary)
        pairs = Counter(a + b for w in dictionary for a, b in zip(w, w[1:]))
        total = sum(pairs.values()) + 26 * 26
        self.transition = {p: math.log((n + 1) / total) for p, n in pairs.items()}
        self.rare = math.log(1 / total)

    def covered(self, value: str) -> float:
        """Share of the characters that lie in dictionary words."""
        marked = 0
        for run in _WORD.findall(value.lower()):
            at = 0
            while at < len(run):
                size = next((n for n in range(min(12, len(run) - at), 3, -1) if run[at:at + n] in self.words), 0)
                marked += size
                at += size or 1
        return marked / len(value)

    def features(self, value: str, before: str, after: str, path: str | None) -> list[float]:
        low, n = value.lower(), len(value)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
        counts = Counter(value)
        near, places = [0.0] * _NEIGHBOURS, [0.0] * _PATHS
        for word in [*_WORD.findall(before)[-3:], *_WORD.findall(after)[:2]]:
            near[zlib.crc32(word.lower().encode()) % _NEIGHBOURS] += 1
        for word in _WORD.findall(path or ""):
            places[zlib.crc32(word.lower().encode()) % _PATHS] += 1
        return [float(n), sum(self.transition.get(a + b, self.rare) for a, b in zip(low, low[1:])) / max(n - 1, 1),
                sum(a != b for a, b in zip(kinds, kinds[1:])) / max(n - 1, 1),
                -sum(c / n * math.log2(c / n) for c in counts.values()), kinds.count("d") / n, self.covered(value),
                float(before.rstrip()[-1:] in ("=", ":", '"', "'")), *near, *places]


def find_candidates(documents: DataFrame, dictionary: Sequence[str], *, path: str = "source") -> DataFrame:
    """Every candidate of every whole text: doc_id, start (place in the text), value and features.

    Null and empty texts have none; a value that occurs several times is listed each time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        describe = _Describer(dictionary)
        for batch in batches:
            out = []
            for doc, text, place in zip(batch["doc_id"].tolist(), batch["text"], batch["path"], strict=True):
                for start, end in candidates(text) if isinstance(text, str) else ():
                    value, around = text[start:end], (text[max(start - 60, 0):start], text[end:end + 40])
                    out.append((doc, start, value, describe.features(value, *around, place)))
            yield pd.DataFrame(out, columns=["doc_id", "start", "value", "features"])

    return documents.select("doc_id", "text", F.col(path).alias("path")).mapInPandas(run, _FINDING)


def secret_places(documents: DataFrame, reviewed: DataFrame) -> DataFrame:
    """doc_id and places, the start and end of every occurrence of a document's reviewed secrets in its text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [[{"start": m.start(), "end": m.end()} for secret in secrets if secret
                       for m in re.finditer(re.escape(secret), text)]
                      for text, secrets in zip(batch["text"], batch["secrets"], strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "places": places})

    # Few documents hold secrets, so only their texts are read again.
    holding = reviewed.where(F.size("secrets") > 0).select("doc_id", "secrets")
    return (documents.where("text is not null").select("doc_id", "text").join(if_small(holding), "doc_id")
            .select("doc_id", "text", "secrets").mapInPandas(run, "doc_id long, places array<struct<start:int,end:int>>"))


def train_forest(findings: DataFrame, *, trees: int = 40, depth: int = 8, seed: int = 7) -> RandomForestClassificationModel:
    """Fit a forest to findings with ``features`` and ``secret`` (0 or 1); unlabelled ones are left out."""
    rows = findings.where("secret in (0, 1)").select(array_to_vector("features").alias("features"),
                                                     F.col("secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def score_findings(findings: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """The findings with score, the forest's probability that each is a real secret.

    It is 0 for all if none of the findings that the forest learned from was one.
    """
    scored = model.transform(findings.withColumn("vector", array_to_vector("features")).drop("features")
                             .withColumnRenamed("vector", "features"))
    return scored.select("doc_id", "start", "value", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("score"))


def find_secrets(documents: DataFrame, reviewed: DataFrame, *, path: str = "source",
                 least_score: float = 0.5) -> DataFrame:
    """Candidates of all documents with score and decision, learned from the documents that were reviewed.

    ``reviewed`` has doc_id and secrets, an array of the real secrets in that document;
    candidates that overlap none of them are false alarms.  Returns doc_id, start, value, score and
    is_secret, whether the score is at least ``least_score``; false alarms stay, marked
    as such.  Both are null for all if no reviewed document holds a candidate.
    """
    stage = Stage(documents.sparkSession, "secrets")
    found = stage.write("findings", find_candidates(documents, common_words(documents), path=path))
    places = stage.write("places", secret_places(documents, reviewed))
    end = F.col("start") + F.length("value")
    overlaps = F.exists("places", lambda place: (place["start"] < end) & (place["end"] > F.col("start")))
    labelled = stage.write("labelled", found.join(reviewed.select("doc_id"), "doc_id").join(if_small(places), "doc_id", "left")
                           .select("features", F.coalesce(overlaps, F.lit(False)).cast("int").alias("secret")))
    if labelled.isEmpty():
        scored = found.select("doc_id", "start", "value", F.lit(None).cast("double").alias("score"))
    else:
        scored = score_findings(found, train_forest(labelled))
    return scored.withColumn("is_secret", F.col("score") >= least_score)
