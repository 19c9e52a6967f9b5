"""Groups of documents linked by the Jaccard similarity of their word shingles.

The join is exact and never lists all pairs of a group of copies:

1. Documents with equal shingle sets are joined through one representative.
2. Representatives that share a min-hash are compared with the first of them, which
   ties most near copies together.
3. For links that are still missing, each component is cut into groups of similar
   documents.  A token-group matrix holds the union of a group's shingles with one bit
   for each member.  Groups of different components that share a shingle of their
   prefixes (the part of a set, rarest shingles first, in which two similar sets must
   meet) are candidates if they share as many there as two similar sets do at least.  A document that queries a group is first held against the
   union, and only if that could reach the threshold are the members counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.llm.staging import Stage
from churnwise.llm.text import Words, mix, shingles, slices

_MARKS = 4
_GROUP = 64
_QUERIES_PER_TASK = 2000
_HINTS = 100_000
_MORE = 50  # prefixes are longer by a fiftieth of the set, and similar sets share one more shingle there for each


def _sets(batch: pd.DataFrame, length: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Runs of a batch's rows with their shingle keys and bounds."""
    texts = batch["text"].tolist()
    for rows in slices(texts):
        keys, bounds = shingles(Words(texts[rows], lower=True), length)
        yield batch.iloc[rows], keys, bounds


def shingle_sets(documents: DataFrame, length: int = 5) -> DataFrame:
    """Per document: n_shingles, set_key (equal for equal sets) and marks (min-hashes); both null without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, keys, bounds in _sets(batch, length):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                out = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_shingles": sizes, "set_key": None, "marks": None})
                if len(full):
                    starts = bounds[:-1][full]
                    whole = np.add.reduceat(mix(keys ^ np.uint64(0x5851F42D4C957F2D)), starts).view(np.int64)
                    marks = np.stack([np.minimum.reduceat(mix(keys + np.uint64(0x2545F4914F6CDD1D * (k + 1) % 2**64)), starts)
                                      for k in range(_MARKS)], axis=1).view(np.int64)
                    sets, lists = np.full(len(rows), None, dtype=object), np.full(len(rows), None, dtype=object)
                    sets[full] = whole
                    for i, row in zip(full, marks, strict=True):
                        lists[i] = row
                    out["set_key"], out["marks"] = pd.array(sets, dtype="Int64"), lists
                yield out

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, set_key long, marks array<long>")


def frequent_shingles(documents: DataFrame, length: int = 5) -> np.ndarray:
    """Keys of shingles that many documents share, the most frequent first.

    They only order the prefixes, so that common passages come last; the links found
    don't depend on them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, keys, _ in _sets(batch, length):
                keys, counts = np.unique(keys, return_counts=True)
                often = counts >= 2
                yield pd.DataFrame({"token": keys[often].view(np.int64), "n": counts[often]})

    top = (documents.select("text").mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
           .where("n >= 10").orderBy(F.desc("n"), "token").limit(_HINTS).toPandas())
    return top["token"].to_numpy(dtype=np.int64).view(np.uint64)


def _prefixes(documents: DataFrame, frequent: np.ndarray, length: int, percent: int) -> DataFrame:
    """token, component, block, doc size and whether the token lies in the shorter prefix.

    Two sets that reach the threshold share 1 + (smaller size // 50) tokens that lie in the
    longer set's prefix and in the smaller set's shorter prefix.
    """
    order = np.argsort(frequent)
    table = documents.sparkSession.sparkContext.broadcast((frequent[order], (len(frequent) - order).astype(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rank = table.value
        for batch in batches:
            for rows, keys, bounds in _sets(batch, length):
                if not len(keys):
                    continue
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                place = np.zeros(len(keys), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    place = np.where(known[at] == keys, rank[at], 0)
                # Keys are ascending within a text, so only the frequent ones have to move to its end.
                moved = np.lexsort((place, owner)) if place.any() else np.arange(len(keys))
                position = np.arange(len(keys)) - bounds[:-1][owner]
                # With J >= p the overlap is at least p |longer| and at least 2p/(1+p) of the smaller set.
                probe = sizes - -(-percent * sizes // 100) + 1 + sizes // _MORE
                index = sizes - -(-2 * percent * sizes // (100 + percent)) + 1 + sizes // _MORE
                taken = position < probe[owner]
                of = owner[taken]
                yield pd.DataFrame({
                    "token": keys[moved][taken].view(np.int64), "component": rows["component"].to_numpy()[of],
                    "block": rows["block"].to_numpy()[of], "size": sizes[of], "indexed": position[taken] < index[of]})

    return documents.select("text", "component", "block").mapInPandas(
        run, "token long, component long, block int, size int, indexed boolean")


def _verified(texts: DataFrame, members: DataFrame, queries: DataFrame, length: int, percent: int,
              stage: Stage, name: str) -> DataFrame:
    """Links (doc_id, other) of query documents to a member of the group that they query.

    ``members`` and ``queries`` have group (a struct or number) and doc_id.  Members of
    a group belong to one component, so one link to any of them is enough.  A group
    with many queries is spread over tasks, each with the group's matrix.
    """
    tasks = queries.groupBy("group").agg(F.ceil(F.count("*") / _QUERIES_PER_TASK).cast("int").alias("tasks"))
    roles = stage.write(f"{name}-roles", queries.join(tasks, "group").select(
        "doc_id", "group", F.pmod(F.xxhash64("doc_id"), "tasks").cast("int").alias("task"), F.lit(1).alias("queries"))
        .union(members.join(tasks, "group").select(
            "doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)), F.lit(0))))
    rows = (texts.join(roles, "doc_id")
            .select(F.xxhash64("group", "task").alias("place"), "queries", "doc_id", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, matrix = None, [], None
        for batch in batches:
            links = []
            for rows, keys, bounds in _sets(batch, length):
                columns = zip(rows["place"].tolist(), rows["queries"].tolist(), rows["doc_id"].tolist(), strict=True)
                for i, (where, asks, doc) in enumerate(columns):
                    own = keys[bounds[i]:bounds[i + 1]]
                    if where != place:
                        place, held, matrix = where, [], None
                    if not asks:
                        held.append((doc, own))
                        continue
                    matrix = matrix or [TokenGroupMatrix(held[k:k + _GROUP]) for k in range(0, len(held), _GROUP)]
                    other = next((m for m in (t.first_match(own, percent) for t in matrix) if m is not None), None)
                    if other is not None:
                        links.append((doc, other))
            yield pd.DataFrame(links, columns=["doc_id", "other"])

    # One hash may stand for two groups; then a document is only compared with more members.
    return stage.write(f"{name}-links", rows.repartition("place").sortWithinPartitions("place", "queries", "doc_id")
                       .mapInPandas(run, "doc_id long, other long"))


class TokenGroupMatrix:
    """The union of up to 64 members' tokens, with one bit a member."""

    def __init__(self, members: list[tuple[int, np.ndarray]]):
        self.ids = [doc for doc, _ in members]
        self.sizes = np.array([len(keys) for _, keys in members])
        every = np.concatenate([keys for _, keys in members])
        bits = np.repeat(np.uint64(1) << np.arange(len(members), dtype=np.uint64), self.sizes)
        order = np.argsort(every, kind="stable")
        self.tokens, start = np.unique(every[order], return_index=True)
        self.bits = np.bitwise_or.reduceat(bits[order], start) if len(start) else bits

    def first_match(self, query: np.ndarray, percent: int) -> int | None:
        """The first member whose Jaccard similarity with the query is at least ``percent``/100."""
        if not len(query) or not len(self.tokens):
            return None
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        found = self.bits[at[self.tokens[at] == query]]
        if 100 * len(found) < percent * len(query):
            return None  # not even the whole group together holds enough of the query
        shared = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        shared = shared[:len(self.ids)]
        good = np.flatnonzero(100 * shared >= percent * (len(query) + self.sizes - shared))
        return self.ids[good[0]] if len(good) else None


def similar_documents(documents: DataFrame, *, length: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under links of at least ``percent`` % Jaccard similarity.

    A document's set holds its distinct runs of ``length`` words, with A-Z lower-cased;
    a shorter text's whole sequence is its one shingle.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links, itself included.  Texts that
    are null or without words have no shingles and stay alone.  Document ids must be
    unique integers; other columns are ignored.
    """
    stage = Stage(documents.sparkSession, "similar")
    texts = stage.write_keyed("texts", documents.select("doc_id", "text"), "doc_id")
    sets = stage.write("sets", shingle_sets(texts, length))
    distinct = stage.write("distinct", sets.where("set_key is not null").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks"), F.count("*").alias("copies")))

    marks = distinct.select("doc_id", F.posexplode("marks").alias("k", "mark"))
    first = marks.groupBy("k", "mark").agg(F.min("doc_id").alias("group"), F.count("*").alias("n")).where("n > 1")
    stars = stage.write("stars", marks.join(first, ["k", "mark"]).where(F.col("group") != F.col("doc_id"))
                        .select("group", "doc_id").distinct())
    near = _verified(texts, stars.select("group", F.col("group").alias("doc_id")).distinct(), stars, length, percent,
                     stage, "near")
    tied = components(near, "similar-near")

    # The block of each member in its component; documents on their own are their component's only block.
    tied = tied.union(tied.select("component", "component").distinct())
    blocks = tied.groupBy("component").agg(F.ceil(F.count("*") / _GROUP).alias("blocks"))
    placed = stage.write("placed", tied.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    repeated = sets.join(distinct.where("copies > 1").select("set_key", "n_shingles", F.col("doc_id").alias("first")),
                         ["set_key", "n_shingles"]).where("doc_id != first").select("doc_id")
    special = stage.write("special", placed.withColumn("repeated", F.lit(False)).unionByName(
        repeated.select("doc_id", F.lit(True).alias("repeated")), allowMissingColumns=True))
    single = (texts.join(special, "doc_id", "left")
              .where(~F.coalesce("repeated", F.lit(False)))
              .select("text", F.coalesce("component", "doc_id").alias("component"),
                      F.coalesce("block", F.lit(0)).alias("block")))

    posted = _prefixes(single, frequent_shingles(single, length), length, percent).repartition("token")
    mixed = (posted.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.max("indexed").alias("indexed"))
             .where("low < high and indexed").select("token"))
    met = stage.write("met", posted.join(mixed, "token", "left_semi").groupBy("token", "component", "block").agg(
        F.max("indexed").alias("indexed"), F.min("size").alias("least"), F.max("size").alias("most")))
    a, b = met.where("indexed").alias("a"), met.alias("b")
    size = placed.groupBy("component").count()
    pairs = (a.join(b, F.expr(f"a.token = b.token and a.component != b.component and a.least <= b.most "
                              f"and 100 * a.most >= {percent} * b.least"))
             .groupBy(*(F.struct(f"{s}.component", f"{s}.block").alias(s) for s in "ab"))
             .agg(F.count("*").alias("shared"), F.min("a.least").alias("least"))
             .where(f"shared >= 1 + floor(least / {_MORE})"))
    # The group of the larger component is queried by the documents of the other one.
    sized = (pairs.join(size.select(F.col("component").alias("ca"), F.col("count").alias("na")),
                        F.col("a.component") == F.col("ca"), "left")
             .join(size.select(F.col("component").alias("cb"), F.col("count").alias("nb")),
                   F.col("b.component") == F.col("cb"), "left")
             .withColumn("swap", F.struct(F.coalesce("na", F.lit(1)), "a.component")
                         < F.struct(F.coalesce("nb", F.lit(1)), "b.component")))
    asked = stage.write("asked", sized.select(F.when(F.col("swap"), F.col("b")).otherwise(F.col("a")).alias("group"),
                                              F.when(F.col("swap"), F.col("a")).otherwise(F.col("b")).alias("by"))
                        .distinct())

    def of(groups: DataFrame, name: str) -> DataFrame:
        """The documents of each group in a column."""
        inside = placed.select(F.struct("component", "block").alias(name), "doc_id")
        return groups.join(inside, name, "left").withColumn("doc_id", F.coalesce("doc_id", f"{name}.component"))

    far = _verified(texts, of(asked.select("group").distinct(), "group"),
                    of(asked, "by").select("group", "doc_id").distinct(), length, percent, stage, "far")
    links = near.union(far)
    whole = components(links, "similar")
    moved = stage.write("moved", distinct.join(whole, F.col("doc_id") == F.col("node"), "left")
                        .where("copies > 1 or component is not null")
                        .select("set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    return (sets.join(moved, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
