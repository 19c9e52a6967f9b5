"""Exact pairs of vectors above a cosine similarity, found by walking two cover trees at once.

Unit vectors are dealt to a few pivots and then to blocks of bounded size.  Each
block becomes a cover tree: nodes at nested levels whose covering radii halve from one
level to the next.  Two trees are compared from their roots down.  A pair of nodes
whose centres are farther apart than both radii and the threshold is dropped, a pair
that lies wholly within the threshold is counted at once, and only the rest is opened.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.llm.staging import Stage

BLOCK = 4096
PIVOTS = 64
SQUAD_BYTES = 64 << 20  # vectors of the blocks that one task holds of each of the two sides it compares
_LEAF = 64  # nodes with no more members aren't opened
_WIDE = 0.5  # and from this covering radius up get only half of it, since wide nodes come near most others
_SMALL = 1 << 16  # pairs of nodes with fewer member pairs are compared directly
_TINY = 1 << 10  # and with fewer still, many at a time
_SLACK = 1e-3  # for bounds, which use single precision


class CoverTree:
    """Unit vectors ordered so that each node's members are a range, its centre first.

    ``nodes`` has start, end, first child and end of children of each node; ``radii``
    the largest distance of a member from the centre.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.nodes, self.radii, order = [(0, len(ids), 0, 0)], [2.0], np.arange(len(ids))
        light = vectors.astype(np.float32)
        waiting = [(0, 2.0)]
        while waiting:
            node, cover = waiting.pop()
            start, end, _, _ = self.nodes[node]
            left, place, first, cover = order[start:end].copy(), start, len(self.nodes), cover / 2
            rest = light[left]
            while len(left):
                cosines = rest @ rest[0]
                cosines[0] = 1
                near = cosines >= 1 - cover ** 2 / 2
                if cover >= _WIDE and np.count_nonzero(near) <= _LEAF:
                    near = cosines >= 1 - cover ** 2 / 8
                taken = left[near]
                order[place:place + len(taken)] = taken
                self.nodes.append((place, place + len(taken), 0, 0))
                self.radii.append(math.sqrt(max(2 - 2 * float(cosines[near].min()), 0)))
                place, others = place + len(taken), slice(1, None) if len(taken) == 1 else ~near
                left, rest = left[others], rest[others]
            self.nodes[node] = (start, end, first, len(self.nodes))
            waiting += [(i, cover) for i in range(first, len(self.nodes))
                        if (n := self.nodes[i])[1] - n[0] > _LEAF and self.radii[i] > 0.02]
        self.nodes, self.radii = np.array(self.nodes, dtype=np.int64), np.array(self.radii)
        self.ids, self.vectors, self.light = ids[order], vectors[order], light[order]

    def children(self, node: int) -> np.ndarray:
        _, _, first, last = self.nodes[node]
        return np.arange(first, last) if last else np.array([node])


def linked(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Links of each member of both trees, and pairs of ids that connect what the links connect.

    For a tree with itself, the first array has all links and a vector isn't linked to itself.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    counts_a, counts_b, ties = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64), []
    waiting = [(a.children(0), b.children(0))]
    while waiting:
        left, right = waiting.pop()
        for part in np.array_split(left, -(-len(left) * len(right) // (1 << 21))):
            rows, columns = _meeting(a, part, b, right, reach)
            (s, e), (t, f) = a.nodes[part[rows], :2].T, b.nodes[right[columns], :2].T
            tiny = (e - s) * (f - t) <= _TINY
            for some in np.array_split(np.flatnonzero(tiny), len(rows) // 1000 + 1):
                pairs = (e - s)[some] * (f - t)[some]
                number = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
                width = np.repeat((f - t)[some], pairs)
                x, y = np.repeat(s[some], pairs) + number // width, np.repeat(t[some], pairs) + number % width
                maybe = np.einsum("ij,ij->i", a.light[x], b.light[y]) >= cosine - _SLACK
                x, y = x[maybe], y[maybe]
                close = np.einsum("ij,ij->i", a.vectors[x], b.vectors[y]) >= cosine
                x, y = x[close], y[close]
                np.add.at(counts_a, x, 1)
                np.add.at(counts_b, y, 1)
                ties += zip(a.ids[x].tolist(), b.ids[y].tolist(), strict=True)
            for i, j in zip(rows[~tiny], columns[~tiny], strict=True):
                (s, e, *_), (t, f, *_) = a.nodes[part[i]], b.nodes[right[j]]
                gap = np.sqrt(max(2 - 2 * float(a.light[s] @ b.light[t]), 0))
                if gap + a.radii[part[i]] + b.radii[right[j]] < reach - _SLACK:
                    counts_a[s:e] += f - t
                    counts_b[t:f] += e - s
                    ties += [(a.ids[s], x) for x in b.ids[t:f]] + [(b.ids[t], x) for x in a.ids[s:e]]
                    continue
                inner, other = a.children(part[i]), b.children(right[j])
                if (e - s) * (f - t) > _SMALL and len(inner) + len(other) > 2:
                    waiting.append((inner, other))
                    continue
                for u in range(s, e, 1024):
                    close = a.vectors[u:min(u + 1024, e)] @ b.vectors[t:f].T >= cosine
                    counts_a[u:min(u + 1024, e)] += close.sum(axis=1)
                    counts_b[t:f] += close.sum(axis=0)
                    ties += _spanning(close, a.ids[u:e], b.ids[t:f])
    if a is b:
        counts_a -= 1
    return counts_a, counts_b, ties


def _meeting(a: CoverTree, left: np.ndarray, b: CoverTree, right: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of nodes that may have members within ``reach`` of each other.

    Centres x and y of such nodes are no farther apart than r + s, where r is one radius and the
    reach, and s the other radius.  For unit vectors that is xy + rs + r²/2 + s²/2 >= 1, a single
    matrix product once each centre has three more components.
    """
    r, s = a.radii[left, None] + (reach + _SLACK), b.radii[right, None]
    x = np.hstack([a.light[a.nodes[left, 0]], r, r * r / 2, np.ones_like(r)], dtype=np.float32)
    y = np.hstack([b.light[b.nodes[right, 0]], s, np.ones_like(s), s * s / 2], dtype=np.float32)
    return np.divmod(np.flatnonzero(x @ y.T >= 1 - _SLACK ** 2), len(right))


def _spanning(close: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """One pair of ids for each row and column, which connect the same ids as all the close pairs."""
    ties, open_rows = [], close.any(axis=1)
    while open_rows.any():
        row = int(np.argmax(open_rows))
        within, reached = np.zeros(len(close), dtype=bool), close[row]
        within[row] = True
        while True:
            wider = close[:, reached].any(axis=1)
            if (wider == within).all():
                break
            within, reached = wider, close[wider].any(axis=0)
        ties += [(rows[row], x) for x in rows[:len(close)][within]] + [(rows[row], x) for x in columns[reached]]
        open_rows &= ~within
    return ties


def _unit(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Rows with usable vectors, and these scaled to length one in double precision."""
    rows, found = [], []
    for i, v in enumerate(column):
        if v is not None and len(v):
            v = np.asarray([np.nan if x is None else x for x in v] if isinstance(v, list) or v.dtype == object else v,
                           dtype=np.float64)
            top = np.abs(v).max()
            if np.isfinite(top) and top > 0:
                v = v / top
                rows.append(i)
                found.append(v / np.sqrt(v @ v))
    return np.array(rows, dtype=np.int64), found


def similar_vectors(embeddings: DataFrame, *, cosine: float = 0.95) -> DataFrame:
    """Links between all vectors whose cosine similarity is at least ``cosine``, summed up per vector.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable by links, itself included) and kept (whether that is its own).
    Vectors that are null, empty, zero, or hold null or non-finite components, link with
    nothing, and vectors of different lengths don't link with each other.  Ids must be
    unique integers; other columns are ignored.
    """
    spark, stage = embeddings.sparkSession, Stage(embeddings.sparkSession, "vectors")
    rows = embeddings.select("vec_id", "embedding")
    total = rows.count()
    # The pivots only guide which vectors share a block; a fixed pseudo-random choice will do.
    wanted = min(PIVOTS, -(-total // BLOCK))
    some = rows.where("embedding is not null").orderBy(F.xxhash64("vec_id")).limit(wanted).toPandas()
    pivots: dict[int, np.ndarray] = {}
    for v in _unit(some["embedding"])[1]:
        pivots[len(v)] = np.vstack([pivots.get(len(v), np.zeros((0, len(v)))), v])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, vectors = _unit(batch["embedding"])
            out = []
            for i, v in zip(batch["vec_id"].to_numpy()[at].tolist(), vectors, strict=True):
                near = pivots.get(len(v))
                cosines = near @ v if near is not None else np.zeros(1)
                best = int(np.argmax(cosines))
                out.append((i, len(v), best, float(np.sqrt(max(2 - 2 * cosines[best], 0))), v.tobytes()))
            yield pd.DataFrame(out, columns=["vec_id", "size", "pivot", "gap", "vector"])

    dealt = stage.write("dealt", rows.mapInPandas(deal, "vec_id long, size int, pivot int, gap double, vector binary"))
    # At most PIVOTS rows for each vector length.
    cells = {(r["size"], r["pivot"]): (r["n"], r["gap"]) for r in
             dealt.groupBy("size", "pivot").agg(F.count("*").alias("n"), F.max("gap").alias("gap")).collect()}
    parts = {cell: -(-n // BLOCK) for cell, (n, _) in cells.items()}
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def meets(a: tuple[int, int], b: tuple[int, int]) -> bool:
        if a[0] != b[0] or a[0] not in pivots:
            return a == b
        apart = float(np.linalg.norm(pivots[a[0]][a[1]] - pivots[b[0]][b[1]]))
        return apart <= cells[a][1] + cells[b][1] + reach

    partners = {a: {b for b in cells if meets(a, b)} for a in cells}
    split = F.create_map(*[x for (size, pivot), n in parts.items() for x in (F.lit(f"{size} {pivot}"), F.lit(n))]) \
        if parts else F.create_map(F.lit(""), F.lit(1))
    blocks = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), split[F.concat_ws(" ", "size", "pivot")]).cast("int"))

    # Blocks are numbered cell by cell and gathered in squads.  A task compares two squads, so a
    # tree is sent once for each squad, not for each block.
    first, count = {}, 0
    for cell in sorted(cells):
        first[cell], count = count, count + parts[cell]
    largest = BLOCK * 8 * max((size for size, _ in cells), default=1)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    squad = max(1, min(SQUAD_BYTES // largest, math.ceil(count / math.sqrt(2 * tasks))))
    squads = {cell: range(first[cell] // squad, (first[cell] + parts[cell] - 1) // squad + 1) for cell in cells}
    members: dict[int, set] = {}
    for cell, numbers in squads.items():
        for number in numbers:
            members.setdefault(number, set()).add(cell)
    rivals = {number: sorted({n for cell in own for b in partners[cell] for n in squads[b]}) for number, own in members.items()}

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(group["vec_id"].to_numpy(), np.stack([np.frombuffer(v) for v in group["vector"]]))
        tree.light = None  # made again from the exact vectors
        return pd.DataFrame({c: group[c].iloc[:1] for c in ("size", "pivot", "part")} | {"tree": [pickle.dumps(tree)]})

    trees = stage.write("trees", blocks.groupBy("size", "pivot", "part").applyInPandas(
        plant, "size int, pivot int, part int, tree binary"))

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, pivot, part, tree in batch.itertuples(index=False, name=None):
                number = first[size, pivot] + part
                for other in rivals[number // squad]:
                    yield pd.DataFrame({"low": [min(number // squad, other)], "high": [max(number // squad, other)],
                                        "block": [number], "size": [size], "pivot": [pivot], "tree": [tree]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        grown = []
        for block, size, pivot, tree in group[["block", "size", "pivot", "tree"]].itertuples(index=False, name=None):
            tree = pickle.loads(tree)
            tree.light = tree.vectors.astype(np.float32)
            grown.append((block, (size, pivot), tree))
        linking, numbers, tied = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], set()
        for (i, cell, a), (j, other, b) in product(grown, grown):
            if i > j or (i // squad, j // squad) != (low, high) or other not in partners[cell]:
                continue
            counts_a, counts_b, ties = linked(a, b, cosine)
            ids, counts = (a.ids, counts_a) if a is b else (np.append(a.ids, b.ids), np.append(counts_a, counts_b))
            linking.append(ids[counts > 0])
            numbers.append(counts[counts > 0])
            tied |= {(max(x, y), min(x, y)) for x, y in ties if x != y}
        linking, pairs = np.concatenate(linking), np.array(list(tied), dtype=np.int64).reshape(-1, 2)
        out = pd.DataFrame({"vec_id": np.append(linking, pairs[:, 0]), "n": np.append(np.concatenate(numbers), pairs[:, 0]),
                            "other": np.append(linking, pairs[:, 1])}, dtype="Int64")
        counted = np.arange(len(out)) < len(linking)
        return out.assign(n=out["n"].where(counted), other=out["other"].where(~counted))

    found = stage.write("links", trees.mapInPandas(pair, "low int, high int, block int, size int, pivot int, tree binary")
                        .groupBy("low", "high").applyInPandas(compare, "vec_id long, n long, other long"))
    groups = components(found.where("other is not null").select("vec_id", "other"), "vectors")
    counts = found.where("n is not null").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (rows.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"), F.col("component").isNull().alias("kept")))
