"""Compression of vectors into short codes, one byte for each part of a vector.

Each part position has a codebook that is fitted in a few rounds.  Vectors remember the
entry they were assigned to, a lower bound of the distance to every other entry, and the
round in which that bound was measured.  Since all earlier codebooks are kept, a later
round lowers the bound by how far the entries have really moved since then, which is
never more than the sum of their moves round by round.  Only parts whose own entry is
no longer surely the nearest are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.staging import Stage

PARTS = 4
_STATE = np.dtype([("code", "u1"), ("round", "u1"), ("bound", "f8")])


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each entry (both hold whole numbers)."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * largest * largest * points.shape[1] < 1 << 53:
        x, c = points.astype(np.float64), entries.astype(np.float64)
        return np.einsum("ij,ij->i", x, x)[:, None] - 2 * (x @ c.T) + np.einsum("ij,ij->i", c, c)
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def assign(points: np.ndarray, state: np.ndarray | None, history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entries of one part position under the latest codebook.

    ``state`` is what the round before returned, None at first.  Returns the new state,
    the squared distances to the assigned entries, and how many points were compared
    with the whole codebook.
    """
    entries, now = history[-1], len(history) - 1
    if state is None:
        state, unsure = np.zeros(len(points), dtype=_STATE), np.arange(len(points))
        own = np.zeros(len(points), dtype=np.int64)
    else:
        state = state.copy()
        own = ((points - entries[state["code"]]) ** 2).sum(axis=1)
        # How far any entry but the point's own has moved since the bound's round.
        moved = np.stack([np.sqrt(((entries - old) ** 2).sum(axis=1).astype(np.float64)) for old in history])
        farthest = moved.argmax(axis=1)
        others = moved.copy()
        others[np.arange(len(history)), farthest] = 0
        step = np.where(farthest[state["round"]] == state["code"], others.max(axis=1)[state["round"]],
                        moved.max(axis=1)[state["round"]])
        unsure = np.flatnonzero(np.sqrt(own) * (1 + 1e-9) + 1e-6 >= state["bound"] - step)
    for some in np.array_split(unsure, len(unsure) // 4096 + 1):
        distances = _squares(points[some], entries)
        code, rows = distances.argmin(axis=1), np.arange(len(some))
        own[some] = distances[rows, code]
        distances = distances.astype(np.float64)
        distances[rows, code] = np.inf
        state["code"][some], state["round"][some] = code, now
        state["bound"][some] = np.sqrt(distances.min(axis=1))
    return state, own, len(unsure)


def compress_vectors(embeddings: DataFrame, *, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of four bytes for vectors, with the error that they make.

    Components are counted in units of 1/1024, rounded down.  Each part position's
    codebook starts as that part of the ``entries`` (256 at most) smallest vec_ids and is
    moved to the mean of its parts, rounded down, in each of ``rounds`` rounds.  Ties go
    to the lower entry; entries that nothing is assigned to stay.

    Returns vec_id, code (two hex digits a part), error (squared distance between the
    vector and its entries), label_error (its sum over all vectors with the same label,
    null labels together; null beyond the range of a long) and codebooks_sha256 (of the
    final entries' numbers, joined by commas).  Vectors that are null or hold null or
    non-finite components are left out.  If lengths differ or can't be cut into four,
    zeros are added at the end.  Components so large that squared distances would not
    fit a long count as the largest that do.  Repeated rows are each coded; of equal
    vec_ids the smaller vector comes first.  Other columns are ignored.
    """
    spark, stage = embeddings.sparkSession, Stage(embeddings.sparkSession, "codes")
    usable = embeddings.select("vec_id", "label", "embedding").where(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    size = usable.agg(F.max(F.size("embedding"))).first()[0]
    width = max(-(-(size or 0) // PARTS), 1)
    largest = float(min(int((2 ** 61 / (PARTS * width)) ** 0.5) // 2, 2 ** 30))
    numbers = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * 1024).cast("double"), F.lit(largest)), F.lit(-largest)).cast("int"))
    table = stage.write("points", usable.select(
        "vec_id", "label", F.concat(numbers, F.array_repeat(F.lit(0), F.lit(PARTS * width) - F.size("embedding")))
        .alias("points"), F.lit(None).cast("binary").alias("state"), F.lit(0).cast("long").alias("error")))

    def cut(column: pd.Series) -> np.ndarray:
        return np.stack(column.to_numpy()).astype(np.int64).reshape(len(column), PARTS, width)

    first = table.orderBy("vec_id", "points").limit(entries).toPandas()
    history = [cut(first["points"]).transpose(1, 0, 2) if len(first) else np.zeros((PARTS, 1, width), dtype=np.int64)]

    def assigned(name: str) -> DataFrame:
        known = spark.sparkContext.broadcast(history)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                points, before = cut(batch["points"]), None
                if batch["state"].iloc[0] is not None:
                    before = np.frombuffer(b"".join(batch["state"]), dtype=_STATE).reshape(-1, PARTS)
                found = [assign(points[:, part], None if before is None else before[:, part],
                                [books[part] for books in known.value]) for part in range(PARTS)]
                state = np.stack([f[0] for f in found], axis=1)
                yield batch.assign(state=[row.tobytes() for row in state], error=sum(f[1] for f in found))

        return stage.write(name, table.mapInPandas(run, table.schema))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of the parts of each entry, and their number at the end of each row of sums."""
        sums = np.zeros((PARTS, len(history[0][0]), width + 1), dtype=np.int64)
        for batch in batches:
            if len(batch):
                codes = np.frombuffer(b"".join(batch["state"]), dtype=_STATE).reshape(-1, PARTS)["code"]
                points = np.concatenate([cut(batch["points"]), np.ones((len(batch), PARTS, 1), dtype=np.int64)], axis=2)
                for part in range(PARTS):
                    np.add.at(sums[part], codes[:, part], points[:, part])
        cells = np.flatnonzero(sums)
        yield pd.DataFrame({"cell": cells, "total": sums.ravel()[cells]})

    for number in range(rounds):
        before, table = table, assigned(f"round-{number}")
        stage.drop("points" if number == 0 else f"round-{number - 1}")
        # One row for each number of the codebooks, however many vectors there are.
        moved = (table.select("points", "state").mapInPandas(totals, "cell int, total long")
                 .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
        sums = np.zeros((*history[-1].shape[:2], width + 1), dtype=np.int64)
        sums.ravel()[moved["cell"].to_numpy(dtype=np.int64)] = moved["total"].to_numpy(dtype=np.int64)
        counts = sums[:, :, -1:]
        history.append(np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), history[-1]))
    table = assigned("coded")
    digest = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    code = F.concat(*(F.substring("state", 1 + part * _STATE.itemsize, 1) for part in range(PARTS)))
    # Few labels are sent to every task; adaptive execution shuffles them if there are many.
    by_label = stage.write("labels", table.groupBy("label").agg(F.try_sum("error").alias("label_error")))
    return (table.alias("v").join(by_label.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", F.lower(F.hex(code)).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
