"""A trie of conversations, which shows how much text their common beginnings repeat.

Each turn becomes a short key, so a conversation is a row of keys.  All conversations
start in one container under the trie's root.  A container that has grown too large
bursts: its head is extended by the turns that all its conversations share, and the rest
is dealt to new containers by the next turn.  The containers that are left are spread over
the tasks, sorted, and swept into nodes.  The nodes of burst heads are then added up from
what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.staging import Stage

_KEY = 16  # bytes of a turn's key: 12 of a digest and 4 with the number of characters of its text
_IDS = 10_000
# Containers may hold more turns once this many full ones would not hold everything, which bounds the burst ones.
_CONTAINERS = 100_000
_NOBODY = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, above string")


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns with which both rows of keys start."""
    turn, last = 0, min(len(a), len(b)) // _KEY
    while turn < last and a[_KEY * turn:_KEY * turn + _KEY] == b[_KEY * turn:_KEY * turn + _KEY]:
        turn += 1
    return turn


def _chars(path: bytes, depth: int) -> int:
    return int.from_bytes(path[_KEY * depth - 4:_KEY * depth]) if depth else 0


def _sweep(rows: list[tuple[bytes, int, int, str]], depth: int, parent: int, above: str) -> list[tuple]:
    """Nodes of a container's different conversations, sorted by their keys, below a head of ``depth`` turns."""
    nodes, way, before = [], [], b""  # way: indexes of the nodes from the head to the latest one
    for path, conv, n, ends in rows:
        if nodes:
            del way[_shared(before, path) + 1 - depth:]
        for level in range(depth + len(way), len(path) // _KEY + 1):
            # depth, parent, smallest member, members, children, leaves, saved characters, ends, characters
            nodes.append([level, way[-1] if way else -1, conv, 0, 0, 0, 0, _NOBODY, _chars(path, level)])
            way.append(len(nodes) - 1)
        nodes[-1][3], nodes[-1][7], before = n, ends, path
    for node in reversed(nodes):  # children come after their parents
        _, up, conv, n, _, leaves, saved, _, chars = node
        node[5], node[6] = leaves or 1, saved + (n - 1) * chars
        if up >= 0:
            top = nodes[up]
            top[2], top[3], top[4], top[5], top[6] = (min(top[2], conv), top[3] + n, top[4] + 1, top[5] + node[5],
                                                      top[6] + node[6])
    return [(conv, level, nodes[up][2] if up >= 0 else parent, n, children, leaves, saved, ends, above if up < 0 else None)
            for level, up, conv, n, children, leaves, saved, ends, _ in nodes]


def _grouped(paths: DataFrame, stage: Stage) -> DataFrame:
    """Different rows of keys: path, conv_id (the smallest), n and ends (a digest of all ids in order).

    Ids are first joined into long strings by tasks that each hold a range of them, so
    that a conversation which many others repeat is not gathered row by row in one task.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, ids = None, []
        for batch in batches:
            out = []
            for key, conv in zip(batch["path"].map(bytes), batch["conv_id"].tolist(), strict=True):
                if ids and key == path and conv == ids[-1]:
                    continue  # a repeated row
                if ids and (key != path or len(ids) >= _IDS):
                    out.append((path, ids[0], len(ids), ",".join(map(str, ids))))
                    ids = []
                path = key
                ids.append(conv)
            yield pd.DataFrame(out, columns=["path", "conv_id", "n", "ids"])
        if ids:
            yield pd.DataFrame([(path, ids[0], len(ids), ",".join(map(str, ids)))], columns=["path", "conv_id", "n", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for path, conv, n, ids in zip(batch["path"].map(bytes), batch["conv_id"].tolist(), batch["n"].tolist(),
                                          batch["ids"], strict=True):
                if held and held[0] == path:
                    held[2] += n
                    held[3].update(b"," + ids.encode())
                    continue
                if held:
                    out.append((*held[:3], held[3].hexdigest()))
                held = [path, conv, n, hashlib.sha256(ids.encode())]
            yield pd.DataFrame(out, columns=["path", "conv_id", "n", "ends"])
        if held:
            yield pd.DataFrame([(*held[:3], held[3].hexdigest())], columns=["path", "conv_id", "n", "ends"])

    pieces = stage.write("ids", paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .mapInPandas(join, "path binary, conv_id long, n long, ids string"))
    return stage.write("different", pieces.repartition("path").sortWithinPartitions("path", "conv_id")
                       .mapInPandas(digest, "path binary, conv_id long, n long, ends string"))


def conversation_nodes(conversations: DataFrame, *, container_turns: int = 20_000) -> DataFrame:
    """Nodes of the trie of all conversations.

    ``conversations`` has conv_id and turns, an array of structs with role and text in
    order.  A node at depth d stands for a sequence of d turns, equal in role and text,
    with which at least one conversation starts; those that do are its members.

    Returns conv_id (the node's smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children below it, itself
    included), saved_tokens (characters that storing each node's last text once would
    save, summed over it and all nodes below) and ends_sha256 (of the ids of members with
    exactly d turns, ascending and joined by commas).

    Null roles and texts count as empty, null turns as no turns.  Conversations without
    turns are members of the root only.  Repeated rows count once; a conv_id with
    different turns counts for each.  An empty table has no nodes.  Other columns are ignored.
    """
    stage = Stage(conversations.sparkSession, "trie")

    def key(turn: F.Column) -> F.Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))
        return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))

    paths = stage.write("paths", conversations.select("conv_id", F.unhex(F.coalesce(
        F.array_join(F.transform("turns", key), ""), F.lit(""))).alias("path")))
    different = _grouped(paths, stage)
    turns = (different.agg(F.sum(F.length("path"))).first()[0] or 0) // _KEY
    limit = max(container_turns, turns // _CONTAINERS)
    waiting = different.withColumns({"head": F.lit(""), "above": F.lit(""), "parent": F.lit(0).cast("long"), "depth": F.lit(0)})

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lows, highs = batch["low"].map(bytes), batch.pop("high").map(bytes)
            shared = [_shared(a, b) for a, b in zip(lows, highs, strict=True)]
            own = [e if len(a) == _KEY * s else _NOBODY for a, e, s in zip(lows, batch["ends"], shared, strict=True)]
            yield batch.assign(low=[a[:_KEY * s] for a, s in zip(lows, shared, strict=True)], shared=shared, ends=own)

    ready, burst = [], []
    while True:
        full = (waiting.groupBy("head", "above", "parent", "depth").agg(
                    F.min(F.struct("path", "ends")).alias("first"), F.max("path").alias("high"), F.min("conv_id").alias("conv_id"),
                    F.sum("n").alias("n"), F.count("*").alias("different"),
                    F.sum(F.length("path") / _KEY - F.col("depth")).alias("turns"))
                .where((F.col("different") > 1) & (F.col("turns") > limit))
                .select("head", "above", "parent", "depth", F.col("first.path").alias("low"), "high", F.col("first.ends").alias("ends"),
                        "conv_id", "n"))
        full = stage.write(f"burst-{len(burst)}", full.mapInPandas(
            extend, "head string, above string, parent long, depth int, low binary, ends string, conv_id long, n long, shared int"))
        if full.isEmpty():
            break
        # At most _CONTAINERS rows.
        heads = F.broadcast(full.select("head", "shared", F.col("conv_id").alias("smallest")))
        ready.append(waiting.join(heads, "head", "left_anti"))
        burst.append(full)
        below = waiting.join(heads, "head").where(F.length("path") > _KEY * F.col("shared"))
        waiting = stage.write(f"open-{len(burst)}", below.select(
            "path", "conv_id", "n", "ends", F.md5(F.substring("path", F.lit(1), _KEY * (F.col("shared") + 1))).alias("head"),
            F.col("head").alias("above"), F.col("smallest").alias("parent"), (F.col("shared") + 1).alias("depth")))
    ready.append(waiting)
    columns = [c.split()[0] for c in _NODE.split(", ")]

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, place, out = [], None, []
        for batch in batches:
            for head, above, parent, depth, path, conv, n, ends in batch[
                    ["head", "above", "parent", "depth", "path", "conv_id", "n", "ends"]].itertuples(index=False, name=None):
                if held and head != place[0]:
                    out += _sweep(held, *place[1:])
                    held = []
                place = head, depth, parent, above
                held.append((bytes(path), conv, n, ends))
            yield pd.DataFrame(out, columns=columns)
            out = []
        if held:
            yield pd.DataFrame(_sweep(held, *place[1:]), columns=columns)

    every = ready[0]
    for part in ready[1:]:
        every = every.unionByName(part.select(every.columns))
    found = [stage.write("nodes", every.repartition("head").sortWithinPartitions("head", "path").mapInPandas(sweep, _NODE))]

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A burst head's nodes, from the last turn that its conversations share up to its first."""
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                saved, path = row.saved, bytes(row.low)
                for level in range(row.shared, row.depth - 1, -1):
                    last, top = level == row.shared, level == row.depth
                    saved += (row.n - 1) * _chars(path, level)
                    out.append((row.conv_id, level, row.parent if top else row.conv_id, row.n, row.children if last else 1,
                                row.leaves, saved, row.ends if last else _NOBODY, row.above if top else None))
            yield pd.DataFrame(out, columns=columns)

    for number, full in reversed(list(enumerate(burst))):
        below = found[-1] if len(found) == 1 else found[0].union(found[-1])
        sums = below.where("above is not null").groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        found.append(stage.write(f"heads-{number}", full.join(sums, "head").mapInPandas(chain, _NODE)))
    nodes = found[0]
    for part in found[1:]:
        nodes = nodes.union(part)
    return nodes.drop("above").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id"))).withColumn(
        "depth", F.col("depth").cast("long"))
