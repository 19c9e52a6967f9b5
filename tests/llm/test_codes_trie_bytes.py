"""Vector codes, the conversation trie and repeated bytes against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnwise.llm import byte_repeats
from churnwise.llm.conversation_trie import conversation_nodes
from churnwise.llm.run_index import RunIndex
from churnwise.llm.vector_codes import assign, compress_vectors


def nearest(part, book):
    gaps = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return gaps.index(min(gaps)), min(gaps)


def coded(vectors: dict[int, list[int]], entries: int, rounds: int):
    width = len(next(iter(vectors.values()))) // 4
    parts = {i: [v[width * p:width * p + width] for p in range(4)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in sorted(parts)[:entries]] for p in range(4)]
    for _ in range(rounds):
        for p in range(4):
            own = defaultdict(list)
            for i in parts:
                own[nearest(parts[i][p], books[p])[0]].append(parts[i][p])
            books[p] = [[sum(c) // len(own[j]) for c in zip(*own[j])] if own[j] else e for j, e in enumerate(books[p])]
    found = {i: [nearest(parts[i][p], books[p]) for p in range(4)] for i in parts}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{c:02x}" for c, _ in f), sum(e for _, e in f)) for i, f in found.items()},
            hashlib.sha256(numbers.encode()).hexdigest())


def test_vector_codes(spark):
    pick = random.Random(3)
    rows = [(i, [pick.choice([-1, 0, 0.5, 2]) * pick.random() for _ in range(8)], i % 3 or None, "x") for i in range(120)]
    rows += [(200, rows[0][1], 1, "x"), (201, [1e30] * 8, 7, "x"), (202, None, 1, "x"), (203, [1.0] * 7 + [None], 1, "x"),
             (204, [math.nan] * 8, 1, "x"), (205, [math.inf] * 8, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    largest = int((2 ** 61 / 8) ** 0.5) // 2
    want, digest = coded({i: [min(math.floor(1024 * x), min(largest, 2 ** 30)) for x in v] for i, v, *_ in rows[:122]}, 9, 3)
    got = compress_vectors(table, entries=9, rounds=3).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    labels = {i: label for i, _, label, _ in rows}
    sums = Counter()
    for i, (_, error) in want.items():
        sums[labels[i]] += error
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] and r["codebooks_sha256"] == digest for r in got)
    assert compress_vectors(table.limit(0)).collect() == []


def test_bounds_save_comparisons():
    """Once the entries hardly move, few points are compared with all of them."""
    points = np.random.default_rng(1).integers(-50, 50, (2000, 4)) + 1000 * np.arange(2000)[:, None] % 7000
    history, state = [points[:7].astype(np.int64)], None
    for _ in range(4):
        state, own, compared = assign(points, state, history)
        gaps = ((points[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (state["code"] == gaps.argmin(axis=1)).all() and (own == gaps.min(axis=1)).all()
        history.append(np.stack([points[state["code"] == j].sum(axis=0) // (state["code"] == j).sum() for j in range(7)]))
    assert compared < 20


@pytest.mark.parametrize("size", [20_000, 1])
def test_conversation_nodes(spark, size):
    pick = random.Random(4)
    talks = {i: [(pick.choice(["user", "bot", None]), pick.choice(["hi", "é!", "", None])) for _ in range(pick.randrange(5))]
             for i in range(60)}
    talks |= {100 + i: [("user", "same")] * 7 for i in range(12)} | {200: None}
    rows = [(i, t, 1) for i, t in talks.items()] + [(100, talks[100], 2)]
    members = defaultdict(set)
    for i, turns in talks.items():
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add((i, depth == len(turns)))
    want = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        want.add((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n and m for m in members) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  hashlib.sha256(",".join(str(i) for i, last in sorted(own) if last).encode()).hexdigest()))
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, depth int")
    got = [tuple(r) for r in conversation_nodes(table, container_turns=size).collect()]
    assert len(got) == len(want) and set(got) == want
    assert conversation_nodes(table.limit(0)).collect() == []


def repeated(texts: list[bytes], window: int) -> list[set[int]]:
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    return [{j for i in range(len(t) - window + 1) if seen[t[i:i + window]] > 1 for j in range(i, i + window)} for t in texts]


def test_run_index():
    pick = random.Random(6)
    for letters in (b"ab", b"abcdefgh", bytes(range(256))):
        for _ in range(30):
            base = bytes(pick.choice(letters) for _ in range(150))
            texts = [base[(a := pick.randrange(100)):a + pick.randint(9, 50)] for _ in range(pick.randint(1, 8))]
            got = [set() for _ in texts]
            for text, first, end in zip(*RunIndex(texts, 9).repeated()):
                got[text] |= set(range(first, end))
            assert got == repeated(texts, 9)


@pytest.mark.parametrize("most", [2_500, 1])
def test_repeated_bytes(spark, monkeypatch, most):
    """Also with anchors that hold more pieces than allowed, which are cut again by longer ones."""
    monkeypatch.setattr(byte_repeats, "_PIECES", most)
    pick = random.Random(7)
    text = lambda n: "".join(pick.choice("abcdeé \n") for _ in range(n))
    passage = text(90)
    texts = [text(200), passage, *(text(30) + passage[pick.randrange(30):] + text(40) for _ in range(6)), None, "", "x", "ab" * 200,
             "line again\n" * 30, text(70_000)]
    texts += texts[:2] + [passage[:70] + "?" + passage[10:80]]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    raw = [(t or "").encode() for t in texts]
    want = {}
    for i, (data, gone) in enumerate(zip(raw, repeated(raw, 50))):
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        want[i] = (len(data), len(gone), sum(j - 1 not in gone for j in gone), kept, hashlib.sha256(kept).hexdigest())
    got = byte_repeats.drop_repeated_bytes(table, window=50).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]), r["kept_sha256"]) for r in got} == want
    assert byte_repeats.drop_repeated_bytes(table.limit(0), window=50).collect() == []
