"""Vector links, revisits and secret findings, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm.cover_tree import CoverTree, linked, similar_vectors
from churnwise.llm.revisits import canonical_url, resolve_revisits
from churnwise.llm.secrets import candidates, find_candidates, find_secrets, score_findings, train_forest


def test_vector_links(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(12, 8))
    rows = [list(map(float, base[i % 12] + draw.normal(size=8) * (0.02 if i % 3 else 0.25))) for i in range(240)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 0.0], [2.0, 0.0], [1e300] * 8, [3e300] * 8]
    table = spark.createDataFrame([(i * 2, v, 0) for i, v in enumerate(rows + odd)],
                                  "vec_id long, embedding array<double>, component int")
    unit = np.array([np.array(v) / np.abs(v).max() for v in rows] + [np.ones(8)] * 2)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    ids = [2 * i for i in range(240)] + [2 * 247, 2 * 248]
    root = {i: i for i in range(0, 2 * len(rows + odd), 2)}
    for _ in range(20):
        for a, line in zip(ids, close, strict=True):
            least = min(root[ids[j]] for j in np.flatnonzero(line))
            root |= {ids[j]: min(least, root[ids[j]]) for j in np.flatnonzero(line)}
    links = dict.fromkeys(root, 0) | dict(zip(ids, (close.sum(axis=1) - 1).tolist(), strict=True))
    links[490], links[492], root[492] = 1, 1, 490  # the two vectors of length two
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(table).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in root}
    assert similar_vectors(table.limit(0)).count() == 0


def test_scattered_vectors_share_no_wide_node():
    """A wide node of a few vectors comes near most others, so its members would be compared with nearly all vectors."""
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 32))
    vectors[1000:] = vectors[:500] + draw.normal(size=(500, 32)) * draw.choice([0, 0.1, 0.3], size=(500, 1))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = CoverTree(np.arange(0, 1500, 2), vectors[::2]), CoverTree(np.arange(1, 1500, 2), vectors[1::2])
    for tree in (a, b):
        assert tree.radii[tree.children(0)].max() <= 0.51
    for cosine in (0.5, 0.95, 0.9999):
        counts = np.zeros(1500, dtype=int)
        for x, y in ((a, a), (a, b), (b, b)):
            of_x, of_y, _ = linked(x, y, cosine)
            counts[x.ids] += of_x
            if x is not y:
                counts[y.ids] += of_y
        assert (counts == (vectors @ vectors.T >= cosine).sum(axis=1) - 1).all()


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    rows = [(1, "http://A.org/x/?b=2&a=1", at(1), "response", {"etag": "1", "content-type": "t", "date": "d1"}, "one"),
            (2, "https://www.a.org/x?a=1&b=2&utm_source=q#top", at(2), "revisit", {"etag": "W/1", "date": "d2", "content-type": "no"}, None),
            (3, "http://a.org:80/x?a=1&b=2", at(3), "response", {"etag": "2"}, "two"),
            (4, "http://a.org/x?a=1&b=2", at(3), "revisit", {"etag": "1"}, None),
            (5, "http://a.org/x?a=1&b=2", at(9), "revisit", {}, None),
            (6, "http://a.org/y", at(9), "revisit", {"etag": "1"}, None), (7, None, None, "revisit", None, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, "
                                           "headers map<string,string>, body string")
    got = {r["record_id"]: r for r in resolve_revisits(captures.withColumn("refers_to", F.lit(0))).collect()}
    assert {i: (r["refers_to"], r["outcome"], r["body"]) for i, r in got.items()} == {
        2: (1, "resolved", "one"), 4: (3, "changed", None), 5: (3, "no validator", None),
        6: (None, "no response", None), 7: (None, "no response", None)}
    assert got[2]["headers"] == {"etag": "W/1", "date": "d2", "content-type": "t"}
    assert spark.range(1).select(canonical_url(F.lit("HTTPS://www.B.com:443/"))).first()[0] == "b.com"
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_findings_of_unseen_documents(spark):
    """The keys and hashes are made up: digests of small numbers."""
    value = F.sha1(F.col("id").cast("string").cast("binary"))
    secret = F.col("id") % 3 == 0
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("src/app").alias("source"), F.when(
        secret, F.concat(F.lit('with token = "'), value, F.lit('" set'))).otherwise(
        F.concat(F.lit("at commit "), value, F.lit(" built"))).alias("text"))
    found = find_candidates(docs.union(docs.limit(1).select("doc_id", "source", F.lit(None))), ["token", "built", "commit"])
    labelled = found.withColumn("secret", (F.col("doc_id") % 3 == 0).cast("int"))
    model = train_forest(labelled.where("doc_id < 150"), trees=10)
    scored = score_findings(found.where("doc_id >= 150"), model).collect()
    assert len(scored) == 150 and all((r["score"] > 0.5) == (r["doc_id"] % 3 == 0) for r in scored)
    reviewed = docs.where("doc_id < 150").select("doc_id", F.when(F.col("doc_id") % 3 == 0, F.array(
        F.sha1(F.col("doc_id").cast("string").cast("binary")))).alias("secrets"))
    scored = find_secrets(docs, reviewed).where("doc_id >= 150").collect()
    assert len(scored) == 150 and all((r["score"] > 0.5) == (r["doc_id"] % 3 == 0) for r in scored)
    assert all(r["is_secret"] == (r["doc_id"] % 3 == 0) for r in scored)
    assert {r["score"] for r in find_secrets(docs, reviewed.limit(0)).collect()} == {None}
    assert find_secrets(docs.limit(0), reviewed).count() == 0


def test_candidates_of_any_length_and_characters():
    """All passwords and keys are made up for the test."""
    text = """password = hunter2, then pwd: "a b$c" and {"secret": "Tr.0ub@dor#!"} or login 'xyz'.
db=postgres://me:p@ss!w0rd@host/x api?token=ab.cd-ef&page=2
Bearer eyJhbGciOi.eyJzdWIi.c2lnbmF0dXJl with quietlettersonlykey, plain words stay."""
    found = [text[a:b] for a, b in candidates(text)]
    assert {"hunter2", "a b$c", "Tr.0ub@dor#!", "xyz", "p@ss!w0rd", "ab.cd-ef", "eyJhbGciOi.eyJzdWIi.c2lnbmF0dXJl",
            "quietlettersonlykey"} <= set(found)
    assert not {"plain", "words", "Bearer"} & set(found)


def test_secrets_with_signs_are_learned(spark):
    """The tokens are made up; the reviewed ones lack their last character, so they match by place only."""
    part = lambda n: F.substring(F.sha1((F.col("id") + n).cast("string").cast("binary")), 1, 12)
    value = F.concat(part(0), F.lit("."), part(1000), F.lit("$"), part(2000))
    secret = F.col("id") % 3 == 0
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("src").alias("source"), value.alias("value"), F.when(
        secret, F.concat(F.lit("use token "), value, F.lit(" here"))).otherwise(
        F.concat(F.lit("at commit "), value, F.lit(" built"))).alias("text"))
    reviewed = docs.where("doc_id < 150").select("doc_id", F.when(
        F.col("doc_id") % 3 == 0, F.array(F.expr("substring(value, 1, 37)"))).alias("secrets"))
    whole = docs.select("doc_id", F.col("value").alias("whole"))
    rows = find_secrets(docs.drop("value"), reviewed).where("doc_id >= 150").join(whole, "doc_id").collect()
    assert len(rows) == 150 and all(r["value"] == r["whole"] and (r["score"] > 0.5) == (r["doc_id"] % 3 == 0) for r in rows)
