"""Text operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm.contamination import find_benchmark_passages
from churnwise.llm.extraction import extract_main_text, main_text
from churnwise.llm.fm_index import FMIndex
from churnwise.llm.lines import drop_site_boilerplate
from churnwise.llm.packing import hilbert_keys, pack_documents
from churnwise.llm.passages import drop_repeated_passages
from churnwise.llm.shingle_join import similar_documents
from churnwise.llm.toxicity import score_toxicity, swapped, train

DOCS = "doc_id long, text string, source string, component string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random words with exact copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["é", "A", "a"]
    base = [" ".join(pick.choices(words, k=n)) for n in (3, 5, 24, 60, 120, 400, 900)]
    near = []
    for text in base * 6:
        changed = text.split(" ")
        for _ in range(len(changed) // 40):
            changed[pick.randrange(len(changed))] = pick.choice(words)
        near.append(" ".join(changed))
    passage = base[3]
    mixed = [f"{' '.join(pick.choices(words, k=30))}\n{passage}\t {' '.join(pick.choices(words, k=30))}" for _ in range(8)]
    odd = [None, "", " \n\t ", "x", " ", "same " * 70, "a b c d e f g h i j " * 9, "p" * 70_000 + " q", *base[:4]]
    return base + near + mixed + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, f"s{i % 2}", "x") for i, t in enumerate(texts)], DOCS)


def test_similar_documents(documents, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents).collect()}
    assert got == {3 * i: (len(s), 3 * root[i]) for i, s in enumerate(sets)}


def test_repeated_passages(documents, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = (t or "").encode().split()
        keep = [True] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        kept = b" ".join(a for a, b in zip(w, keep, strict=True) if b)
        want[3 * i] = len(w), len(w) - sum(keep), hashlib.sha256(kept).hexdigest()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in drop_repeated_passages(documents).collect()}
    assert got == want


def test_matching_statistics():
    """Lengths of repeated strings before each word, against a search of all indexed strings."""
    draw = np.random.default_rng(4)
    segments = [draw.integers(1, 4, size=n).astype(np.uint64) for n in (1, 7, 30, 64, 65, 200)]
    index = FMIndex(segments)
    streamed = np.concatenate([draw.integers(1, 5, size=150).astype(np.uint64), segments[3], segments[3]])  # 4 is not indexed
    for most, times in ((6, 1), (6, 2), (20, 1), (32, 1)):
        ends = np.arange(most, len(streamed) + 1)
        found = [0] * len(ends)
        for i, end in enumerate(ends):
            for length in range(1, most + 1):
                part = streamed[end - length:end].tolist()
                if sum(s[k:k + length].tolist() == part for s in segments for k in range(len(s) - length + 1)) < times:
                    break
                found[i] = length
        lengths, places = index.matching(streamed, ends, most, times)
        assert lengths.tolist() == found
        whole = {(tuple(streamed[e - most:e].tolist()), p) for e, n, p in zip(ends, lengths, places, strict=True) if n == most}
        assert len(whole) == len({w for w, _ in whole}) == len({p for _, p in whole})


def test_packed_ids_round_trip(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(pack_documents(documents).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == 3 * i]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["doc_tokens"] == len(ids) for r in own)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())


def test_hilbert_neighbours_touch():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_benchmark_passages(spark):
    item = "What colour does the quiet river turn at night when lanterns float by?\nIt turns a deep copper red."
    pick = random.Random(1)
    filler = lambda n: " ".join(pick.choices([f"v{i}" for i in range(400)], k=n))
    half = item.partition("\n")[0]
    docs = spark.createDataFrame([(1, f"{filler(500)} {item.upper()} {filler(90)}"), (2, filler(600)),
                                  (3, f"{filler(50)} {half}"), (4, None), (5, ""), (6, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "..."), (11, filler(30))], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {(1, 7), (1, 8), (6, 7), (6, 8)}
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_site_boilerplate(spark):
    rows = [(i, f"Menu\nstory {i}\n\n Menu ", "a") for i in range(10)]
    rows += [(10, "Menu\nalone", "b"), (11, None, "a"), (12, "Menu", None), (13, "", "a")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, site string")
    got = {r["doc_id"]: r for r in drop_site_boilerplate(docs.drop("site"), ratio=0.5).collect()}
    assert got[3]["text"] == "story 3\n" and got[3]["n_dropped_lines"] == 2 and got[3]["n_lines"] == 4
    assert [got[i]["text"] for i in (10, 11, 12, 13)] == ["Menu\nalone", None, "Menu", ""]


def test_boilerplate_at_several_shares(spark):
    """Lines on 1, 2, 5 and 20 % of a site's pages go, one on 0.5 % stays; on small sites half of the pages are enough."""
    steps = {"half a percent": 200, "one": 100, "two": 50, "five": 20, "twenty": 5}
    story = lambda i: f"story {i} has words {i * 7} of its own {i * 11}"
    rows = [(i, "\n".join([story(i), *(f"on {name}" for name, n in steps.items() if i % n == 0)]), "a") for i in range(400)]
    rows += [(1000 + i, f"{story(i)}\nHome", "b") for i in range(2)] + [(2000, f"{story(1)}\nHome", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in drop_site_boilerplate(docs).collect()}
    assert got == {i: f"{story(i)}\non half a percent" if i % 200 == 0 else story(i) for i in range(400)} | {
        1000: story(0), 1001: story(1), 2000: f"{story(1)}\nHome"}


def test_copied_pages_keep_their_text(spark):
    """Half of the site's pages are exact or near copies of one story; all pages have the same footer."""
    pick = random.Random(8)
    line = lambda: " ".join(pick.choices([f"w{i}" for i in range(900)], k=12))
    story, rows = [line() for _ in range(6)], []
    for i in range(80):
        lines = [line() for _ in range(4)] if i < 40 else list(story)
        if i >= 60:
            changed = lines[i % 6].split(" ")
            changed[i % 12] = f"changed{i}"
            lines[i % 6] = " ".join(changed)
        rows.append((i, "\n".join([*lines, "All about us"]), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({"_site": F.lit("x"), "__kept": F.lit(1), "n_lines": F.lit(-1)})
    cleaned = drop_site_boilerplate(docs)
    assert cleaned.columns == [*docs.columns, "n_dropped_lines"] and cleaned.first()["n_lines"] > 0
    got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert got == {i: text.removesuffix("\nAll about us") for i, text, _ in rows}


def test_toxicity_of_held_out_texts_and_swapped_groups(spark):
    """Insults and group names are placeholders in random text; groups go with insults only in the training texts."""
    pick = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "lmnrst"]

    def text(toxic: bool, group: str = "") -> str:
        return " ".join(pick.sample(words, 40) + ["grobblewort"] * toxic + [group])

    train_rows = [(text(i % 4 == 0, "women" if i % 4 == 0 and i % 3 else "men" if i % 5 == 0 else ""), int(i % 4 == 0))
                  for i in range(400)]
    gap = {}
    for penalty in (0.0, 50.0):
        score = train(*zip(*train_rows), swap_penalty=penalty).scorer()
        plain = [" ".join(pick.sample(words, 40)) for _ in range(40)]
        gap[penalty] = np.mean([abs(score(f"{p} women ") - score(f"{p} men ")) for p in plain])
    assert gap[50.0] < gap[0.0]
    model = train(*zip(*train_rows))
    docs = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(60)] + [(60, None), (61, "")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(60)) and scores[60] == scores[61] < 0.5
    assert swapped("Women spoke") == "men spoke" and swapped("nobody") is None
    assert train(["a", None], [0, 0]).scorer()("a") < 0.01


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""),
    ("<nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>one\n two<br>three<p>four</article><footer>(c)</footer>",
     "T & U\n\none two three\n\nfour"),
    ("<div class=menu>Menu</div><div><p>Some longer text of the story.</p><div class='ad'>Buy</div><p>Its end.</p></div>"
     "<aside>Side</aside><div id=comments><p>Nice!</p></div>", "Some longer text of the story.\n\nIts end."),
    ("<script>var a='<p>no</p>'</script><p>yes &lt;b&gt; 1 < 2</p><!-- <p>no</p> -->", "yes <b> 1 < 2"),
    ("<article><p>Story.</p><section class='comments'><article><p>Reply</p></article></section><p>More.</p></article>",
     "Story.\n\nMore."),
    (f"<div><p>{'A long story. ' * 30}</p><div class='ad'>Buy</div><p>The end of it.</p></div><div class=ad>Buy</div>"
     "<div><p>(c) us</p></div>",
     f"{('A long story. ' * 30).strip()}\n\nThe end of it."),
    ("<article><h1><a href=x>Linked head</a></h1><p>Story.</p><ul><li><a>One</a><li><a>Two</a><li><a>Three</a><li><a>Four</a>"
     "</ul></article>", "Linked head\n\nStory.\n\nOne\n\nTwo\n\nThree\n\nFour"),
    (f"<div><p>{'First half. ' * 30}</p></div><div class=ad>Buy</div><div><p>{'Second one. ' * 8}</p></div>",
     f"{('First half. ' * 30).strip()}\n\n{('Second one. ' * 8).strip()}"),
    ("<div class='page with-sidebar'><nav><a>Home</a></nav><article><p>Story.</p></article><div class=sidebar>Side</div></div>",
     "Story."),
    ("<form id=search-page><div class='no-sidebar'><p>A story without an article element.</p><p>End.</p></div></form>",
     "A story without an article element.\n\nEnd."),
    (f"<article><p>Story.</p></article><div class=comments><article>{'Reply. ' * 90}</article></div>", "Story."),
    (f"<article><h2 id='social-impact'>Head</h2><p>{'Story. ' * 9}</p><section id='feedback-loops'><p>Loops.</p></section>"
     "<p data-id='promo-7'>One.</p><p title='The hidden cost'>Two.</p><div class='related-posts'>More</div></article>",
     f"Head\n\n{('Story. ' * 9).strip()}\n\nLoops.\n\nOne.\n\nTwo."),
    ("<article><p title=it's>First.</p><p class=\"lead\"\">It's second.</p></article>", "First.\n\nIt's second."),
    (f"<main><article><p>{'Story. ' * 40}</p></article><article><h3><a href=x>Next one</a></h3><p>Read it.</p></article></main>",
     ("Story. " * 40).strip()),
    (f"<article><p>{'Story. ' * 40}</p><div class=comments><p>{'Reply. ' * 90}</p></div></article>", ("Story. " * 40).strip()),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_extracted_pages(spark):
    pages = spark.createDataFrame([(1, None, "<p>é x</p>", "t"), (1, "u", None, "t")], "page_id int, url string, html string, text string")
    assert [(r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()] == [("é x", 3), ("", 0)]


@pytest.mark.parametrize("operator", [similar_documents, drop_repeated_passages, pack_documents, drop_site_boilerplate])
def test_empty_tables(documents, operator):
    assert operator(documents.limit(0)).count() == 0
