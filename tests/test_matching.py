"""Companies entered twice, against a comparison of all names with each other."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from churnwise.operators import matching
from churnwise.plans import activity, quality
from tests.conftest import data_root


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(name: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in " ".join(part for part in name.split(" ") if part))


def expected(companies) -> set[tuple]:
    named = sorted((i, n, plain(n)) for i, n in companies if n is not None and plain(n))
    return {(a, b, m, n, d) for (a, m, p), (b, n, q) in combinations(named, 2)
            if abs(len(p) - len(q)) <= 2 and (d := edits(p, q)) <= 2}


def test_names_within_two_edits_at_every_length(spark):
    # Made-up names, each with misspelt copies.
    pick, names = random.Random(3), []
    for size in [0, 1, 2, 3, 9, 20, 29, 30, 31, 32, 33, 34, 35, 64, 300]:
        for _ in range(4):
            name = "".join(pick.choice("abC é한𝒳") for _ in range(size))
            names.append(name)
            for _ in range(6):
                letters = list(names[-1] if pick.random() < 0.5 else name)
                for _ in range(pick.randint(1, 2)):
                    at = pick.randint(0, len(letters))
                    letters[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "한"])
                names.append("".join(letters))
    companies = [(f"C{i}", name) for i, name in enumerate([None, "  ", "Norvex Ltd", " norvx  LTD", "NORVEX LTD", *names])]
    found = [tuple(r) for r in matching.duplicate_companies(
        spark.createDataFrame(companies, "company_id string, company_name string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(companies)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_stored_companies(spark, scale):
    folder = f"{data_root()}/{scale}"
    companies = [(r.company_id, r.company_name) for r in activity.company_latest_snapshot(spark, folder).collect()]
    found = [tuple(r) for r in quality.crm_duplicate_companies(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(companies)
