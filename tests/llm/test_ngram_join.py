"""Near-duplicate components against comparing every pair."""

from __future__ import annotations

import random
import re

import pytest

from railwatch.llm import ngram_join
from railwatch.llm.components import components


def plain(rows):
    """doc_id, set size and smallest id of the component of every row."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    smallest: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[top(i)] = min(smallest.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), smallest[top(i)]) for i, (doc_id, _) in enumerate(rows))


def texts(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnopqrst")
    rows = []
    passage = " ".join(word() for _ in range(40))
    for family in range(12):
        base = [word() for _ in range(rng.choice([4, 9, 30, 120, 200]))]
        for _ in range(rng.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [f"{passage} {' '.join(word() for _ in range(30))}" for _ in range(30)]
    rows += ["", None, "", "one", "One", "a b c d", "A b\tc\nd", "a b c d e", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [(i * 3 % 1009, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_comparing_every_pair(documents, seed):
    rows = texts(seed)
    found = ngram_join.near_duplicates(documents(*rows).repartition(5)).collect()
    assert sorted(tuple(r) for r in found) == plain(rows)


def test_repeated_rows_empty_table_and_clashing_columns(documents):
    docs = documents((1, "a b c d e f"), (1, "a b c d e f"), (2, "other"))
    wide = docs.selectExpr("*", "1 as code", "2 as size", "3 as component")
    assert sorted(tuple(r) for r in ngram_join.near_duplicates(wide).collect()) == [(1, 2, 1), (1, 2, 1), (2, 1, 2)]
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (103, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}
