"""Targets, schedule and words taken of a source mix."""

from __future__ import annotations

import pytest

from railwatch.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share out again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 10, "b": 1000, "c": 500, None: 40},
        {"a": 0, "b": 7},
        {"a": 0},
        {f"s{i:02}": (i * 37) % 101 for i in range(20)},
        {"Z": 5, "a": 900, "é": 3},
    ],
)
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_every_source_takes_its_target_and_no_document_more_than_three_times_its_size(spark, documents):
    rows = [(i, "w " * (i % 60), ["a", "b", None, "c"][i % 4]) for i in range(300)] + [(7, "w " * 7, "c")] * 3
    docs = documents(*rows, (900, None, "a"), (None, "one two", "b"))
    pieces = mixing.mix(docs, block_words=16)
    taken = pieces.groupBy("row_id", "source_size", "size", "target").agg({"length": "sum"}).toPandas()
    assert len(taken) == docs.count()
    taken.columns = ["row_id", "source_size", "size", "target", "taken"]
    assert (taken["taken"] <= 3 * taken["size"]).all()
    by_source = taken.groupby(["source_size", "target"])["taken"].sum()
    for (_, target), words in by_source.items():
        assert words == round(target)


def test_any_stretch_of_the_schedule_holds_sources_in_their_shares(spark):
    targets = spark.createDataFrame([("a", 1, 6000.0), ("b", 1, 3000.0), ("c", 1, 1000.0)], "source string, source_size long, target double")
    slots = mixing.slot_schedule(targets, block_words=10).orderBy("slot").toPandas()
    assert slots["source"].value_counts().to_dict() == {"a": 600, "b": 300, "c": 100}
    for at in range(0, 1000, 100):
        assert abs((slots["source"][at : at + 100] == "a").sum() - 60) <= 5
    for _, own in slots.groupby("source"):
        assert own["block"].tolist() == list(range(len(own)))


def test_empty_table_and_clashing_columns(spark, documents):
    docs = documents((1, "a b", "x"))
    assert mixing.mix(docs.limit(0)).count() == 0
    wide = docs.selectExpr("*", "1 as size", "2 as target", "3 as slot", "4 as row_id")
    assert mixing.mix(wide).agg({"length": "sum"}).first()[0] == 2
