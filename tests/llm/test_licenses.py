"""Licence phrases and notices against a plain search."""

from __future__ import annotations

import re

from railwatch.llm import licenses

TEXTS = [
    "All rights reserved. CC-BY cc by",
    "Some words.\nReleased under the MIT License.\nMore CC BY CC BY text",
    "GNU General  Public\nLicense; gnu general public licence",
    "All rights are reserved",
    "licensed under an apache license, version 2.0 " + "word " * 200,
    "",
    None,
    "éall rights reserved",
    "x " * 5000 + "all rights reserved",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(label, i) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(hits)


def test_phrases_match_plain_search(documents):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    found = licenses.find_licenses(documents(*rows, (0, TEXTS[0]))).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        assert (r["n_words"], sorted((p["label"], p["at"]) for p in r["places"] or [])) == plain(TEXTS[r["doc_id"]])


def test_notices_reach_the_containment(documents):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    found = {r["doc_id"]: r for r in licenses.find_licenses(documents(*rows)).collect()}
    assert found[1]["notices"] == ["mit"] and found[1]["containment"] == 1
    assert found[4]["notices"] == ["apache-2.0"] and 0.8 <= found[4]["containment"] < 1
    assert not found[3]["notices"] and not found[5]["notices"] and not found[6]["notices"]


def test_notice_at_every_place_of_a_long_line(documents):
    notice = "this work is licensed under the gnu general public license version 3"
    rows = [(i, " ".join(["filler"] * i + [notice] + ["end"] * 70)) for i in range(0, 100, 7)]
    assert all("gpl-3.0" in r["notices"] for r in licenses.find_licenses(documents(*rows)).collect())


def test_notice_wrapped_over_lines(documents):
    bsd = "Redistribution and use in source and binary forms, with or without\n{}modification, are permitted provided that"
    narrow = "\n".join("this work is licensed under the gnu general public license version 3".split())
    rows = [(1, bsd.format("")), (2, "# " + bsd.format("# ")), (3, "filler\n" * 50 + narrow + "\nend" * 70)]
    found = {r["doc_id"]: r for r in licenses.find_licenses(documents(*rows)).collect()}
    assert found[1]["notices"] == found[2]["notices"] == ["bsd"] and found[1]["containment"] == 1
    assert "gpl-3.0" in found[3]["notices"]


def test_empty_table_and_clashing_columns(documents):
    docs = documents((1, "cc by"))
    assert licenses.find_licenses(docs.limit(0)).count() == 0
    wide = docs.selectExpr("*", "'x' as word", "'y' as label", "1 as places", "2 as row_id")
    assert licenses.find_licenses(wide).first()["places"][0]["label"] == "cc-by"
