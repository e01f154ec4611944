"""Rules, address parts and the character models."""

from __future__ import annotations

from railwatch.llm import url_filter

SCHEMA = "page_id long, url string"


def test_parts_and_longest_rule(spark):
    rows = {
        "http://a.Example.ORG/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/"),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1"),
        "http://example.org/en/2#a?b": ("example.org", "/en/2", "org/"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
        "http://x.com/fr/1": ("x.com", "/fr/1", "com/fr/"),
        "http://x.org": ("x.org", "", None),
        "http://x.org?a=/b": ("x.org", "", None),
        "no scheme.org/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "://": ("", "", None),
    }
    pages = spark.createDataFrame(list(enumerate(rows)), SCHEMA)
    found = {r["url"]: r for r in url_filter.judge_urls(pages).collect()}
    for url, (host, path, rule) in rows.items():
        assert (found[url]["host"], found[url]["path"], found[url]["rule"]) == (host, path, rule), url
        assert found[url]["verdict"] in ("allow", "block")
    assert found["http://a.Example.ORG/es/1?x=/"]["verdict"] == "block"


def test_models_separate_urls_that_resemble_ruled_ones(spark):
    good = [f"http://site{i}.org/garden/flowers-{i}" for i in range(200)]
    bad = [f"http://site{i}.com/de/xxwin{i}casino" for i in range(200)]
    asked = ["http://site7.net/garden/flowers-9", "http://site8.net/de/xxwin5casino"]
    pages = spark.createDataFrame(list(enumerate(good + bad + asked + asked)), SCHEMA)
    found = url_filter.judge_urls(pages).where("rule is null").collect()
    assert len(found) == 4
    for r in found:
        assert r["verdict"] == ("allow" if r["url"] == asked[0] else "block")


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], SCHEMA)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    wide = pages.selectExpr("*", "1 as score", "2 as host", "3 as gram", "4 as verdict")
    assert url_filter.judge_urls(wide).first()["verdict"] == "allow"
