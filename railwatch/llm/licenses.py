"""Find licence notices by an exact set-similarity join against templates.

A text is cut into blocks of at most BLOCK_WORDS consecutive words that overlap
by half, so a notice of up to half that length lies whole in one, also where it
is wrapped over several lines.
A template is found where a block holds at least THRESHOLD of its distinct
words. Template words are ordered by how often they occur in all documents,
rarest first. A block that reaches the threshold must hold one of the first
few words of that order (prefix filter), must have enough template words
(length filter) and must have enough left after the first shared one
(positional filter); only such pairs are counted in full.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that mark a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wording of licence notices, with the label each stands for.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
THRESHOLD = 0.8
BLOCK_WORDS = 64


def _lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, NOT_WORD), lambda w: w != "")


def word_order(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> list[str]:
    """The words of the templates, rarest in all of ``docs`` first (ties by the word).

    At most one row per template word reaches the driver.
    """
    vocabulary = sorted({w for t in templates for w in t.split()})
    words = docs.select(F.explode(F.split(_lowered(F.col("text")), NOT_WORD)).alias("word"))
    counts = {r["word"]: r["count"] for r in words.where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _template_prefixes(spark: SparkSession, order: list[str], templates: dict[str, str], threshold: float) -> DataFrame:
    """A row per template and word of its prefix: one of these words is in every block that reaches the threshold."""
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for text, label in templates.items():
        tokens = sorted(set(text.split()), key=rank.__getitem__)
        need = ceil(threshold * len(tokens) - 1e-9)
        rows += [(w, i, label, tokens, need) for i, w in enumerate(tokens[: len(tokens) - need + 1])]
    return spark.createDataFrame(rows, "word string, place int, label string, tokens array<string>, need int")


def _places(words: Column, phrase: str) -> Column:
    """Starts of the places where the words of ``phrase`` follow each other in ``words``."""

    def here(at: Column) -> Column:
        same = F.lit(True)
        for i, part in enumerate(phrase.split()):
            same = same & F.coalesce(F.get(words, at + i) == part, F.lit(False))
        return same

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _phrase_places(text: Column) -> Column:
    """Array of (label, at) for every place of every phrase; null where the text holds none."""
    loose = "|".join(NOT_WORD.join(p.split()) for p in PHRASES)

    def labelled(words: Column, phrase: str) -> Column:
        return F.transform(
            _places(words, phrase), lambda at: F.struct(F.lit(PHRASES[phrase]).alias("label"), at.alias("at"))
        )

    def found(words: Column) -> Column:
        return F.concat(*(labelled(words, phrase) for phrase in PHRASES))

    return F.when(text.rlike(loose), F.get(F.transform(F.array(_words(text)), found), F.lit(0)))


def _blocks(text: Column) -> Column:
    """Overlapping runs of words of ``text``, each with what stands between them."""
    halves = F.regexp_extract_all(text, F.lit(f"(?:{WORD}+(?:{NOT_WORD}+)?+){{1,{BLOCK_WORDS // 2}}}+"), F.lit(0))

    def joined(half: Column) -> Column:
        last = F.greatest(F.size(half) - 2, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.concat(F.get(half, i), F.coalesce(F.get(half, i + 1), F.lit("")))
        )

    return F.flatten(F.transform(F.array(halves), joined))


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence phrases and notices of every document.

    ``docs`` needs doc_id and text; other columns are ignored, a null text is
    empty, repeated rows each get a row. Returns doc_id, n_words, ``places``
    (label and first word of each phrase found, or null), ``notices`` (labels
    of the templates found) and ``containment`` (the best one, 0 if none).
    """
    order = word_order(docs, templates)
    prefixes = _template_prefixes(docs.sparkSession, order, templates, threshold)
    any_prefix = "|".join(sorted({r["word"] for r in prefixes.select("word").collect()}))
    may_match = rf"(?<![0-9a-z])(?:{any_prefix})(?![0-9a-z])"
    blocks = F.when(F.col("_text").rlike(may_match), F.filter(_blocks(F.col("_text")), lambda x: x.rlike(may_match)))
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", _lowered(F.col("text")).alias("_text"))
    found = texts.select(
        "row_id",
        "doc_id",
        F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_words"),
        _phrase_places(F.col("_text")).alias("places"),
        blocks.alias("_blocks"),
    )
    blocks = found.withColumn("_block", F.explode_outer("_blocks")).withColumn("_block", _words(F.col("_block"))).drop("_blocks")
    # The order's own array keeps the shared words rarest first.
    common = blocks.withColumn("_common", F.array_intersect(F.array(*map(F.lit, order)), "_block")).drop("_block")
    pairs = common.select("*", F.posexplode_outer("_common").alias("_at", "word")).join(prefixes, "word", "left")
    shared = F.size(F.array_intersect("tokens", "_common"))
    enough = (F.least(F.size("tokens") - F.col("place"), F.size("_common") - F.col("_at")) >= F.col("need")) & (shared >= F.col("need"))
    return (
        pairs.withColumn("_hit", F.when(enough, F.struct("label", (shared / F.size("tokens")).alias("share"))))
        .groupBy("row_id", "doc_id", "n_words")
        .agg(
            F.first("places").alias("places"),
            F.collect_set("_hit.label").alias("notices"),
            F.coalesce(F.max("_hit.share"), F.lit(0.0)).alias("containment"),
        )
        .drop("row_id")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of all documents of ``folder``, a row per document.

    ``score`` is 1 where a phrase stands, else the best containment of a template.
    """
    found = find_licenses(read(spark, folder, "documents"))
    places = F.coalesce("places", F.array().cast("array<struct<label:string,at:int>>"))
    base = F.array_sort(F.array_distinct(places["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["at"]).cast("long").alias("first_word"),
        F.array_max(places["at"]).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices")), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.col("containment")).alias("score"),
    )
