"""Filter URLs by rules and, where none fits, by character language models.

Two Markov models of variable order are built from the URLs that the rules
decide: one from the accepted, one from the rejected. A character's
probability mixes the counts after its last three characters with those after
fewer, down to the character alone. A URL is accepted when its mean
log-likelihood difference per character reaches a threshold that is calibrated
on ruled URLs kept out of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A rule is a host, which stands for its subdomains too, and the start of a path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Longest run of characters that is counted: a character and those before it.
ORDER = 4
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 4.0
#: One in so many ruled URLs calibrates the threshold instead of being counted.
HELD_OUT = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty where ``url`` is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def _grams(urls: DataFrame) -> DataFrame:
    """A row per character of each URL: ``gram`` is the character after the ORDER - 1 before it."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), F.col("url"))
    places = F.when(F.length("url") > 0, F.sequence(F.lit(1), F.length("url")))
    return urls.withColumn("_at", F.explode(places)).withColumn("gram", F.substring(padded, F.col("_at"), F.lit(ORDER))).drop("_at")


def gram_scores(counts: DataFrame) -> DataFrame:
    """Log-likelihood difference of every gram of ``counts`` (gram, accepted, rejected)."""
    table = counts
    for size in range(1, ORDER + 1):
        key, context = F.substring("gram", ORDER - size + 1, size), F.substring("gram", ORDER - size + 1, size - 1)
        table = table.withColumn("_key", key).withColumn("_context", context)
        for name, by in (("n", "_key"), ("of", "_context")):
            sums = counts.groupBy((key if by == "_key" else context).alias(by)).agg(
                F.sum("accepted").alias(f"{name}_accepted"), F.sum("rejected").alias(f"{name}_rejected")
            )
            table = table.join(sums, by)
        for side in ("accepted", "rejected"):
            shorter = F.lit(1 / 256) if size == 1 else F.col(f"p_{side}")
            estimate = (F.col(f"n_{side}") + SMOOTHING * shorter) / (F.col(f"of_{side}") + SMOOTHING)
            table = table.withColumn(f"p_{side}", estimate)
        table = table.select("gram", "p_accepted", "p_rejected")
    return table.select("gram", (F.log("p_accepted") - F.log("p_rejected")).alias("score"))


def url_scores(urls: DataFrame) -> DataFrame:
    """Score every distinct URL of ``urls`` (url, verdict; null where no rule decides).

    Returns url, verdict, ``held_out`` and ``score``, the mean difference per
    character. Null and empty URLs have no score and no row.
    """
    distinct = urls.where("length(url) > 0").groupBy("url").agg(F.first("verdict").alias("verdict"))
    kept_out = F.col("verdict").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0)
    grams = _grams(distinct.withColumn("held_out", kept_out))
    counted = lambda verdict: F.count_if((F.col("verdict") == verdict) & ~F.col("held_out"))
    counts = stored(grams.groupBy("gram").agg(counted("allow").alias("accepted"), counted("block").alias("rejected")), "grams")
    scored = grams.join(gram_scores(counts), "gram").groupBy("url", "verdict", "held_out")
    return scored.agg(F.avg("score").alias("score"))


def threshold(scores: DataFrame) -> float:
    """Score between the held-out accepted and rejected URLs, nearer to the class that scatters less; 0 without both."""
    held = scores.where("held_out").groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    by = {r["verdict"]: r for r in held.collect()}
    if len(by) < 2:
        return 0.0
    a, b = by["allow"], by["block"]
    spread = a["spread"] + b["spread"]
    return (a["mean"] * b["spread"] + b["mean"] * a["spread"]) / spread if spread else (a["mean"] + b["mean"]) / 2


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add host, path, rule, score and verdict to ``pages`` (needs url).

    Every row stays. Where no rule fits, the verdict is the model's; a URL that
    is null or empty has nothing to score and is blocked.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.drop("host", "path", "rule", "score", "verdict").withColumns({"host": host, "path": path})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    ruled = ruled.withColumn("_ruled", verdict)
    scores = stored(url_scores(ruled.select("url", F.col("_ruled").alias("verdict"))), "url-scores")
    least = threshold(scores)
    judged = ruled.join(scores.select("url", "score"), "url", "left")
    by_model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("_ruled", by_model)).drop("_ruled")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of ``folder``."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
