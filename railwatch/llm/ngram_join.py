"""Join near-duplicate documents by the Jaccard similarity of their word n-grams.

The product of the document by n-gram incidence matrix with its transpose holds
the overlap of every pair of documents. Only parts of it are built:

1. Documents with equal sets count once. Each block of n-grams counts, per
   document, those that another set holds too. A document with too few of them
   for its size links with nothing; most documents end here.
2. The rest is dealt so that similar sets come together, a bounded number at a
   time. Each such block multiplies its own incidence matrix, n-grams in strips,
   and joins the sets that reach the threshold. One set of each group goes on to
   the next turn, which deals them differently.
3. Two sets can only link if they share one of their first few n-grams, rarest
   first (how many follows from their size). Wherever such a list still holds
   several groups, pairs across them are bounded by size and place and then
   compared one by one, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.components import components
from railwatch.llm.storage import read, stored
from railwatch.llm.words import from_planes, hashed_words, mix, text_bytes, to_planes, windows

WORDS = 5
#: A pair links when PERCENT of the union's n-grams are common.
PERCENT = 80
BLOCKS = 64
#: Bytes of text for which a block is planned, so that one fits a task.
BLOCK_BYTES = 32 << 20
#: Bytes and number of texts whose n-grams are held at once; a longer text is taken alone.
RUN_BYTES, _RUN_ROWS = 8 << 20, 60_000
_MARK = np.uint16(65535)
#: Sets multiplied at once, by number and bytes, and the n-grams of a strip.
_SETS, _SET_BYTES, _STRIP = 256, 4 << 20, 2048
#: Parts into which sets of one key are dealt at each turn; at first a common key must not meet in one task.
_SALTS = (64, 1, 1)
#: Turns in which a set is compared with a few drawn from other groups, likeliest first, before all that are left.
_DRAWS, _PARTNERS = 1, 8


def ngram_sets(column: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word runs of every text, A-Z lower-cased.

    A text of fewer words is one run; one without words has none.
    """
    for start, stop, _, words in hashed_words(column, lower=True):
        hashes, at = windows(words, size)
        first = np.searchsorted(at, words.first)
        for i in range(stop - start):
            own = hashes[first[i] : first[i + 1]]
            count = words.first[i + 1] - words.first[i]
            if 0 < count < size:
                short = words.hashes[words.first[i] : words.first[i + 1]] * np.arange(1, 2 * count, 2, dtype=np.uint64)
                own = mix(short.sum(keepdims=True) + np.uint64(count))
            yield np.unique(own)


def set_code(hashes: np.ndarray) -> int:
    """A 64-bit identifier of a set of hashes; 0 for the empty set."""
    return int((mix(hashes ^ np.uint64(0xA5A5A5A5)).sum() | np.uint64(1)).astype(np.int64)) if len(hashes) else 0


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    offsets = text_bytes(batch["text"])[1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + RUN_BYTES, "right")) - 1)
        stop = min(stop, start + _RUN_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def _incidence(docs: DataFrame, blocks: int) -> DataFrame:
    """Per run of documents (doc_id, key, text): a description of each, and for every block the n-grams that must be compared elsewhere.

    An n-gram of several sets of the run is counted here and leaves as a mark,
    so a block gets it once per run however common it is. A block hears only of
    the sets whose n-grams it gets.
    """
    names = ["hashes", "owners", "codes", "about"]
    schema = pa.schema([("block", pa.int32()), *((n, pa.binary()) for n in names[:3]), ("doc_ids", pa.list_(pa.int64())), ("about", pa.binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _runs(whole):
                sets = list(ngram_sets(batch["text"]))
                codes = np.array([set_code(s) for s in sets], np.int64)
                sizes = np.array([len(s) for s in sets], np.int64)
                _, once = np.unique(codes, return_index=True)
                hashes = np.concatenate([sets[i] for i in once])
                del sets
                owners = np.repeat(once, sizes[once]).astype(np.uint16)
                order = np.argsort(hashes)
                hashes, owners = hashes[order], owners[order]
                opens = np.ones(len(hashes), bool)
                opens[1:] = hashes[1:] != hashes[:-1]
                lengths = np.diff(np.append(np.flatnonzero(opens), len(hashes)))
                common = np.repeat(lengths > 1, lengths)
                counts = np.bincount(owners[common], minlength=len(codes))
                owners[common] = _MARK
                hashes, owners = hashes[opens], owners[opens]
                block = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
                bounds = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
                for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
                    if i == j and b:
                        continue
                    used, owner = np.unique(owners[i:j], return_inverse=True)
                    # The mark is the greatest owner and gets code 0, which no set has.
                    own = np.where(used == _MARK, 0, np.append(codes, 0)[np.minimum(used, len(codes))])
                    about = [batch["doc_id"].to_pylist(), np.stack([codes, sizes, counts, batch["key"].to_numpy()]).tobytes()] if b == 0 else [None, None]
                    row = [b, to_planes(hashes[i:j]), owner.astype(np.uint16).tobytes(), own.tobytes(), *about]
                    yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

    return docs.mapInArrow(split, "block int, hashes binary, owners binary, codes binary, doc_ids array<long>, about binary")


def _block_counts(block: pa.Table) -> pa.Table:
    """Per set, how many n-grams of this block another set holds; rows of the first block also describe the documents."""
    hashes, codes, tables = [], [], []
    for hashed, owners, own, ids, about in zip(*(block[c] for c in ("hashes", "owners", "codes", "doc_ids", "about"))):
        hashes.append(from_planes(hashed.as_py(), np.uint64))
        codes.append(np.frombuffer(own.as_py(), np.int64)[np.frombuffer(owners.as_py(), np.uint16)])
        if about.is_valid:
            code, size, count, key = np.frombuffer(about.as_py(), np.int64).reshape(4, -1)
            tables.append(pa.table({"code": code, "doc_id": ids.values, "key": key, "size": size, "shared": count}))
    hashes, codes = np.concatenate(hashes), np.concatenate(codes)
    order = np.lexsort((codes, hashes))
    hashes, codes = hashes[order], codes[order]
    first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    opens = np.flatnonzero(first)
    length = np.diff(np.append(opens, len(hashes)))
    # A mark (0) stands for several sets; else the first and last code differ if there are two.
    shared = (codes[opens] == 0) | (codes[opens] != codes[opens + length - 1])
    # Repeats of one set in other runs must not count twice.
    fresh = first | np.append(True, codes[1:] != codes[:-1])[: len(codes)]
    code, count = np.unique(codes[np.repeat(shared, length) & fresh & (codes != 0)], return_counts=True)
    nothing = pa.nulls(len(code), pa.int64())
    return pa.concat_tables([pa.table({"code": code, "doc_id": nothing, "key": nothing, "size": nothing, "shared": count}), *tables])


def _needed(size: Column) -> Column:
    """Least overlap of a set with any that it links with."""
    return F.ceil(size * PERCENT / 100)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b and others) whose sets reach the threshold."""
    left = sets.select(F.col("code").alias("a"), F.col("ngrams").alias("_left"))
    right = sets.select(F.col("code").alias("b"), F.col("ngrams").alias("_right"))
    both = pairs.join(left, "a").join(right, "b")
    overlap = F.size(F.array_intersect("_left", "_right"))
    union = F.size("_left") + F.size("_right") - overlap
    return both.where(overlap * 100 >= union * PERCENT).select(pairs.columns)


def _prefixes(sets: DataFrame) -> DataFrame:
    """code, size, ``shared``, ``ngram`` and ``place`` for the n-grams of which two linked sets share at least one.

    The rarest come first, so passages that many sets hold are seldom among
    them. N-grams of a single set fill places but are left out: ``shared``
    counts the others, and ``place`` is the n-gram's place among them.
    """
    each = sets.select("code", F.size("ngrams").alias("size"), F.explode("ngrams").alias("ngram"))
    counts = each.groupBy("ngram").count().where("count > 1")
    shared = each.join(counts, "ngram").groupBy("code", "size").agg(F.sort_array(F.collect_list(F.struct("count", "ngram"))).alias("_shared"))
    places = F.col("size") - _needed(F.col("size")) + 1 - (F.col("size") - F.size("_shared"))
    first = F.slice("_shared", F.lit(1), F.greatest(places, F.lit(0)).cast("int"))
    return shared.select("code", "size", F.size("_shared").alias("shared"), F.posexplode(first["ngram"]).alias("place", "ngram"))


def _may_link(other: str) -> Column:
    """Whether a row's set and the other one, whose columns start with ``other``, can reach the threshold.

    They hold n-grams in one order, so what comes before a common n-gram can
    only match there, and what comes after only after it.
    """
    place, shared, size = (F.col(f"{other}{name}") for name in ("place", "shared", "size"))
    most = F.least("place", place) + F.least(F.col("shared") - F.col("place"), shared - place)
    return most * (100 + PERCENT) >= (F.col("size") + size) * PERCENT


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair of ``sets``: their incidence matrix times its transpose, summed over strips of n-grams."""
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    column = np.cumsum(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]) - 1
    shared = np.bincount(column) > 1
    inside = shared[column]
    owners, column = owners[inside], (np.cumsum(shared) - 1)[column[inside]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    bounds = np.searchsorted(column, np.arange(0, shared.sum() + _STRIP, _STRIP))
    for strip, (i, j) in enumerate(zip(bounds, bounds[1:])):
        part = np.zeros((len(sets), _STRIP), np.float32)
        part[owners[i:j], column[i:j] - strip * _STRIP] = 1
        total += part @ part.T
    own = [len(s) for s in sets]
    np.fill_diagonal(total, own)
    return total


def leaders(sets: list[np.ndarray]) -> np.ndarray:
    """For each of ``sets`` the number of the one that stands for all it reaches through links: that of most overlap."""
    common, sizes = overlaps(sets), np.array([len(s) for s in sets])
    linked = common * 100 >= (sizes[:, None] + sizes - common) * PERCENT
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(axis=1)
        least = least[least]
        if np.array_equal(least, label):
            break
        label = least
    middle = (common * linked).sum(axis=1) / np.maximum(sizes, 1)
    order = np.lexsort((-middle, label))
    first = order[np.append(True, np.diff(label[order]) > 0)]
    found = np.zeros(len(sets), np.int64)
    found[label[first]] = first
    return found[label]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sets that come together; only those that stand for others or for themselves keep their ``ngrams``."""
    codes: list[int] = []
    sets: list[np.ndarray] = []

    def merged() -> pa.RecordBatch:
        leader, code = leaders(sets), np.array(codes)
        kept = [s if leader[i] == i else None for i, s in enumerate(sets)]
        return pa.RecordBatch.from_arrays([pa.array(code), pa.array(code[leader]), pa.array(kept, pa.list_(pa.int64()))], ["code", "leader", "ngrams"])

    size = 0
    for batch in batches:
        for code, ngrams in zip(batch["code"].to_pylist(), batch["ngrams"]):
            own = ngrams.values.to_numpy()
            if codes and (len(codes) == _SETS or size + own.nbytes > _SET_BYTES):
                yield merged()
                codes, sets, size = [], [], 0
            codes.append(code)
            sets.append(own)
            size += own.nbytes
    if codes:
        yield merged()


def _grouped(sets: DataFrame) -> DataFrame:
    """``code`` and ``component`` of all ``sets``: groups of linked sets, of which some may still be linked with each other."""
    labels = None
    for turn, salts in enumerate(_SALTS):
        # The least of hashes of a set's n-grams is equal for two sets as often as they are similar.
        key = F.array_min(F.transform("ngrams", lambda x: F.xxhash64(x, F.lit(turn))))
        dealt = sets.select("code", "ngrams", key.alias("_key"), F.pmod("code", F.lit(salts)).alias("_salt"))
        dealt = dealt.repartition("_key", "_salt").sortWithinPartitions("_key", "_salt", "code").select("code", "ngrams")
        merged = stored(dealt.mapInArrow(_merge, "code long, leader long, ngrams array<long>"), "merged")
        if labels is None:
            labels = merged.select("code", F.col("leader").alias("component"))
        else:
            labels = labels.join(merged.select(F.col("code").alias("component"), "leader"), "component").select("code", F.col("leader").alias("component"))
        sets = merged.where("ngrams is not null")
    return stored(labels, "grouped")


def _connected(sets: DataFrame) -> DataFrame:
    """``code`` and ``component`` of all ``sets`` (code, ngrams)."""
    labels = _grouped(sets)
    lists = stored(_prefixes(sets), "lists")
    columns = ["code", "component", "size", "shared", "place"]
    for turn in range(_DRAWS + 1):
        labelled = lists.join(labels, "code")
        drawn = F.min_by(F.struct(*columns), F.xxhash64("ngram", "code", F.lit(turn))).alias("member")
        groups = labelled.groupBy("ngram", "component").agg(F.count("*").alias("sets"), drawn).groupBy("ngram").agg(
            F.max_by("member", F.struct("sets", "component")).alias("largest"), F.count("*").alias("groups")
        )
        # Only lists whose sets are not all in one group need more work, and there the sets outside the largest one.
        open_lists = stored(labelled.join(groups.where("groups > 1").drop("groups"), "ngram"), "open-lists")
        outside = open_lists.where("component <> largest.component")
        apart = (F.col("component") != F.col("_component")) & _may_link("_")
        if turn < _DRAWS:
            # Each list offers one set of its largest group, so a large group costs no more than its lists.
            pairs = outside.select(*columns, *(F.col(f"largest.{c}").alias(f"_{c}") for c in columns)).where(apart)
        else:
            # A pair is taken from the first list that both are in, whatever others they share.
            order = F.sort_array(F.collect_list(F.struct("place", "ngram")))["ngram"].alias("_order")
            placed = open_lists.join(lists.groupBy("code").agg(order), "code").withColumn("before", F.slice("_order", F.lit(1), F.col("place"))).drop("_order")
            other = placed.select("ngram", *(F.col(c).alias(f"_{c}") for c in [*columns, "before"]))
            once = ((F.col("_component") == F.col("largest.component")) | (F.col("code") < F.col("_code"))) & ~F.arrays_overlap("before", "_before")
            pairs = placed.where("component <> largest.component").join(other, "ngram").where(apart & once)
        pairs = pairs.groupBy(F.col("code").alias("a"), F.col("_code").alias("b"), F.col("component").alias("of_a"), F.col("_component").alias("of_b")).count()
        if turn < _DRAWS:
            best = F.slice(F.sort_array(F.collect_list(F.struct("count", "b", "of_b")), asc=False), 1, _PARTNERS)
            pairs = pairs.groupBy("a", "of_a").agg(best.alias("_best")).select("a", "of_a", F.explode("_best").alias("_best")).select("a", "of_a", "_best.b", "_best.of_b")
        found = stored(_linked(pairs.select("a", "b", "of_a", "of_b"), sets).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "found")
        if not found.isEmpty():
            joined = components(found).select(F.col("node").alias("component"), F.col("component").alias("_joined"))
            labels = stored(labels.join(joined, "component", "left").select("code", F.coalesce("_joined", "component").alias("component")), "labels")
    return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (needs doc_id, a whole number, and text).

    component_id is the smallest doc_id that a row reaches through links, its
    own included; rows without doc_id link like others. Null and empty texts
    have no n-grams and link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(BLOCKS, -(-size // BLOCK_BYTES))
    counts = stored(_incidence(docs, blocks).repartition(blocks, "block").groupBy("block").applyInArrow(
        _block_counts, "code long, doc_id long, key long, size long, shared long"
    ), "counts")
    rows = counts.where("size is not null").select("doc_id", "code", F.col("size").alias("n_shingles"))
    # Counts from inside a run come with every document, those across runs from the blocks.
    totals = counts.groupBy("code").agg(F.max("size").alias("size"), F.sum("shared").alias("shared"), F.min("key").alias("key"))
    likely = stored(totals.where((F.col("size") > 1) & (F.col("shared") >= _needed(F.col("size")))).select("code", "key"), "likely")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _runs(whole):
                sets = list(ngram_sets(batch["text"]))
                lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([set_code(s) for s in sets], pa.int64()), lists], ["code", "ngrams"])

    texts = docs.join(likely.select("key"), "key", "left_semi").select("text")
    sets = texts.mapInArrow(with_sets, "code long, ngrams array<long>").dropDuplicates(["code"])
    labels = _connected(stored(sets, "sets"))
    labelled = rows.join(labels, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("_smallest"))
    found = labelled.join(smallest, (labelled["component"] == smallest["component"]) & (F.col("n_shingles") > 0), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of ``folder``."""
    return near_duplicates(read(spark, folder, "documents"))
