"""Remove passages that already occur earlier in the corpus.

Every run of WINDOW words is compared by hash. Documents are read in runs of
bounded size. Inside a run, the earliest place of each window is found by
sorting; only that place travels on, so a passage costs one entry per run
however many copies the run holds. Blocks of hashes then find the earliest
place of all, and each run hears which of its places are not it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored
from railwatch.llm.words import from_planes, hashed_words, text_bytes, to_planes, windows

WINDOW = 20
BLOCKS = 64
#: Bytes of text for which a block is planned, so that one fits a task.
BLOCK_BYTES = 32 << 20
#: Bytes of text in a run, unless a single document is longer.
RUN_BYTES = 16 << 20
_LAST = (1 << 63) - 1
#: Only these bytes part words; str.split() would also cut at other blanks.
_WORD = re.compile(rb"[^\x09-\x0D ]+")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    offsets = text_bytes(batch["text"])[1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + RUN_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _run_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window hashes, the word each starts at, and the first word of every text, counted through the run."""
    hashes, at, first, before = [], [], [np.zeros(1, np.int64)], 0
    for _, _, _, words in hashed_words(texts):
        found, starts = windows(words, size)
        hashes.append(found)
        at.append(starts + before)
        first.append(words.first[1:] + before)
        before += len(words.hashes)
    return np.concatenate(hashes), np.concatenate(at), np.concatenate(first)


def _places(docs: DataFrame, blocks: int, size: int) -> DataFrame:
    """For every run and block, the earliest place of each window, with the documents that these lie in.

    The row of block 0 also describes all documents of the run and its repeats.
    """
    schema = pa.schema([("run", pa.int64()), ("block", pa.int32()), *((n, pa.binary()) for n in ("hashes", "at", "ids", "first", "about", "repeats"))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for run in _runs(batch):
                ids, codes = run["id"].to_numpy(), run["code"].to_numpy()
                order = np.lexsort((codes, ids))
                same = np.append(False, (np.diff(ids[order]) == 0) & (np.diff(codes[order]) == 0))
                order = order[~same]
                ids, codes = ids[order], codes[order]
                hashes, at, first = _run_windows(run["text"].take(pa.array(order)), size)
                # Texts are in order of id, so the first place in a stable sort is the earliest.
                order = np.argsort(hashes, kind="stable")
                hashes, at = hashes[order], at[order]
                opens = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                text = np.searchsorted(first, at, "right") - 1
                earliest = np.repeat(opens, np.diff(np.append(opens, len(hashes))))
                late = (ids[text] != ids[text[earliest]]) | (at - first[text] != (at - first[text])[earliest])
                repeats, hashes, at, text = np.sort(at[late]), hashes[~late], at[~late], text[~late]
                block = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
                bounds = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
                for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
                    if i == j and b:
                        continue
                    used = np.unique(text[i:j])
                    about = [np.stack([ids, codes, first[:-1]]).tobytes(), to_planes(repeats.astype(np.uint32))] if b == 0 else [None, None]
                    row = [number, b, to_planes(hashes[i:j]), at[i:j].astype(np.uint32).tobytes(), to_planes(ids[used]), to_planes(first[used].astype(np.uint32)), *about]
                    yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)
                number += 1

    binary = ", ".join(f"{n} binary" for n in schema.names[2:])
    return docs.mapInArrow(split, f"run long, block int, {binary}")


def _late_places(block: pa.Table) -> pa.Table:
    """Per run, the places whose window starts earlier in another run."""
    hashes, ids, starts, runs, places = [], [], [], [], []
    for k, row in enumerate(block.select(["hashes", "at", "ids", "first"]).to_pylist()):
        at, first = np.frombuffer(row["at"], np.uint32), from_planes(row["first"], np.uint32)
        text = np.searchsorted(first, at, "right") - 1
        hashes.append(from_planes(row["hashes"], np.uint64))
        ids.append(from_planes(row["ids"], np.int64)[text])
        starts.append(at - first[text])
        runs.append(np.full(len(at), k, np.int32))
        places.append(at)
    hashes, ids, starts, runs, places = map(np.concatenate, (hashes, ids, starts, runs, places))
    order = np.argsort(hashes, kind="stable")
    again = np.append(False, hashes[order][1:] == hashes[order][:-1])[: len(order)]
    order = order[again | np.append(again[1:], False)]  # windows of one place need no further look
    order = order[np.lexsort((starts[order], ids[order], hashes[order]))]
    hashes, ids, starts, runs, places = (x[order] for x in (hashes, ids, starts, runs, places))
    opens = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    earliest = np.repeat(opens, np.diff(np.append(opens, len(hashes))))
    late = (ids != ids[earliest]) | (starts != starts[earliest])
    found = [np.sort(places[late & (runs == k)]).tobytes() for k in range(len(block))]
    return pa.table({"run": block["run"], "late": pa.array(found, pa.binary()), "about": block["about"], "repeats": block["repeats"]})


def repeated_spans(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Spans of words of ``docs`` (id, code, text) that windows starting earlier elsewhere cover.

    Returns id, code, ``begins`` and ``ends`` (word numbers, from 0, ends excluded) of the texts that have any.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(BLOCKS, -(-total // BLOCK_BYTES))
    late = _places(docs, blocks, size).repartition(blocks, "block").groupBy("block").applyInArrow(
        _late_places, "run long, late binary, about binary, repeats binary"
    )

    def spans(run: pa.Table) -> pa.Table:
        about, repeats = next((a.as_py(), r.as_py()) for a, r in zip(run["about"], run["repeats"]) if a.is_valid)
        ids, codes, first = np.frombuffer(about, np.int64).reshape(3, -1)
        places = np.concatenate([from_planes(repeats, np.uint32), *(np.frombuffer(x.as_py(), np.uint32) for x in run["late"])]).astype(np.int64)
        places.sort()
        text = np.searchsorted(first, places, "right") - 1
        # A span ends where the next window starts behind it or in another text.
        opens = np.append(True, (np.diff(places) > size) | (np.diff(text) > 0))[: len(places)]
        begin = np.flatnonzero(opens)
        end = places[np.append(begin[1:], len(places)) - 1] + size if len(begin) else begin
        begin, text = places[begin], text[begin]
        own, at = np.unique(text, return_index=True)
        offsets = pa.array(np.append(at, len(text)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x - first[text])) for x in (begin, end)]
        return pa.table([pa.array(ids[own]), pa.array(codes[own]), *lists], ["id", "code", "begins", "ends"])

    return stored(late, "late").groupBy("run").applyInArrow(spans, "id long, code long, begins array<long>, ends array<long>")


def _without(text: bytes, begins: list[int], ends: list[int]) -> bytes:
    """``text`` without the words of some spans; of the blanks around a span, those with more line breaks stay."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for begin, end in zip(begins, ends):
        left = words[begin - 1][1] if begin else 0
        right = words[end][0] if end < len(words) else len(text)
        before, after = text[left : words[begin][0]], text[words[end - 1][1] : right]
        kept.append(text[at:left])
        if begin:
            kept.append(max(after, before, key=lambda blanks: blanks.count(b"\n")) if end < len(words) else after)
        at = right
    return b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, a whole number, text and any others) without passages that start earlier.

    A word goes if a window of ``size`` words covers it whose words also start
    in a document of smaller doc_id, or earlier in the same one; a null doc_id
    comes last. The rest of ``text`` stays as it is, with its line breaks and
    indentation; ``n_words`` and ``n_removed`` are added. Repeated rows are the
    same document and get the same result. A null text has no words and becomes
    empty.
    """
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_code": F.xxhash64("text")})
    found = repeated_spans(keyed.select(F.col("_id").alias("id"), F.col("_code").alias("code"), "text"), size)
    found = stored(found, "spans").groupBy(F.col("id").alias("_at_id"), F.col("code").alias("_at_code")).agg(F.first("begins").alias("_begins"), F.first("ends").alias("_ends"))
    joined = keyed.join(found, (F.col("_id") == F.col("_at_id")) & (F.col("_code") == F.col("_at_code")), "left")
    names = docs.columns
    joined = joined.select(*names, "_begins", "_ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _runs(whole):
                texts, words, removed = [], [], []
                begins, ends = batch["_begins"].to_pylist(), batch["_ends"].to_pylist()
                for text, begin, end in zip(batch["text"], begins, ends):
                    own = (text.as_py() or "").encode()
                    texts.append(_without(own, begin, end) if begin else own)
                    words.append(len(own.split()))
                    removed.append(sum(end) - sum(begin) if begin else 0)
                columns = {name: batch[name] for name in names} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
                columns |= {"n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents of ``folder``; counts and a digest of the words kept, joined by one space."""
    kept = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x09-\x0D ]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
