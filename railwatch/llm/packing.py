"""Pack tokenized documents into sequences of fixed length.

Documents become pieces of at most one sequence; pieces are dealt into large
random groups, and each group is packed by the sum-of-squares rule: a piece
goes where the squared counts of open sequences per remaining gap sum to the
least, which keeps gaps of every size at hand. The shortest pieces of a group
come last and fill the tightest gap that holds them. Groups differ only in
which pieces they hold, so a group's few part-filled sequences are the only
loss, whatever the size of the table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored

LENGTH = 2048
END_ID = 0
GROUP_PIECES = 50_000
#: Shares of a group's pieces, the shortest, that fill gaps at the end; the share that needs fewest sequences holds.
FILLERS = (0.3, 0.7)


#: How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(definition: str):
    """Fast encoder with the vocabulary of a byte-level BPE ``definition`` (the JSON text of a tokenizer file).

    Such a file writes every byte as a visible character: printable ones as
    themselves, the others in order from U+0100 on. Ids rise in merge order, so
    they serve as merge ranks.
    """
    import tiktoken

    known = json.loads(definition)
    special = {t["content"]: t["id"] for t in known["added_tokens"]}
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in visible}
    byte |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    ranks = {bytes(byte[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _steady_encoder(definition: str):
    """Slower encoder of the same ``definition`` that takes blank runs of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _encoded(texts: Iterable[str | None], definition: str) -> Iterator[np.ndarray]:
    """Token ids of each text and the end id."""
    encode = encoder(definition).encode_to_numpy
    for text in texts:
        try:
            ids = encode(text or "", allowed_special="all")
        except ValueError:
            # The fast encoder's pattern search runs out of stack on about a million blanks in a row.
            ids = _steady_encoder(definition).encode(text, add_special_tokens=False).ids
        yield np.append(ids, END_ID).astype("<u4")


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut them into pieces of at most ``length`` ids.

    Every document ends with END_ID; a null text counts as empty. Only
    documents over ``length`` are cut; their first piece takes what full pieces
    leave. Returns doc_id, piece, start, length and ``ids`` (little-endian
    unsigned 32-bit).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[int] = []
            made: list[tuple[int, int, int, bytes]] = []
            held = 0
            for row, ids in enumerate(_encoded((t.as_py() for t in batch["text"]), definition)):
                first = len(ids) % length or length
                bounds = [0, *range(min(first, len(ids)), len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    made.append((piece, a, b - a, ids[a:b].tobytes()))
                held += len(ids)
                if held > 4_000_000 or row == batch.num_rows - 1:
                    columns = [pa.array(x, f.type) for x, f in zip(zip(*made), schema)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *columns], ["doc_id", *schema.names])
                    rows, made, held = [], [], 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int, filler_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed in the order given but for the fillers."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    holding: list[list[int]] = [[] for _ in range(capacity + 1)]
    never = np.iinfo(np.int64).max
    full = np.flatnonzero(lengths == capacity)
    sequence[full] = np.arange(len(full))
    used = len(full)
    rest = np.flatnonzero(lengths < capacity)
    fillers = rest[np.argsort(lengths[rest], kind="stable")[: int(len(rest) * filler_share)]][::-1]
    is_filler = np.zeros(len(lengths), bool)
    is_filler[fillers] = True
    for filling, pieces in ((False, rest[~is_filler[rest]]), (True, fillers)):
        for i in pieces:
            size = int(lengths[i])
            open_gaps = count[size:] > 0
            if filling:
                gap = size + int(open_gaps.argmax()) if open_gaps.any() else capacity
            else:
                # Moving one sequence from gap g to gap g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
                change = np.where(open_gaps, count[: capacity + 1 - size] - count[size:], never)
                if open_gaps[0]:
                    change[0] = -count[size]
                change[-1] = count[capacity - size]
                gap = size + int(change.argmin())
            if gap == capacity:
                number, used = used, used + 1
            else:
                number = holding[gap].pop()
                count[gap] -= 1
            sequence[i], offset[i] = number, capacity - gap
            if gap > size:
                holding[gap - size].append(number)
                count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length and any others).

    ``pieces`` is read twice: to count it and to pack it.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("_order", F.xxhash64("doc_id", "piece")).withColumn("_group", F.pmod("_order", F.lit(groups)))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def packed(group: pa.Table) -> pa.Table:
        # Rows arrive in any order after a lost executor; the same order gives the same result.
        group = group.sort_by([(c, "ascending") for c in ("_order", "doc_id", "piece", "length")])
        tried = [place(group["length"].to_numpy(), length, share) for share in FILLERS]
        sequence, offset = min(tried, key=lambda placed: placed[0].max())
        base = group["_group"][0].as_py() << 32
        return group.select(kept).append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in kept)
    return dealt.groupBy("_group").applyInArrow(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Place of every piece of ``docs``: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    pieces = token_pieces(docs, tokenizer_file, length)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), length)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder`` with the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
