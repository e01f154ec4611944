"""Packed sequences against a plain tokenization and the smallest number of sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from railwatch.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(found, docs: list, length: int) -> int:
    tokenizer = Tokenizer.from_file(FILE)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in docs}
    for doc_id, pieces in found.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert pieces["piece"].tolist() == list(range(len(pieces)))
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() == len(ids[doc_id]) and (pieces["length"][1:] == length).all()
        for r in pieces.itertuples():
            part = np.array(ids[doc_id][r.start : r.start + r.length], "<u4")
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= length
    assert set(found["doc_id"]) == set(ids)
    return found["sequence_id"].nunique()


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    with open(FILE, encoding="utf-8") as file:
        encode = packing.encoder(file.read()).encode_to_numpy
    tokenizer, rng = Tokenizer.from_file(FILE), random.Random(2)
    alphabet = "abc XYZ'é\u00ad\u00a0ß中文🙂\u0301\n\t\r  12½,.!<|>'s'll\x00\x7f"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|endoftext|>", "  \n  x  ", "z" * 5000, " " * 3000 + "y"]
    for text in texts:
        assert encode(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_blank_runs_of_over_a_million_characters(documents):
    docs = [(1, "a" + "\n" * 1_200_000 + "b"), (2, " " * 1_500_000 + "b"), (3, "short")]
    check(packing.pack_documents(documents(*docs), FILE).toPandas(), docs, packing.LENGTH)


def test_pieces_and_places(documents):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice(["alpha", "été", "x1", "\n"]) for _ in range(rng.randrange(0, 150)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "long " * 3000)]
    found = packing.pack_documents(documents(*docs), FILE, length=128).toPandas()
    used = check(found, docs, 128)
    assert used <= 1.02 * -(-found["length"].sum() // 128) + 1


def test_document_that_fills_a_sequence_exactly(documents):
    found = packing.token_pieces(documents((1, "a" + " a" * 14), (2, "a" + " a" * 15)), FILE, length=16).toPandas()
    assert sorted(zip(found["doc_id"], found["piece"], found["length"])) == [(1, 0, 16), (2, 0, 1), (2, 1, 16)]


def test_several_groups_repeated_rows_and_empty_table(documents):
    docs = documents(*[(i % 50, "word " * (i % 50)) for i in range(200)])
    pieces = packing.token_pieces(docs, FILE, 64).selectExpr("*", "1 as sequence_id").drop("ids")
    found = packing.pack(pieces, 64, group_pieces=40).toPandas()
    assert len(found) == pieces.count()
    assert found.groupby("sequence_id")["length"].sum().max() <= 64
    assert packing.pack_documents(docs.limit(0), FILE).count() == 0
