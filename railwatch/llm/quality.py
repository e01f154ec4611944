"""Classify documents by quality from pooled random-indexing word vectors.

Words here are runs of one kind of character (letters, capitals, digits,
signs), so "word,%%%" is a word and a run of signs. Every word has a fixed
sparse random index vector; its word vector is the sum of the index vectors
that stand next to it in the training texts. A document is the mean of its word
vectors, with the share of words that repeat the one, two, ... places before. A
network of two layers turns that into a probability, calibrated by a
temperature fitted on rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored
from railwatch.llm.words import CHUNK_BYTES, mix, text_bytes

#: Labelled documents that the classifier learns from at most: those of smallest hash.
SAMPLE_DOCUMENTS = 8000
THRESHOLD = 0.3
SLOTS, SIZE = 1 << 15, 32
REPEATS = 8
HIDDEN = 32
_PARTS = 16

# Kinds of bytes: space, letters (and all of multi-byte characters), capitals, digits, signs.
_KIND = np.full(256, 4, np.uint8)
_KIND[:33], _KIND[97:123], _KIND[128:], _KIND[65:91], _KIND[48:58] = 0, 1, 1, 2, 3
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of every word of the texts, and the first word of each text (one more entry at the end)."""
    kind = _KIND[data]
    opens = np.ones(len(data), bool)
    opens[1:] = kind[1:] != kind[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin = np.flatnonzero(opens)
    if not len(begin):
        return begin, np.zeros(len(offsets), np.int64)
    length = np.diff(np.append(begin, len(data)))
    place = np.minimum(np.arange(len(data)) - np.repeat(begin, length), len(_PLACE) - 1)
    # Capitals and digits count by their number alone.
    alike = (kind == 2) | (kind == 3)
    hashes = mix(np.add.reduceat(_VALUE[np.where(alike, kind, data)] * _PLACE[place], begin))
    words = kind[begin] != 0
    begin = begin[words]
    return (hashes[words] % np.uint64(SLOTS)).astype(np.int64), np.searchsorted(begin, offsets)


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and first words of runs of texts, a bounded amount of text at a time."""
    data, offsets = text_bytes(column)
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES // 4, "right")) - 1)
        yield word_slots(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def index_vectors() -> np.ndarray:
    """Sparse random vectors, four entries of 1 or -1 for each slot."""
    rng, out = np.random.default_rng(0), np.zeros((SLOTS, SIZE), np.float32)
    np.put_along_axis(out, rng.random((SLOTS, SIZE)).argsort(axis=1)[:, :4], rng.choice([-1.0, 1.0], (SLOTS, 4)), axis=1)
    return out


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors from the neighbours of each word in ``texts`` (a bounded sample with column text).

    A few partial sums of fixed size reach the driver. Words that the sample lacks keep their index vectors.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(_PARTS))

    def partial(group: pa.Table) -> pa.Table:
        index, total = index_vectors(), np.zeros((SLOTS, SIZE), np.float32)
        for chunk in group["text"].chunks:
            for slots, first in _texts(chunk):
                inner = np.ones(len(slots) + 1, bool)
                inner[first] = False
                left, right = slots[:-1][inner[1:-1]], slots[1:][inner[1:-1]]
                for of, near in ((left, right), (right, left)):
                    order = np.argsort(of, kind="stable")
                    word, at = np.unique(of[order], return_index=True)
                    if len(word):
                        total[word] += np.add.reduceat(index[near[order]], at)
        return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros((SLOTS, SIZE), np.float32)
    for row in texts.select("text", part.alias("_part")).groupBy("_part").applyInArrow(partial, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"], np.float32).reshape(SLOTS, SIZE)
    unseen = ~total.any(axis=1)
    total[unseen] = index_vectors()[unseen]
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: mean word vector, its length, shares of repeated words and whether there are words."""
    out = []
    for slots, first in _texts(column):
        count = np.diff(first)
        rows = np.zeros((len(count), SIZE + REPEATS + 2), np.float32)
        full = np.flatnonzero(count)
        if len(full):
            sums = lambda x: np.add.reduceat(x, first[full]) / count[full].reshape(-1, *[1] * (x.ndim - 1))
            rows[full, :SIZE] = sums(vectors[slots])
            rows[full, SIZE] = np.linalg.norm(rows[full, :SIZE], axis=1)
            text = np.repeat(np.arange(len(count)), count)
            for gap in range(1, REPEATS + 1):
                same = np.zeros(len(slots), np.float32)
                same[gap:] = (slots[gap:] == slots[:-gap]) & (text[gap:] == text[:-gap])
                rows[full, SIZE + gap] = sums(same)
            rows[full, -1] = 1
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, SIZE + REPEATS + 2), np.float32)


@dataclass
class Network:
    """Two layers over standardized inputs; ``temperature`` divides the output before the logistic function."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((inputs - self.mean) / self.spread @ w1 + b1) @ w2 + b2)[:, 0]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -50, 50)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, vectors: np.ndarray, steps: int = 600) -> Network:
    """Train on four of five rows with Adam and fit the temperature on the fifth."""
    rng = np.random.default_rng(1)
    held = np.arange(len(inputs)) % 5 == 4
    x, y = inputs[~held], labels[~held]
    model = Network(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, [])
    model.layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, (HIDDEN, 1)), np.zeros(1)]
    z = (x - model.mean) / model.spread
    first, second = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = model.layers
        hidden = np.tanh(z @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -50, 50))) - y[:, None]) / len(y)
        back = error @ w2.T * (1 - hidden**2)
        slopes = [z.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(axis=0)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            model.layers[i] = model.layers[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        logits, truth = model.logits(inputs[held]), labels[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 16, 49), key=loss))
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Network:
    """Learn ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs``.

    At most ``most`` documents are used, chosen by a hash of their id. Labels
    that are null or contradict each other are left out. Without any labels
    every document scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_most"))
    known = known.where(F.col("label") == F.col("_most")).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = stored(docs.select("doc_id", "text").dropDuplicates(["doc_id"]).join(known, "doc_id").select("doc_id", "text", "label"), "sample")
    vectors = word_vectors(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "label", "row"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(features, f"doc_id {id_type}, label int, row binary").collect(), key=lambda r: (hash(r["doc_id"]), r["doc_id"]))
    size = SIZE + REPEATS + 2
    if not rows:
        zero = [np.zeros((size, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
        return Network(vectors, np.zeros(size), np.ones(size), zero)
    inputs = np.stack([np.frombuffer(r["row"], np.float32) for r in rows]).astype(np.float64)
    return fit_network(inputs, np.array([r["label"] for r in rows], np.float64), vectors)


def score(docs: DataFrame, model: Network) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; needs text, where null counts as empty."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.probability(pooled(batch["text"], shared.value.vectors))
            yield batch.append_column("score", pa.array(found, pa.float64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{schema}, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept out of training: one in five by the CRC of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of ``folder`` with a classifier that never saw the labels of held-out rows."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
