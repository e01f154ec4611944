"""Identify the language of texts with a small convolutional network over bytes.

A text is cut into windows of WINDOW bytes, the last one filled up with zeros.
Filters of several widths slide over the window's bytes, each keeps its largest
response, and a softmax turns those into probabilities. A text has the mean
probabilities of all its windows, so every part of it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railwatch.llm.storage import read
from railwatch.llm.words import text_bytes

#: Texts of each language that the network learns from at most (those of smallest id hash), and windows taken from each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 1500, 4
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS, SIZE = 8, 8
UNKNOWN = "und"
#: Windows that pass through the network at once.
_AT_ONCE = 512


def cut_windows(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Windows (rows of WINDOW bytes) of all texts, and the text each belongs to; with ``chosen`` only those numbers."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    if chosen is not None:
        text, number = text[chosen], number[chosen]
    place = (offsets[text] + number * WINDOW)[:, None] + np.arange(WINDOW)
    inside = place < offsets[text + 1][:, None]
    if not len(data):
        return np.zeros(place.shape, np.uint8), text
    return np.where(inside, data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8), text


@dataclass
class Network:
    """Byte vectors, one matrix with the filters of all widths, and the output layer for ``languages``."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        found = np.ascontiguousarray(self.bytes[windows])
        span = max(WIDTHS)
        step = found.strides[1]
        shape = (len(windows), WINDOW - span + 1, span * SIZE)
        return np.lib.stride_tricks.as_strided(found, shape, (found.strides[0], step, found.strides[2])).reshape(-1, span * SIZE)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Patches under the filters, and every filter's response at every place."""
        patches = self._patches(windows)
        return patches, (patches @ self.filters).reshape(len(windows), -1, self.filters.shape[1])

    def output(self, largest: np.ndarray) -> np.ndarray:
        logits = np.maximum(largest + self.bias, 0) @ self.out + self.out_bias
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row for each text: the mean over its windows."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
        for start in range(0, int(counts.sum()), _AT_ONCE):
            windows, text = cut_windows(data, offsets, np.arange(start, min(start + _AT_ONCE, int(counts.sum()))))
            np.add.at(total, text, self.output(self.responses(windows)[1].max(axis=1)))
        return total / counts[:, None]


def _width_mask() -> np.ndarray:
    """Which inputs each filter sees: a filter of width 2 only the first two bytes of a patch."""
    rows = np.repeat(np.arange(max(WIDTHS)), SIZE)
    return (rows[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 6, batch: int = 64) -> Network:
    """Train on ``windows`` whose language has the index in ``labels``; languages count alike, however rare."""
    rng = np.random.default_rng(7)
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    mask = _width_mask()
    count = mask.shape[1]
    model = Network(languages, normal(0.5, 256, SIZE), normal(0.2, *mask.shape) * mask, normal(0, count), normal(0.2, count, len(languages)), normal(0, len(languages)))
    model.bytes[0] = 0
    names = ["bytes", "filters", "bias", "out", "out_bias"]
    moments = {n: [np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))] for n in names}
    share = 1 / np.maximum(np.bincount(labels, minlength=len(languages)), 1)
    drawn = rng.choice(len(labels), (passes * len(labels) // batch + 1, batch), p=share[labels] / share[labels].sum())
    for step, rows in enumerate(drawn, 1):
        patches, responses = model.responses(windows[rows])
        at = responses.argmax(axis=1)
        largest = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
        hidden = np.maximum(largest + model.bias, 0)
        error = model.output(largest)
        error[np.arange(batch), labels[rows]] -= 1
        error /= batch
        back = (error @ model.out.T) * (hidden > 0)
        # Only the place of its largest response teaches a filter.
        seen = patches.reshape(batch, -1, patches.shape[1])[np.arange(batch)[:, None], at]
        slope_bytes = np.zeros_like(model.bytes)
        inputs = (back[:, :, None] * model.filters.T).reshape(batch, count, max(WIDTHS), SIZE)
        under = windows[rows][np.arange(batch)[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(slope_bytes, under, inputs)
        slope_bytes[0] = 0
        slopes = [slope_bytes, np.einsum("bf,bfi->if", back, seen) * mask, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for name, slope in zip(names, slopes):
            first, second = moments[name]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            change = 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            setattr(model, name, (getattr(model, name) - change).astype(np.float32))
    return model


def _runs(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of runs of texts of about ``most`` bytes; a longer text is a run of its own."""
    data, offsets = text_bytes(column)
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> Network | None:
    """Learn from the ``text`` and ``lang`` of ``docs``; None if no row has a language and a letter.

    At most ``texts`` texts of each language are used, chosen by a hash of
    ``doc_id``, and a few windows from all over each. Only those windows reach
    the driver.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col("lang").isNotNull() & _has_letter()).select("doc_id", "lang")
    chosen = known.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= texts).select("doc_id", "lang").distinct()
    sample = docs.where(_has_letter()).select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"], "left_semi")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in _runs(batch["text"]):
                counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
                begin = np.cumsum(counts) - counts
                parts = (np.arange(SAMPLE_WINDOWS) + 0.5) / SAMPLE_WINDOWS
                picked = np.unique((begin[:, None] + parts * counts[:, None]).astype(np.int64))
                windows, text = cut_windows(data, offsets, picked)
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(text + row)), pa.array([w.tobytes() for w in windows], pa.binary())], ["lang", "bytes"])
                row += len(offsets) - 1

    rows = sorted(sample.mapInArrow(spread, "lang string, bytes binary").collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    windows = np.stack([np.frombuffer(r["bytes"], np.uint8) for r in rows])
    return fit_network(windows, np.array([languages.index(r["lang"]) for r in rows]), languages)


def identify(docs: DataFrame, model: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, from the whole ``text``.

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            found = [model.probabilities(*run) for run in _runs(batch["text"])]
            found = np.concatenate([np.zeros((0, len(model.languages))), *found])
            letters = batch["_letters"].to_numpy(zero_copy_only=False)
            best = np.where(letters, found.argmax(axis=1), len(model.languages)) if len(found) else np.zeros(0, int)
            score = np.where(letters, np.minimum(found.max(axis=1, initial=0), 1), 0.0)
            columns = [*(batch[n] for n in names), pa.array(languages[best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    return docs.withColumn("_letters", _has_letter()).mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept out of training: one in three by the CRC of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents of ``folder``, by a network that never saw held-out rows."""
    docs = read(spark, folder, "documents")
    model = fit(docs.where(~held_out()).select("doc_id", "lang", "text"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
