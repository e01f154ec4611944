"""Whiten a table of vectors: centre it, rotate it to its principal components and give each unit variance.

The components come from an incremental eigendecomposition. Every partition
keeps the spectrum of the rows it has read and updates it by one centred
direction at a time, solving the secular equation of the update; directions
that an update does not turn are deflated. Spectra of partitions are combined by
the same updates. A last pass over all rows (Rayleigh-Ritz) projects their
covariance on the basis found and removes what rounding has left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm.storage import read
from railwatch.llm.vectors import matrix

COMPONENTS = 32
#: Partial results meet in so many groups before they meet in one.
GROUPS = 256
_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distance of every pole (columns) to every root (rows) of 1 + sum(weights / (poles - x)).

    ``poles`` rise strictly and ``weights`` are positive, so one root follows
    each pole. Roots are found as offsets from the pole next to them, which
    keeps small distances exact.
    """
    count = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    beyond = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) < 0  # the root lies in the upper half
    last = np.arange(count) == count - 1
    origin = np.arange(count) + (beyond & ~last)
    distance = poles - poles[origin][:, None]
    low = np.where(beyond, np.where(last, half, -half), 0.0)
    high = np.where(beyond, np.where(last, 2 * half, 0.0), half)
    below = np.tri(count)
    offset = (low + high) / 2
    for _ in range(80):
        gaps = distance - offset[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value <= 0, offset, low), np.where(value >= 0, offset, high)
        if np.all((np.abs(value) <= 4 * _EPS * count * (1 + np.abs(terms).sum(axis=1))) | (high - low <= _EPS * np.abs(offset))):
            break
        # Fit one pole on either side of the root to the function's value and slopes, and solve that.
        slopes = terms / gaps
        left_slope = (slopes * below).sum(axis=1)
        right_slope = slopes.sum(axis=1) - left_slope
        left = np.diagonal(gaps)
        right = np.append(np.diagonal(gaps, 1), half[-1] * 2 - (offset[-1] - distance[-1, -1]) + 1e-300)
        a = (left + right) * value - left * right * (left_slope + right_slope)
        b = left * right * value
        c = value - left * left_slope - right * right_slope
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = offset + step
        offset = np.where((new > low) & (new < high), new, (low + high) / 2)
    return distance - offset[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of A + x x', given those of A."""
    z = vectors.T @ x
    norm = np.sqrt(z @ z)
    tiny = 8 * _EPS * max(abs(values[-1]), norm * norm)
    if norm == 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # Deflation: directions without a share in x stay, and of nearly equal eigenvalues one can be turned away from x.
    kept = np.flatnonzero(np.abs(z) * norm > tiny)
    share = np.abs(z[kept])
    if np.any(np.diff(values[kept]) * share[1:] * share[:-1] <= tiny * (share[1:] ** 2 + share[:-1] ** 2)):
        live: list[int] = []
        for i in kept:
            if live:
                p = live[-1]
                r = np.hypot(z[p], z[i])
                cos, sin = z[i] / r, z[p] / r
                if abs((values[i] - values[p]) * cos * sin) <= tiny:
                    vectors[:, [p, i]] = np.column_stack([cos * vectors[:, p] - sin * vectors[:, i], sin * vectors[:, p] + cos * vectors[:, i]])
                    values[[p, i]] = cos**2 * values[p] + sin**2 * values[i], sin**2 * values[p] + cos**2 * values[i]
                    z[p], z[i] = 0, r
                    live.pop()
            live.append(int(i))
        kept = np.array(live)
    poles = values[kept]
    gaps = secular_roots(poles, z[kept] ** 2)
    # The shares that belong exactly to these roots keep the new vectors orthogonal.
    between = poles[:, None] - poles + np.eye(len(poles))
    ratio = np.where(np.eye(len(poles), dtype=bool), -gaps, -gaps / between)
    exact = np.sqrt(np.abs(ratio.prod(axis=0))) * np.sign(z[kept])
    turned = exact[:, None] / gaps.T
    turned /= np.linalg.norm(turned, axis=0)
    vectors[:, kept] = vectors[:, kept] @ turned
    values[kept] = poles - np.diagonal(gaps)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums and the eigendecomposition of the centred scatter of some rows."""

    def __init__(self, size: int, dtype: np.dtype):
        self.count, self.sums = 0, np.zeros(size, dtype)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, count: int, sums: np.ndarray, factors: np.ndarray) -> None:
        """Take in ``count`` more rows with these ``sums``; the rows of ``factors`` have the same scatter as they."""
        if self.count and count:
            shift = sums / count - self.sums / self.count
            factors = np.vstack([factors, shift * np.sqrt(self.count * count / (self.count + count))])
        for x in factors:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, x)
        self.count, self.sums = self.count + count, self.sums + sums

    def table(self) -> pa.Table:
        data = [self.sums.tobytes(), self.values.tobytes(), self.vectors.tobytes()]
        return pa.table({"count": pa.array([self.count], pa.int64())} | {n: pa.array([x], pa.binary()) for n, x in zip(("sums", "spread", "basis"), data)})


@dataclass
class Whitening:
    """Principal components (columns of ``basis``, of falling ``variances``) of ``count`` vectors with these ``sums``."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    basis: np.ndarray
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean, on the components. Whole numbers are centred without rounding."""
        return (rows * self.count - self.sums) / self.count @ self.basis

    @property
    def scale(self) -> np.ndarray:
        """What makes each component's variance 1; 0 for a component without variance."""
        least = len(self.sums) * _EPS * max(self.variances[0], 0)
        return np.where(self.variances > least, 1 / np.sqrt(np.maximum(self.variances, 1e-300)), 0.0)

    @property
    def explained(self) -> np.ndarray:
        """Share of each component in the whole variance."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else self.variances


def _met(partials: DataFrame, merge, schema: str) -> DataFrame:
    """Merge the partial results of all partitions in two steps, so that no task receives them all."""
    groups = partials.withColumn("part", F.col("part") % GROUPS).groupBy("part").applyInArrow(merge, f"{schema}, part int")
    return groups.groupBy().applyInArrow(merge, f"{schema}, part int")


def _projected_covariance(rows: DataFrame, model: Whitening) -> np.ndarray:
    """Covariance of all rows on the model's components; each partition returns one small matrix."""
    size = model.basis.shape[1]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                found = model.project(matrix(batch["vector"]))
                total += found.T @ found
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary()), "part": pa.array([TaskContext.get().partitionId()], pa.int32())})

    def merge(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), float) for x in group["total"])
        return pa.table({"total": pa.array([total.tobytes()], pa.binary()), "part": group["part"][:1]})

    met = _met(rows.mapInArrow(local, "total binary, part int"), merge, "total binary").first()
    return np.frombuffer(met["total"], float).reshape(size, size) / model.count


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``rows`` (column ``vector``: arrays of one length, of whole numbers or doubles); None without rows.

    Only sums and square matrices of the vectors' length leave the tasks.
    ``identity_error`` is measured in a pass of its own: the largest entry of
    the whitened rows' covariance minus the identity, over all ``components``
    that have variance.
    """
    whole = "double" not in rows.schema["vector"].dataType.simpleString()
    dtype = np.dtype(np.int64 if whole else np.float64)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            if batch.num_rows:
                block = matrix(batch["vector"])
                spectrum = spectrum or Spectrum(block.shape[1], dtype)
                # A block's triangular factor has its scatter in no more rows than there are dimensions.
                spectrum.add(len(block), block.sum(axis=0), np.linalg.qr(block - block.mean(axis=0), mode="r"))
        if spectrum:
            table = spectrum.table().append_column("part", pa.array([TaskContext.get().partitionId()], pa.int32()))
            yield from table.to_batches()

    def merge(group: pa.Table) -> pa.Table:
        total = None
        for row in group.to_pylist():
            sums, values = np.frombuffer(row["sums"], dtype), np.frombuffer(row["spread"], float)
            vectors = np.frombuffer(row["basis"], float).reshape(len(values), -1)
            total = total or Spectrum(len(values), dtype)
            total.add(row["count"], sums, (vectors * np.sqrt(np.maximum(values, 0))).T)
        return total.table().append_column("part", group["part"][:1])

    schema = "count long, sums binary, spread binary, basis binary"
    met = _met(rows.select("vector").mapInArrow(local, f"{schema}, part int"), merge, schema).first()
    if met is None:
        return None
    sums = np.frombuffer(met["sums"], dtype)
    model = Whitening(met["count"], sums, np.frombuffer(met["spread"], float) / met["count"], np.frombuffer(met["basis"], float).reshape(len(sums), -1))
    values, turn = np.linalg.eigh(_projected_covariance(rows, model))
    basis, _ = np.linalg.qr(model.basis @ turn[:, ::-1])
    model = Whitening(model.count, sums, np.maximum(values[::-1], 0), basis)
    used = model.scale[:components] > 0
    if used.any():
        part = Whitening(model.count, sums, model.variances, basis[:, :components])
        scale = model.scale[:components][used]
        found = _projected_covariance(rows, part)[np.ix_(used, used)] * np.outer(scale, scale)
        model.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return model


def whiten(rows: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``rows`` with ``whitened``: their coordinates on the first ``components``, each of unit variance over the fitted rows.

    A component without variance is 0 for every row.
    """
    rows = rows.drop("whitened")
    used = Whitening(model.count, model.sums, model.variances, model.basis[:, :components])
    scale = model.scale[:components]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = used.project(matrix(batch["vector"])) * scale if batch.num_rows else np.zeros((0, len(scale)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(scale)), pa.array(found.ravel()))
            yield batch.append_column("whitened", lists)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(project, f"{schema}, whitened array<double>")


def finite_vectors(table: DataFrame, entry=lambda x: x) -> DataFrame:
    """vec_id and ``vector``: the embeddings of ``table`` as doubles, each entry turned by ``entry``.

    Rows whose embedding is null, empty or holds null or non-finite entries are
    left out; repeated rows and rows without an id stay. All vectors must have
    one length: where lengths differ, the commonest counts (the longer of two
    equally common ones) and rows of others are left out.
    """
    big = F.lit(float("inf"))
    good = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
    kept = table.where(good)
    length = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length:
        kept = kept.where(F.size("embedding") == length["length"])
    return kept.select("vec_id", F.transform("embedding", lambda x: entry(x.cast("double"))).alias("vector"))


def _squared_distance(sums: list[int], count: int) -> Column:
    """Squared distance of ``vector`` to the mean times the squared count, exact for whole numbers; null beyond a long."""
    apart = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, s: x * F.lit(count) - s)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings of ``folder``, rounded to 1/64: one row per vector and component."""
    table = read(spark, folder, "embeddings").select("vec_id", "embedding")
    rows = finite_vectors(table, lambda x: F.floor(x * 64).cast("long") + 1_000_000)
    model = fit(rows)
    if model is None:
        model = Whitening(0, np.zeros(1, np.int64), np.zeros(1), np.eye(1))
    explained = F.array(*(F.lit(float(x)) for x in model.explained[:COMPONENTS]))
    found = whiten(rows, model).withColumn("deviation", _squared_distance(model.sums.tolist(), model.count))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).cast("int").alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("_at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
