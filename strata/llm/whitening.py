"""Whiten embeddings: uncorrelated components of variance one.

Each partition keeps the spectrum of its own vectors and updates it by rank-one
steps; spectra merge a few at a time until one is left.  Its eigenvectors are a
basis in which all vectors are projected once more (Rayleigh-Ritz), which brings
eigenvectors and eigenvalues to full precision.

Components become whole numbers first, so sums are exact.  Vectors that are null
or hold null or non-finite entries take no part, nor do those with entries over
10^12.  Vectors of different lengths are whitened apart.  Repeated vectors count
each time.  Components without any variance have no ``whitened`` value."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

from .spectrum import Spectrum, add_rows, empty, merge

SCALE = 64
COMPONENTS = 32
BLOCK = 8192      # vectors that enter a spectrum together
FAN = 16          # spectra that a task merges
FLAT = 1e-12      # share of all variance below which a component has none
OUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whole_rows(vectors: pa.Array, size: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the usable vectors with ``size`` entries, and floor(scale * x) of
    these."""
    entries = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    bounds = vectors.offsets.to_numpy().astype(np.int64)
    with np.errstate(invalid="ignore"):
        bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) <= 1e12))])
    usable = (np.diff(bounds) == size) & (bad[bounds[1:]] == bad[bounds[:-1]])
    rows = np.flatnonzero(usable & ~vectors.is_null().to_numpy(zero_copy_only=False))
    return rows, np.floor(scale * entries[bounds[rows][:, None] + np.arange(size)])


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    held, count = [], 0
    for batch in batches:
        held.append(whole_rows(batch.column(0), size)[1])
        count += len(held[-1])
        if count >= BLOCK:
            yield np.concatenate(held)
            held, count = [], 0
    if count:
        yield np.concatenate(held)


_SPECTRUM = "part long, count long, total binary, eigenvalues binary, eigenvectors binary"


def _packed(part: int, spectrum: Spectrum) -> dict[str, list]:
    return {"part": [part], "count": [spectrum.count], "total": [spectrum.total.tobytes()],
            "eigenvalues": [spectrum.values.tobytes()], "eigenvectors": [spectrum.vectors.tobytes()]}


def _unpacked(count: int, total: bytes, values: bytes, vectors: bytes) -> Spectrum:
    values = np.frombuffer(values)
    return Spectrum(count, np.frombuffer(total, np.int64), values, np.frombuffer(vectors).reshape(len(values), -1))


def _partition_spectrum(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(add_rows, _blocks(batches, size), empty(size))
        if spectrum.count:
            yield pa.record_batch(_packed(TaskContext.get().partitionId(), spectrum))
    return run


def _merge(group: pa.Table) -> pa.Table:
    rows = group.sort_by("part").to_pylist()
    spectra = (_unpacked(*list(row.values())[1:]) for row in rows)
    return pa.table(_packed(rows[0]["part"] // FAN, reduce(merge, spectra)))


def fit(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all usable vectors with ``size`` entries."""
    spectra, _ = materialize(vectors.select("embedding").mapInArrow(_partition_spectrum(size), _SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        spectra, _ = materialize(spectra.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(_merge, _SPECTRUM), "spectra")
    return _unpacked(*spectra.first()[1:]) if left else None


def _products(size: int, mean: np.ndarray, basis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for rows in _blocks(batches, size):
            projected = (rows - mean) @ basis
            total += projected.T @ projected
        yield pa.record_batch({"entry": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})
    return run


def covariance(vectors: DataFrame, spectrum: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of the usable vectors after projection on the columns of ``basis``."""
    size, mean = len(spectrum.total), spectrum.total / spectrum.count
    parts = vectors.select("embedding").mapInArrow(_products(size, mean, basis), "entry long, value double")
    found = parts.groupBy("entry").agg(F.sum("value").alias("value")).toPandas().sort_values("entry")
    return found["value"].to_numpy().reshape((basis.shape[1],) * 2) / spectrum.count


def deviations(rows: np.ndarray, count: int, total: np.ndarray) -> pa.Array:
    """Sum of (count * x - total)^2 for each row, exactly; null beyond 64 bits."""
    largest = max(float(np.abs(rows).max(initial=0)) * count, float(np.abs(total).max(initial=0)))
    kind = np.int64 if 4 * largest ** 2 * max(rows.shape[1], 1) < 2 ** 63 else object
    whole = rows.astype(np.int64).astype(kind)
    sums = ((whole * count - total.astype(kind)) ** 2).sum(1)
    return pa.array([value if value < 1 << 63 else None for value in sums.tolist()], pa.int64())


def _project(spectrum: Spectrum, basis: np.ndarray, explained: np.ndarray, error: float | None):
    size, components = len(spectrum.total), basis.shape[1]
    mean = spectrum.total / spectrum.count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rows = whole_rows(batch.column(1), size)
            each = np.repeat(np.arange(len(own)), components)
            yield pa.record_batch({
                "vec_id": batch.column(0).take(pa.array(own[each])),
                "component": pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(own))),
                "n": pa.array(np.full(len(each), spectrum.count)),
                "deviation": deviations(rows, spectrum.count, spectrum.total).take(pa.array(each)),
                "whitened": pa.array(((rows - mean) @ basis).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(explained, len(own)), from_pandas=True),
                "identity_error": pa.array([error] * len(each), pa.float64())})
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, by falling variance:
    ``vec_id``, ``component`` from 1, ``n`` (vectors in all), ``deviation`` (n^2 times the
    squared distance from the mean), ``whitened``, ``explained`` (share of all variance),
    and ``identity_error`` (how far the result's covariance is from the identity)."""
    vectors = vectors.select("vec_id", "embedding")
    sizes = vectors.where("embedding is not null").select(F.size("embedding").alias("size")).distinct().collect()
    found = vectors.sparkSession.createDataFrame([], OUT)
    for size in sorted(row["size"] for row in sizes if row["size"]):
        spectrum = fit(vectors, size)
        if spectrum is None:
            continue
        basis, _ = np.linalg.qr(spectrum.vectors)
        variance, turn = np.linalg.eigh(covariance(vectors, spectrum, basis))
        variance, basis = variance[::-1], (basis @ turn)[:, ::-1]
        spread = variance[:components] > FLAT * variance.sum()
        with np.errstate(invalid="ignore", divide="ignore"):
            basis = np.where(spread, basis[:, :components] / np.sqrt(variance[:components]), np.nan)
            explained = variance[:components] / variance.sum()
        error = None
        if spread.any():
            error = float(np.abs(covariance(vectors, spectrum, basis[:, spread]) - np.eye(spread.sum())).max())
        found = found.union(vectors.mapInArrow(_project(spectrum, basis, explained, error), OUT))
    return found


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
