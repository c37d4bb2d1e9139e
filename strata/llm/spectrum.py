"""Eigenvalues and eigenvectors of a growing set of vectors.

A spectrum describes the scatter of vectors around their mean.  Adding a vector
is a rank-one update: its new eigenvalues lie between the old ones, at the roots
of the secular equation, and its new eigenvectors follow from them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS = 60       # halvings of the space between two poles


class Spectrum(NamedTuple):
    """Number and sum of the vectors, eigenvalues of their scatter, and its
    eigenvectors as columns."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))


def _roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The solutions of ``1 + sum(weights / (poles - x)) = 0``, one above each of the
    rising ``poles``, and ``poles - x`` for each pole (row) and solution."""
    gap = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + gap / 2))).sum(0)
    # Measured from the nearer pole, a solution close to it keeps all its digits.
    upper = middle < 0
    upper[-1] = False
    origin = np.where(upper, np.append(poles[1:], 0), poles)
    away = poles[:, None] - origin
    low = np.where(upper, -gap / 2, 0.0)
    high = np.where(upper, 0.0, np.append(gap[:-1] / 2, gap[-1]))
    for _ in range(STEPS):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (weights[:, None] / (away - at)).sum(0) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    at = np.where(upper, low, high)     # never the pole itself
    return origin + at, away - at


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors after adding the outer product of
    ``direction`` with itself."""
    order = np.argsort(values)
    values, vectors = values[order], vectors[:, order]
    part = vectors.T @ direction
    small = 8 * np.finfo(float).eps * max(values[-1], part @ part)
    if not small:
        return values, vectors
    # Deflation: among equal eigenvalues one eigenvector takes the whole direction, and those without a share stay.
    for same in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > small) + 1):
        length = np.linalg.norm(part[same])
        if len(same) > 1 and length:
            mirror, side = part[same] / length, np.copysign(1.0, part[same[-1]])
            mirror[-1] += side
            vectors[:, same] -= np.outer(vectors[:, same] @ mirror, 2 * mirror / (mirror @ mirror))
            part[same] = 0.0
            part[same[-1]] = -side * length
    moved = np.flatnonzero(np.abs(part) * np.linalg.norm(part) > small)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    values[moved], away = _roots(poles, part[moved] ** 2)
    # Shares for which these roots are exact make the eigenvectors orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    share = np.exp((np.log(np.abs(away)).sum(1) - np.log(np.abs(between)).sum(1)) / 2)
    turn = share[:, None] / away
    turn *= np.sign(part[moved])[:, None]
    vectors[:, moved] = vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    return values, vectors


def _extend(one: Spectrum, count: int, total: np.ndarray, directions: np.ndarray) -> Spectrum:
    """``one`` with ``count`` more vectors whose scatter is that of ``directions`` (rows).
    The distance of both means is one more direction."""
    values, vectors = one.values, one.vectors
    if one.count:
        apart = (one.total / one.count - total / count) * np.sqrt(one.count / (one.count + count) * count)
        directions = np.append(directions, apart[None], axis=0)
    for direction in directions:
        values, vectors = add_direction(values, vectors, direction)
    return Spectrum(one.count + count, one.total + total, values, vectors)


def merge(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of both sets: ``other`` adds one direction for each of its
    eigenvalues."""
    if not one.count or not other.count:
        return one if one.count else other
    return _extend(one, other.count, other.total, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def add_rows(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """``spectrum`` with more vectors of whole numbers, at least one.

    A block of many vectors has the same scatter as the few rows of its triangular
    factor, so that it takes no more updates than there are dimensions."""
    total = rows.sum(0).astype(np.int64)
    return _extend(spectrum, len(rows), total, np.linalg.qr(rows - total / len(rows), mode="r"))
