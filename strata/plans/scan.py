"""Ordered running aggregates that survive a very large group.

A plain window partitioned by document sends every row of a document to one
task; one document can hold a large share of all layers, so that task would
dominate the job.  ``blocked_scan`` splits each group into fixed-size blocks
of the order column, runs the window inside each block, and adds the carry
of earlier blocks from a small per-block summary (one row per block).  Every
window partition is therefore bounded by ``block_size`` rows.

The per-block summary is aggregated from the windowed rows, which are
already partitioned by (group, block), so it costs no extra shuffle of the
large side; only the summary (one row per block) moves again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16

BLOCK = "_scan_blk"

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def local_scan(df: DataFrame, keys: Sequence[str], order: str, aggs: dict[str, tuple[str, Column | str]],
               descending: bool = False, block_size: int = DEFAULT_BLOCK_SIZE,
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """Running aggregates within each block: adds ``_scan_blk``, the value
    columns ``_scan_v_<name>`` and the in-block running values
    ``_scan_l_<name>``."""
    base = df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    for name, (_, v) in aggs.items():
        base = base.withColumn(f"_scan_v_{name}", F.col(v) if isinstance(v, str) else v)
    cols = [order, *tiebreak]
    o = [F.col(c).desc() if descending else F.col(c).asc() for c in cols]
    w = Window.partitionBy(*keys, BLOCK).orderBy(*o).rowsBetween(Window.unboundedPreceding, 0)
    for name, (kind, _) in aggs.items():
        base = base.withColumn(f"_scan_l_{name}", _AGG[kind](f"_scan_v_{name}").over(w))
    return base


def block_carries(local: DataFrame, keys: Sequence[str], aggs: dict[str, tuple[str, Column | str]],
                  descending: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per (keys, block) with ``_scan_c_<name>``, the aggregate of
    all earlier blocks (null for the first), plus any ``extra`` per-block
    aggregates over the local rows."""
    summary = local.groupBy(*keys, BLOCK).agg(
        *[_AGG[kind](f"_scan_v_{name}").alias(f"_scan_t_{name}") for name, (kind, _) in aggs.items()], *extra)
    bo = F.col(BLOCK).desc() if descending else F.col(BLOCK).asc()
    w = Window.partitionBy(*keys).orderBy(bo).rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, _) in aggs.items():
        summary = summary.withColumn(f"_scan_c_{name}", _AGG[kind](f"_scan_t_{name}").over(w))
    return summary


def finish_scan(local: DataFrame, carries: DataFrame, keys: Sequence[str],
                aggs: dict[str, tuple[str, Column | str]]) -> DataFrame:
    """Join the carries to the rows and combine them with the local values."""
    keep = [c for c in carries.columns if c not in (*keys, BLOCK) and not c.startswith("_scan_t_")]
    out = local.join(carries.select(*keys, BLOCK, *keep), on=[*keys, BLOCK], how="left")
    for name, (kind, _) in aggs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_scan_c_{name}"), F.col(f"_scan_l_{name}")))
    return out.drop(BLOCK, *[c for c in out.columns if c.startswith("_scan_")])


def blocked_scan(df: DataFrame, keys: Sequence[str], order: str,
                 aggs: dict[str, tuple[str, Column | str]],
                 descending: bool = False,
                 block_size: int = DEFAULT_BLOCK_SIZE, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running aggregates over ``order`` within ``keys``.

    ``aggs`` maps an output column to ``(kind, value)`` with kind ``sum``,
    ``min`` or ``max``.  With ``descending`` the scan runs from the highest
    ``order`` value down, so ``min`` finds the nearest value at or after the
    current row.  ``order`` must be an integer column; rows with equal
    ``order`` are ordered by the ``tiebreak`` columns.
    """
    keys = list(keys)
    local = local_scan(df, keys, order, aggs, descending, block_size, tiebreak)
    return finish_scan(local, block_carries(local, keys, aggs, descending), keys, aggs)


def blocked_rank(df: DataFrame, keys: Sequence[str], order: str, name: str, tiebreak: Sequence[str] = (),
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """1-based position of each row within ``keys`` by (order, tiebreak),
    like ``row_number`` but without one window partition per key."""
    one = "_rank_one"
    out = blocked_scan(df.withColumn(one, F.lit(1)), keys, order, {name: ("sum", one)},
                       block_size=block_size, tiebreak=tiebreak)
    return out.withColumn(name, F.col(name).cast("int")).drop(one)
