import pytest
from pyspark.sql import functions as F

import golden
from oracle import diff
from strata.operators import edits

SIMPLE = ["rename_layers", "update_layer_properties", "set_blend_modes", "update_masks"]
STRUCT = ["move_layers", "move_layer_ranges", "delete_layers", "duplicate_layers"]


def _edits(spark, rows):
    keys = ["edit_id", "doc_id", "edit_seq", "layer_idx", "action", "to_idx", "count", "up", "opacity", "name"]
    return golden.edits(spark, [dict(zip(keys, r)) for r in rows])


def _order(moved):
    new = {r.layer_key: r.new_idx for r in moved.collect()}
    return [k for k, _ in sorted(new.items(), key=lambda kv: kv[1])]


def test_golden_moves(spark):
    layers = golden.layers(spark)
    e = _edits(spark, [(1, golden.DOC, 1, 0, "move", 2, None, None, None, None)])
    assert _order(edits.move_layers(e, layers)[0]) == [1, 2, 0, 3, 4, 5, 6, 7, 8]
    e = _edits(spark, [(1, golden.DOC, 1, 0, "move_range", 2, 1, None, None, None)])
    assert _order(edits.move_layer_ranges(e, layers)[0]) == [1, 0, 2, 3, 4, 5, 6, 7, 8]
    e = _edits(spark, [(1, golden.DOC, 1, 7, "move_sibling", None, None, True, None, None)])
    res, moved = edits.move_siblings(e, layers)
    assert [(r.ok, r.new_idx) for r in res.collect()] == [(True, 8)]
    assert _order(moved) == [0, 8, 1, 2, 3, 4, 5, 6, 7]
    e = _edits(spark, [(1, golden.DOC, 1, 7, "move_sibling", None, None, False, None, None)])
    res, moved = edits.move_siblings(e, layers)
    assert [(r.ok, r.new_idx) for r in res.collect()] == [(True, 6)]
    assert _order(moved) == [1, 2, 3, 4, 5, 6, 7, 0, 8]
    e = _edits(spark, [(1, golden.DOC, 1, 8, "move_sibling", None, None, True, None, None)])
    res, _ = edits.move_siblings(e, layers)
    assert [(r.ok, r.new_idx) for r in res.collect()] == [(False, -1)]


def test_range_move_formula_against_lists(spark):
    import itertools
    rows = []
    n = 6
    for f, k, to in itertools.product(range(n), range(1, 4), range(n + 1)):
        if f + k <= n and not (f < to < f + k):
            rows.append((f, k, to))
    df = spark.createDataFrame([(f, k, to, i) for f, k, to in rows for i in range(n)], "f int, k int, t int, i int")
    got = {(r.f, r.k, r.t, r.i): r.j for r in df.select(
        "f", "k", "t", "i", edits.range_move_index(F.col("i"), F.col("f"), F.col("k"), F.col("t")).alias("j")).collect()}
    for f, k, to in rows:
        items = list(range(n))
        block = items[f:f + k]
        rest = items[:f] + items[f + k:]
        at = to - k if to >= f + k else to
        new = rest[:at] + block + rest[at:]
        for pos, i in enumerate(new):
            assert got[(f, k, to, i)] == pos


def test_property_clamps(spark):
    layers = golden.layers(spark)
    e = _edits(spark, [(1, golden.DOC, 1, 0, "set_opacity", None, None, None, -5, None),
                       (2, golden.DOC, 1, 2, "set_opacity", None, None, None, 300, None),
                       (3, golden.DOC, 1, 3, "set_opacity", None, None, None, None, None)])
    got = {r.layer_idx: r.opacity for r in edits.update_layer_properties(e, layers).collect()}
    assert got == {0: 0, 2: 255}


def test_delete_then_child_rows_follow(spark):
    layers = golden.layers(spark)
    e = _edits(spark, [(1, golden.DOC, 1, 2, "delete", None, None, None, None, None),
                       (2, golden.DOC, 2, 2, "delete", None, None, None, None, None),
                       (3, golden.DOC, 3, 42, "delete", None, None, None, None, None)])
    remaining, outcomes = edits.delete_layers(e, layers, block_size=2)
    assert sorted((r.old_idx, r.new_idx) for r in remaining.collect()) == \
        [(0, 0), (1, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7)]
    assert sorted((r.edit_id, r.ok) for r in outcomes.collect()) == [(1, True), (2, True), (3, False)]
