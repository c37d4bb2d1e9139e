"""Cases by hand for edits, structure checks, names and nesting.  All rows are
made up for the tests."""

import struct

import pytest
from pyspark.sql import functions as F

from strata.functions import descriptor
from strata.functions.columns import simple_lower
from strata.operators import edits
from strata.sources.corpus import EDITS, LAYERS, read_table


def _latest(rows, action, field):
    """Value of the newest edit of a layer that has one."""
    found = {}
    for r in rows:
        if r["action"] == action and r[field] is not None:
            key = r["doc_id"], r["layer_idx"]
            found[key] = max(found.get(key, (-1, -1, None)), (r["edit_seq"], r["edit_id"], r[field]), key=lambda x: x[:2])
    return {key: value for key, (_, _, value) in found.items()}


def test_unedited_properties_keep_their_values(spark, sf001):
    layers, log = read_table(spark, sf001, LAYERS), read_table(spark, sf001, EDITS)
    rows = log.select("edit_id", "doc_id", "layer_idx", "edit_seq", "action", "opacity", "clipping").collect()
    opacity, fill = _latest(rows, "set_opacity", "opacity"), _latest(rows, "set_fill_opacity", "opacity")
    old = {(r["doc_id"], r["layer_idx"]): r for r in layers.collect()}
    got = edits.update_layer_properties(log, layers).where("ok").collect()
    assert got
    for r in got:
        key = r["doc_id"], r["layer_idx"]
        assert r["opacity"] == (min(max(opacity[key], 0), 255) if key in opacity else old[key]["opacity"])
        assert r["fill_opacity"] == (min(max(fill[key], 0), 255) if key in fill else old[key]["fill_opacity"])


def test_unedited_mask_fields_keep_their_values(spark, sf001):
    layers, log = read_table(spark, sf001, LAYERS), read_table(spark, sf001, EDITS)
    masked = layers.where("mask is not null").select("doc_id", "layer_idx", "mask").limit(3).collect()
    one = log.where("action = 'set_mask'").limit(1)
    made = [one.withColumns({"edit_id": F.lit(i).cast("long"), "doc_id": F.lit(r["doc_id"]),
                             "layer_idx": F.lit(r["layer_idx"]), "mask_density": F.lit(None).cast("int"),
                             "mask_default_color": F.lit(None).cast("int"), "mask_disabled": F.lit(True)})
            for i, r in enumerate(masked)]
    log = made[0].union(made[1]).union(made[2])
    got = {(r["doc_id"], r["layer_idx"]): r for r in edits.update_masks(log, layers).collect()}
    for r in masked:
        new = got[r["doc_id"], r["layer_idx"]]
        assert (new["user_density"], new["default_color"]) == (r["mask"]["user_density"], r["mask"]["default_color"])


def test_lower_case_keeps_length_and_sigma(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ",), ("İstanbul",), ("ÄB/C",)], "name string")
    assert [r[0] for r in rows.select(simple_lower("name")).collect()] == ["οδοσ", "istanbul", "äb/c"]


def test_descriptors_nest_without_limit():
    head = struct.pack(">I", 0) + struct.pack(">I", 0) + b"null"
    data = head + struct.pack(">I", 0)
    for _ in range(3000):
        data = head + struct.pack(">I", 1) + struct.pack(">I", 0) + b"item" + b"Objc" + data
    nodes, complete = descriptor.parse(data, 0)
    assert complete and len(nodes) == 3000 and len(nodes[-1]["path"]) == 3000
