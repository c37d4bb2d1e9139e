"""Edits that take layers away from script references (all made up)."""

import golden
from strata.operators.broken_references import references_broken_by_edits, references_broken_by_edits_job


def _broken(spark, uris, edits):
    docs = spark.createDataFrame([(golden.DOC, "d.psd", 3, 8)], "doc_id long, doc_name string, color_mode int, depth int")
    refs = spark.createDataFrame([(i, f"psd://d.psd/{u}.bmp", "a.ks") for i, u in enumerate(uris)],
                                 "ref_id long, uri string, source_file string")
    rows = [{"edit_id": i, "doc_id": golden.DOC, "edit_seq": i, **e} for i, e in enumerate(edits)]
    got = references_broken_by_edits(refs, docs, golden.layers(spark), golden.edits(spark, rows)).collect()
    return {uris[r.ref_id]: (r.outcome, r.old_layer_idx, r.new_layer_idx) for r in got}


def test_renames_deletes_and_moves_in_order(spark):
    got = _broken(spark, ["root/bg", "root/face/eye_l", "id/7", "id/1", "root/none"], [
        {"action": "rename", "layer_idx": 0, "name": "New"},
        {"action": "delete", "layer_idx": 2},
        {"action": "move", "layer_idx": 0, "to_idx": 7}])
    assert got == {"root/bg": ("broken", 0, None), "root/face/eye_l": ("retargeted", 2, 1), "id/7": ("broken", 2, None)}


def test_copies_are_other_layers_and_new_ids_count(spark):
    # the copy keeps the name and goes below its source; a rename back restores the path
    got = _broken(spark, ["root/bg", "id/1", "id/8"], [
        {"action": "duplicate", "layer_idx": 0},
        {"action": "move", "layer_idx": 1, "to_idx": 0},
        {"action": "assign_ids"}])
    assert got == {"root/bg": ("retargeted", 0, 0)}
    assert _broken(spark, ["root/bg"], [{"action": "rename", "layer_idx": 0, "name": "x"},
                                        {"action": "rename", "layer_idx": 0, "name": "bg"}]) == {}


def test_runs_on_a_corpus(spark, sf001):
    rows = references_broken_by_edits_job(spark, sf001).collect()
    assert len({(r.ref_id, r.doc_id) for r in rows}) == len(rows)
    assert all((r.new_layer_idx is None) == (r.outcome == "broken") for r in rows)
