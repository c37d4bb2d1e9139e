import random

import pytest

import golden
from oracle import diff
from strata.operators import catalog, catalog_sql
from strata.plans import hierarchy
from strata.plans.scan import blocked_scan
from strata.sources.corpus import LAYERS, read_table

CASES = [
    ("asset_catalog", catalog.asset_catalog, catalog_sql.ASSET_CATALOG_SQL),
    ("group_spans", hierarchy.group_spans, catalog_sql.GROUP_SPANS_SQL),
    ("layer_hierarchy", hierarchy.layer_hierarchy, catalog_sql.LAYER_HIERARCHY_SQL),
    ("layer_paths", hierarchy.layer_paths, catalog_sql.LAYER_PATHS_SQL),
    ("list_directories", catalog.list_directories, catalog_sql.LIST_DIRECTORIES_SQL),
    ("name_collisions", catalog.name_collisions, catalog_sql.NAME_COLLISIONS_SQL),
    ("unreachable_assets", catalog.unreachable_assets, catalog_sql.UNREACHABLE_ASSETS_SQL),
    ("empty_folders", catalog.empty_folders, catalog_sql.EMPTY_FOLDERS_SQL),
    ("assign_layer_ids", catalog.assign_layer_ids, catalog_sql.ASSIGN_LAYER_IDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, fn, sql):
    assert diff(fn(read_table(spark, sf001, LAYERS)), duck, sql) == ""


@pytest.mark.parametrize("block_size", [1, 3, 7])
def test_small_blocks_give_same_hierarchy(spark, sf001, duck, block_size):
    """Documents split over many scan blocks must give the same answers."""
    layers = read_table(spark, sf001, LAYERS)
    assert diff(hierarchy.layer_paths(layers, block_size), duck, catalog_sql.LAYER_PATHS_SQL) == ""
    assert diff(hierarchy.layer_hierarchy(layers, block_size), duck, catalog_sql.LAYER_HIERARCHY_SQL) == ""
    assert diff(catalog.empty_folders(layers, block_size), duck, catalog_sql.EMPTY_FOLDERS_SQL) == ""


def test_odd_tables(spark, odd, duck_odd):
    layers = read_table(spark, odd, LAYERS)
    assert diff(catalog.asset_catalog(layers), duck_odd, catalog_sql.ASSET_CATALOG_SQL) == ""


def test_golden_document(spark):
    layers = golden.layers(spark)
    spans = {r.layer_idx: (r.start, r["count"]) for r in hierarchy.group_spans(layers).collect()}
    assert spans == {0: (0, 1), 1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (4, 3), 7: (1, 7),
                     8: (8, 1)}
    parents = {r.layer_idx: r.parent_index for r in hierarchy.layer_hierarchy(layers).collect()}
    assert parents == {0: -1, 1: 7, 2: 7, 3: 7, 4: 6, 5: 6, 6: 7, 7: -1, 8: -1}
    cat = {(r.dir, r.leaf): (r.layer_idx, r.shadowed) for r in catalog.asset_catalog(layers).collect()}
    assert cat == {("root/", "bg"): (0, 0), ("root/face/", "eye_l"): (2, 1), ("root/face/alt/", "v1.2"): (5, 0)}
    ids = [r.entries for r in catalog.list_directories(layers).collect() if r.dir == "id/"]
    assert ids == [["-1.bmp", "1.bmp", "5.bmp", "7.bmp"]]
    got = {r.layer_idx: r.new_layer_id for r in catalog.assign_layer_ids(layers).collect()}
    assert got == {3: 8, 6: 9}
    got = {r.layer_idx: r.new_layer_id for r in catalog.assign_layer_ids(layers, base_id=100).collect()}
    assert got == {3: 101, 6: 102}


def test_assign_ids_is_idempotent(spark, sf001):
    layers = read_table(spark, sf001, LAYERS)
    once = catalog.apply_layer_ids(layers, catalog.assign_layer_ids(layers))
    assert catalog.assign_layer_ids(once).count() == 0


def test_unbalanced_documents_give_no_rows(spark):
    rows = [(0, 1, 1, ""), (1, 0, 2, "a")]  # a divider that never closes (made up)
    layers = golden.layers(spark, doc_id=9, rows=rows)
    assert hierarchy.group_spans(layers).count() == 0
    assert catalog.asset_catalog(layers).count() == 0


def test_blocked_scan_matches_python(spark):
    rng = random.Random(7)
    data = [(d, i, rng.randint(-3, 3)) for d in range(5) for i in range(rng.randint(0, 40))]
    df = spark.createDataFrame(data, "g int, i int, v int")
    for bs in (1, 4, 64):
        got = {(r.g, r.i): (r.s, r.lo, r.hi) for r in blocked_scan(
            df, ["g"], "i", {"s": ("sum", "v"), "lo": ("min", "v"), "hi": ("max", "v")}, block_size=bs).collect()}
        want = {}
        for g in range(5):
            acc, lo, hi = 0, None, None
            for (gg, i, v) in sorted(x for x in data if x[0] == g):
                acc += v
                lo = v if lo is None else min(lo, v)
                hi = v if hi is None else max(hi, v)
                want[(g, i)] = (acc, lo, hi)
        assert got == want
        desc = {(r.g, r.i): r.m for r in blocked_scan(df, ["g"], "i", {"m": ("min", "v")}, descending=True,
                                                      block_size=bs).collect()}
        for (g, i), m in desc.items():
            assert m == min(v for gg, ii, v in data if gg == g and ii >= i)
