"""A small hand-made document used by several tests (made up for the tests).

idx type     name    id   parent  span
0   normal   BG       1   -1      0,1
1   divider           2    7      1,1
2   normal   Eye/L    7    7      2,1
3   normal   EYE_l   -1    7      3,1
4   divider           4    6      4,1
5   normal   v1.2     5    6      5,1
6   folder   Alt     -1    7      4,3
7   folder   Face     3   -1      1,7
8   text     Title    6   -1      8,1
"""

from pyspark.sql import types as T

DOC = 1
ROWS = [
    (0, 0, 1, "BG"), (1, 1, 2, ""), (2, 0, 7, "Eye/L"), (3, 0, -1, "EYE_l"), (4, 1, 4, ""),
    (5, 0, 5, "v1.2"), (6, 2, -1, "Alt"), (7, 2, 3, "Face"), (8, 5, 6, "Title"),
]

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("layer_key", T.IntegerType()),
    T.StructField("layer_idx", T.IntegerType()), T.StructField("layer_id", T.IntegerType()),
    T.StructField("layer_type", T.IntegerType()), T.StructField("name_legacy", T.StringType()),
    T.StructField("name_unicode", T.StringType()), T.StructField("top", T.IntegerType()),
    T.StructField("left", T.IntegerType()), T.StructField("bottom", T.IntegerType()),
    T.StructField("right", T.IntegerType()), T.StructField("opacity", T.IntegerType()),
    T.StructField("fill_opacity", T.IntegerType()), T.StructField("clipping", T.IntegerType()),
    T.StructField("flags", T.IntegerType()), T.StructField("blend_key", T.StringType()),
    T.StructField("channel_ids", T.ArrayType(T.IntegerType())),
])


def layers(spark, doc_id: int = DOC, rows=ROWS):
    data = []
    for idx, typ, lid, name in rows:
        size = 2 if typ == 0 else 0
        data.append((doc_id, idx, idx, lid, typ, name[:4], name, 0, 0, size, size, 255, 255, 0, 8, "norm",
                     [-1, 0, 1, 2]))
    return spark.createDataFrame(data, SCHEMA)

EDIT_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()), T.StructField("doc_id", T.LongType()),
    T.StructField("edit_seq", T.LongType()), T.StructField("layer_idx", T.IntegerType()),
    T.StructField("action", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("opacity", T.IntegerType()), T.StructField("clipping", T.IntegerType()),
    T.StructField("visible", T.BooleanType()), T.StructField("blend_id", T.IntegerType()),
    T.StructField("blend_key", T.StringType()), T.StructField("to_idx", T.IntegerType()),
    T.StructField("count", T.IntegerType()), T.StructField("up", T.BooleanType()),
    T.StructField("base_id", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("run_index", T.IntegerType()), T.StructField("para_index", T.IntegerType()),
    T.StructField("font", T.StringType()), T.StructField("size_px", T.DoubleType()),
    T.StructField("justification", T.IntegerType()), T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()), T.StructField("mask_density", T.IntegerType()),
    T.StructField("mask_feather", T.DoubleType()), T.StructField("mask_disabled", T.BooleanType()),
    T.StructField("mask_default_color", T.IntegerType()), T.StructField("src_doc_id", T.LongType()),
    T.StructField("src_layer_idx", T.IntegerType()), T.StructField("block_key", T.StringType()),
    T.StructField("path", T.ArrayType(T.StringType())), T.StructField("value", T.StringType()),
    T.StructField("left", T.IntegerType()), T.StructField("top", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("bgra", T.BinaryType()),
])


def edits(spark, rows: list[dict]):
    """An edit table (made up for the tests); unspecified columns are null."""
    names = [f.name for f in EDIT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], EDIT_SCHEMA)
