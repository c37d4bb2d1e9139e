"""Small tables built by the tests (made up for the tests)."""


def corpus_with_blocks(spark, lfx2: bytes):
    layers = spark.createDataFrame([(1, 0, 0), (1, 1, 1)], "doc_id long, layer_key int, layer_idx int")
    blocks = spark.createDataFrame([(1, 0, 0, "lfx2", b""), (1, 0, 1, "lfx2", lfx2), (1, 0, 2, "lfx2", b"junk"),
                                    (1, 1, 0, "luni", b"\0\0\0\0")],
                                   "doc_id long, layer_key int, block_seq int, block_key string, data binary")
    return blocks, layers
