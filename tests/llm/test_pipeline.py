"""The corpus pipeline on a small corpus with odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs, _ = corpus_pipeline.materialize(stage(spark, docs, odd), "test-stage")
        assert docs.columns == before.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert last.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
