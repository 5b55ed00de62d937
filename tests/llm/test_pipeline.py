"""The corpus pipeline's stages, one after another."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "x", 0), (-3, "123 !", None, None, 5)], docs.schema)
    docs = before = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept.isdisjoint({-1, -2, -3}) and len(kept) > 0.8 * before.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
