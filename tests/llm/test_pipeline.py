import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    clean = labels.where("quality = 1 AND toxic = 0")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        lost = docs.join(kept, "doc_id", "left_anti").join(clean, "doc_id").count()
        assert kept.columns == columns
        assert name == "near_duplicates" or lost <= 0.01 * clean.count()
        docs = kept
    assert docs.join(labels.where("quality = 0 OR toxic = 1"), "doc_id").count() <= 0.1 * labels.where("quality = 0 OR toxic = 1").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == {row.doc_id for row in docs.collect()}
