"""The whole pipeline, stage by stage, on a small folder."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, base).select("doc_id").distinct().count() == docs.count()
