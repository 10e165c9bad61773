"""The corpus pipeline on small and odd tables."""

import corpus_pipeline
from tests.llm.rows import odd_documents


def test_stages_keep_the_columns(spark, sf0001):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_run(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mix = corpus_pipeline.run(spark, sf001)
    assert mix.columns == [*docs.columns, "token_ids"]
    assert 0 < mix.select("text").distinct().count() == mix.select("doc_id").distinct().count()
