import corpus_pipeline


def test_stages_take_effect_and_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert after.columns == docs.columns, name
        assert after.exceptAll(docs).count() or after.count() < docs.count(), name
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
