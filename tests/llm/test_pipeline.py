"""The stages of the corpus pipeline over the smallest stored tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert kept.columns == docs.columns
        ids, before = ({r.doc_id for r in d.select("doc_id").collect()} for d in (kept, docs))
        assert ids <= before and len(ids) > 0.5 * len(before)
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
