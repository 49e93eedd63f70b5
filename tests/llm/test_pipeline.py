"""The stages in a row over a small table, with odd rows added."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from colisten.sources.tables import load


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = load(spark, root, "documents")
    odd = docs.limit(3).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(None).cast("string")})
    docs = docs.unionByName(odd).unionByName(docs.limit(2))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        docs, _ = corpus_pipeline.materialize(kept, name)
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_over_empty_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = load(spark, root, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.collect() == []
