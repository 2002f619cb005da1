"""The five corpus stages one after the other."""

import os

import corpus_pipeline
from tradeflow.sources.tables import read_table


def test_pipeline_encodes_what_the_stages_keep(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, path, "documents")
    made = corpus_pipeline.run(spark, path).collect()
    kept = {r.doc_id for r in made}
    assert 0.3 * docs.count() < len(kept) < docs.count()
    assert kept <= {r.doc_id for r in docs.collect()}
    assert all(r.round_trip and r.n_tokens > 0 for r in made)


def test_each_stage_returns_the_columns_of_documents(spark, odd_documents):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, path).columns == odd_documents.columns
