"""The stages of the corpus pipeline over a small table of documents."""

import corpus_pipeline
from matchpulse.llm.common import read_table


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == [*docs.columns, "epoch"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    first = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert first.columns == docs.columns and first.count() >= 0.97 * docs.count()
