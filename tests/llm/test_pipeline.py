"""The pipeline's stages on small tables: what each has to drop and what it has to keep."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, odd, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (odd, empty):
        start = docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, folder)
            assert docs.columns == columns
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert (pieces.count() > 0) == (start > 0)


def test_copies_go_and_clean_documents_stay(spark, odd):
    left = corpus_pipeline.drop_exact_copies(spark, odd, "")
    ids = {r.doc_id for r in left.collect()}
    assert {2, 6, 9, 12, 13} <= ids and not {4, 5, 0} & ids
    near = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, left, "").collect()}
    assert near <= ids and {9, 12, 17} <= near and 13 not in near
