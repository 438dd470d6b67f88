from __future__ import annotations

import corpus_pipeline


def test_last_stage_encodes_and_decodes(spark, documents):
    texts = ["the ship left the port", "île 海\n", ""]
    rows = corpus_pipeline.encode(spark, documents(texts), "").collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    assert all(bool(r.ids) == bool(r.text) for r in rows)
