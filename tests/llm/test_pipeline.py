from __future__ import annotations

import corpus_pipeline
from contrail.llm import tokens


def test_last_stage_compares_decoded_tokens_with_the_text(spark, docs, monkeypatch):
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded.columns == [*docs.columns, "token_ids", "restored"]
    assert [r.restored for r in encoded.collect()] == [True] * docs.count()
    trip = tokens.round_trip
    monkeypatch.setattr(tokens, "round_trip", lambda d, path: trip(d, path).selectExpr("* except (decoded)", "substr(decoded, 2) decoded"))
    assert not any(r.restored for r in corpus_pipeline.encode(spark, docs.where("text != ''"), "").collect())


def test_all_stages_on_odd_documents(spark, docs, scratch):
    """Documents of every odd kind, made up, with labels for some: all stages run and the result holds what they promise."""
    named = docs.select("doc_id", "text", "source").where("doc_id IS NOT NULL").distinct()
    named.write.parquet(f"{scratch}/documents.parquet")
    named.selectExpr("doc_id", "CAST(length(text) > 300 AS INT) AS quality", "0 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "text", "source", "token_ids", "restored"]
    rows = result.collect()
    assert rows and all(r.restored for r in rows)
    kept = {r.doc_id for r in rows}
    assert len(kept & {1, 2, 3, 14}) <= 1 and len(kept & {10, 11}) <= 1
    assert all(sum(r.doc_id == i for r in rows) <= 2 for i in kept)
