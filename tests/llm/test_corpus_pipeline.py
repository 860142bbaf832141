"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_decisions_take_effect(spark, data_dir, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    state, ids = docs, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, state, source).write.parquet(f"{tmp_path}/{number}")
        state = spark.read.parquet(f"{tmp_path}/{number}")
        ids.append({r["doc_id"] for r in state.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert state.columns == docs.columns
    assert ids[0] >= ids[1] >= ids[2] == ids[3] == ids[4]
    assert 0.6 * docs.count() < len(ids[4]) < docs.count()
    redacted = spark.read.parquet(f"{tmp_path}/3")
    assert redacted.where("text rlike '[a-z0-9]@[a-z0-9]+[.]'").count() == 0
    assert redacted.where("contains(text, '[EMAIL]')").count() > 0


def test_copies_with_four_fifths_in_common_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 shingles each; a changed last stretch of words leaves 90 in common, of 110 together: 82 %.
    docs = spark.createDataFrame(
        [(1, " ".join(words)), (2, " ".join(words[:94] + [f"n{i}" for i in range(10)])), (3, "something else entirely")],
        "doc_id long, text string",
    )
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
