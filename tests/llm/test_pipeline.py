"""The corpus pipeline, stage by stage, over the smallest data folder."""

from __future__ import annotations

import corpus_pipeline
from trialscope.llm.text import read_table, stored


def test_each_stage_feeds_the_next(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), f"test-{name}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
