"""All stages of the corpus pipeline one after the other."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline


def test_stages_keep_one_table(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "checkpoint_dir", lambda _: scratch_dir)
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.run(spark, root)
    assert kept.count() > 0
    assert kept.join(documents, "doc_id", "left_anti").isEmpty()
    (run,) = Path(scratch_dir).glob("corpus-*")
    assert [p.name for p in run.iterdir() if p.is_dir()] == [str(len(corpus_pipeline.STAGES) - 1)]
