from __future__ import annotations

import os

import pytest

import corpus_pipeline
from quarry.sources.tables import write_version


def test_stages_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = write_version(stage(spark, docs, folder), f"test_stage_{i}")
        counts.append(docs.count())
        assert docs.columns == columns or i == 4, name
    rejected, after_lines, after_copies, mixed, encoded = counts[1:]
    assert counts[0] > rejected >= after_lines > after_copies > 0
    assert encoded == mixed
    assert docs.where("size(ids) = 0 OR text = ''").count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2 + [(1, "", "en", "a", 0), (1, "w " * 30, None, None, 60)]])
def test_stages_on_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = write_version(stage(spark, docs, ""), "odd_stage")
        assert docs.count() <= 2
