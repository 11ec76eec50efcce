"""Tests for the corpus pipeline on synthetic documents, covering per-stage filtering and the final output."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from skytill.session import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.llm.test_quality import synthetic_text

DOCS_SCHEMA = "doc_id long, text string, source string"
LONG_TEXT = random_text(random.Random(0), 900)
TEXTS = {doc_id: synthetic_text(doc_id) for doc_id in range(120)} | {
    200: synthetic_text(1),
    201: LONG_TEXT,
    202: f"{LONG_TEXT} ne",
}
CLEAN_IDS = {doc_id for doc_id in range(120) if doc_id % 5}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in TEXTS.items()
    ]
    documents(spark, rows, DOCS_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN_IDS)) for doc_id in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, folder, monkeypatch):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert all(
        df.columns == documents(spark, [], DOCS_SCHEMA).columns for df in stage_dfs
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter(CLEAN_IDS | {200, 201, 202})
    assert (filtered - exact_deduped, exact_deduped - near_deduped) == (
        Counter([1]),
        Counter([202]),
    )
    # Three similarly sized sources share 4.5 epochs: the first is capped at 2, and the others get about 5/3 and 5/6.
    assert [
        {mixed[doc_id] for doc_id in near_deduped if doc_id % 3 == source}
        for source in range(3)
    ] == [{2}, {1, 2}, {0, 1}]
    assert set(mixed) < set(near_deduped)
    assert Counter(row.doc_id for row in encoded) == mixed
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = (
        [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        + [(9, LONG_TEXT, "a")] * 2
        + [(None, LONG_TEXT, "a")]
    )
    id_counts = Counter(
        row.doc_id
        for row in stage(spark, documents(spark, rows, DOCS_SCHEMA), folder).collect()
    )
    is_row_wise = name in ("quality_classifier", "byte_bpe")
    assert (id_counts[9], id_counts[None]) == ((2, 1) if is_row_wise else (1, 0))
    assert stage(spark, documents(spark, [], DOCS_SCHEMA), folder).collect() == []
