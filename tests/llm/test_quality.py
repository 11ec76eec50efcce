"""Tests for the quality classifier, based on its accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from skytill.llm.quality import drop_low_quality, score_quality, train_quality_model
from skytill.llm.quality_features import extract_text_features
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def synthetic_text(doc_id: int) -> str:
    """Generate text seeded by the ID, deliberately corrupting every fifth document in one of three ways."""
    rng = random.Random(doc_id)
    text = random_text(rng, rng.randrange(30, 400))
    return (
        text
        if doc_id % 5
        else rng.choice([text.upper(), text.replace(" ", "$$$ "), f"{text[:20]} " * 50])
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, synthetic_text(doc_id)) for doc_id in range(600)])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)] + [
        (1, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (9999, 0),
    ]
    return train_quality_model(
        docs, documents(spark, labels, LABELS_SCHEMA), max_examples=100, pairs=2000
    )


def test_classifies_held_out_documents_correctly(docs, model):
    scores = by_id(
        score_quality(docs.filter("doc_id >= 300"), model), "score", "predicted"
    )
    assert all(
        predicted == (score >= 0.5) == (doc_id % 5 > 0)
        for doc_id, (score, predicted) in scores.items()
    )


def test_reject_share_sets_quantile_threshold_and_default_keeps_clean_documents(
    docs, model
):
    rejected_count = (
        score_quality(docs, model, reject_share=0.5).filter("predicted = 0").count()
    )
    assert 290 <= rejected_count <= 300
    clean_df = docs.filter("doc_id % 5 > 0")
    filtered_df = drop_low_quality(clean_df, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count()
        == clean_df.count()
        == drop_low_quality(docs, model).count()
    )


def test_scores_all_edge_case_rows_and_equivalent_texts_score_equally(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(0), 300_000)]),
        (3, "one"),
        (None, "one"),
    ]
    scores = score_quality(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (0, 1)}) == 1
    assert len({row.score for row in scores if row.doc_id in (3, None)}) == 1
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(5, 0)]], ids=["no labels", "one kind"])
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, docs, labels):
    constant_model = train_quality_model(docs, documents(spark, labels, LABELS_SCHEMA))
    assert score_quality(docs, constant_model).select(
        "score", "predicted"
    ).distinct().collect() == [(0.5, 1)]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "one", "one one", synthetic_text(1)]
    assert np.array_equal(
        extract_text_features(pa.array(texts)),
        [extract_text_features(pa.array([t], pa.string()))[0] for t in texts],
    )
