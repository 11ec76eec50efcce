"""Tests for exact deduplication against a reference that groups by the full text."""

from __future__ import annotations

import random

import pytest

from skytill.llm.exact_dedup import (
    Fingerprinter,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    ascii_lower,
    random_text,
    with_edge_case_ids,
)

LONG_TEXT = random_text(random.Random(0), 60_000)
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT + "a",
            LONG_TEXT.upper() + "A",
            LONG_TEXT + "b",
            "É",
            "é",
            *["Hot", "hot"] * 400,
        ]
    )
)


def brute_force(texts: dict, ignore_case: bool) -> dict:
    ids_by_text = {}
    for doc_id, text in texts.items():
        ids_by_text.setdefault(
            ascii_lower(text) if ignore_case else text or "", []
        ).append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    }


@pytest.mark.parametrize("ignore_case", [False, True])
def test_groups_match_brute_force_on_long_skewed_and_edge_case_texts(
    spark, ignore_case
):
    groups_df = exact_duplicate_groups(
        documents(spark, with_edge_case_ids(TEXTS)), ignore_case=ignore_case
    )
    assert by_id(groups_df, "keep_id", "group_size", "kept") == brute_force(
        TEXTS, ignore_case
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    texts = dict(enumerate(["aéz", "aÉz", "Aéz", "aèz", "aéy", "AÉZ", "aéY"]))
    groups_df = exact_duplicate_groups(
        documents(spark, texts.items()), ignore_case=True, chunk_bytes=2, modulus=2
    )
    assert by_id(groups_df, "keep_id", "group_size", "kept") == brute_force(texts, True)


def test_fingerprint_is_independent_of_chunk_size(spark):
    rows = [(0, b""), (1, b"abcdefg"), (2, b"gfedcba"), (3, LONG_TEXT[:5000].encode())]
    binary_df = spark.createDataFrame(rows, "id long, bytes binary")
    unchunked, chunked = (
        by_id(Fingerprinter(chunk_bytes=size).fingerprints(binary_df), "fingerprint")
        for size in (8192, 3)
    )
    assert unchunked == chunked and len(set(unchunked.values())) == 4


def test_keeps_highest_id_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, with_edge_case_ids({1: "a", 2: None, 3: "a", 4: "", 5: "b"})
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and by_id(deduped_df, "text") == {
        3: "a",
        4: "",
        5: "b",
    }


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
