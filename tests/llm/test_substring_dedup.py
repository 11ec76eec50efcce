"""Tests for substring deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import random
from functools import partial

import pytest

from skytill.llm.parcels import Route
from skytill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    with_edge_case_ids,
    words_of,
)


def brute_force(texts: dict, size: int) -> dict:
    first_id_by_window, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed = words_of(text), set()
        for start in range(len(words) - size + 1):
            if (
                first_id_by_window.setdefault(
                    tuple(words[start : start + size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + size))
        result[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed],
            len(words),
            len(removed),
        )
    return result


def test_removes_passages_only_from_later_documents_and_preserves_whitespace(spark):
    texts = {
        1: "a b c d a b c d",
        2: " x\ta b  c\nd y\n\nz b c d",
        3: "A b c",
        4: "c d",
        5: "a b c d",
        6: None,
    }
    deduped_df = remove_repeated_passages(
        documents(spark, texts.items()), window_words=3
    )
    assert by_id(deduped_df, "text", "removed_spans") == {
        1: ("a b c d a b c d", []),
        2: (" x\ty\n\nz ", [(1, 5), (7, 10)]),
        3: ("A b c", []),
        4: ("c d", []),
        5: ("", [(0, 4)]),
        6: (None, []),
    }


@pytest.mark.parametrize(
    "size, first_length, shard_bytes",
    [(13, 4, 20_000), (8, 1, 1 << 22), (50, 16, 100_000)],
)
def test_matches_brute_force_on_random_long_skewed_and_edge_case_texts(
    spark, size, first_length, shard_bytes
):
    rng = random.Random(size)
    long_text = random_text(rng, 60_000)
    boilerplate = random_text(rng, 55)
    excerpts = [
        " ".join(long_text.split()[900 * length :][:length]) for length in range(1, 60)
    ]
    low_entropy_texts = [
        " ".join(rng.choices("ht", k=rng.randrange(60))) for _ in range(60)
    ]
    corpus = [
        *(
            f"{random_text(rng, 5)} {excerpt}\n{random_text(rng, 5)}"
            for excerpt in excerpts
        ),
        *low_entropy_texts,
        long_text,
    ]
    corpus += [f"{random_text(rng, 20)} {boilerplate}" for _ in range(100)]
    texts = dict(
        zip(rng.sample(range(-(10**12), 10**12), 1000), [*EDGE_CASE_TEXTS, *corpus])
    )

    docs = documents(spark, with_edge_case_ids(texts))
    deduped_df = remove_repeated_passages(
        docs, window_words=size, first_length=first_length, shard_bytes=shard_bytes
    )
    actual = by_id(deduped_df, "text", "n_words", "n_removed")
    assert {
        doc_id: (words_of(text), *counts) for doc_id, (text, *counts) in actual.items()
    } == brute_force(texts, size)


def test_routes_through_relays_when_shards_exceed_fan_out(spark, monkeypatch):
    monkeypatch.setattr("skytill.llm.substring_dedup.Route", partial(Route, fan_out=3))
    rng = random.Random(0)
    passages = [random_text(rng, rng.randrange(8, 30)) for _ in range(40)]
    texts = {
        doc_id: f"{random_text(rng, 10)} {rng.choice(passages)}"
        for doc_id in range(100)
    }
    deduped_df = remove_repeated_passages(
        documents(spark, texts.items()), shard_bytes=1000
    )
    actual = by_id(deduped_df, "text", "n_words", "n_removed")
    assert {
        doc_id: (words_of(text), *counts) for doc_id, (text, *counts) in actual.items()
    } == brute_force(texts, 13)


def test_input_is_scanned_once(spark, small_inputs):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small_inputs}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no documents", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_passages(documents(spark, rows)).collect() == [
        (*row, 0, 0, []) for row in rows
    ]
