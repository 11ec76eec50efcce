"""Tests for line deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import random
import string

import pytest

from skytill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, with_edge_case_ids


def brute_force(texts: dict, size: int = 3) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n") if text else [], set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(string.whitespace)
        ]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(size))
        ):
            window = tuple(lines[i].strip(string.whitespace) for i in window_indices)
            if window in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result[doc_id] = (text and deduped_text, len(lines), len(removed))
    return result


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\na\n\n b\r\nc\nd\ny\na\nb\nc",
        3: "a\nb\nz",
        4: "a\nb\nc\nd",
    }
    assert by_id(
        remove_repeated_lines(documents(spark, texts.items())), "text", "removed_spans"
    ) == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny", [(1, 6), (7, 10)]),
        3: ("a\nb\nz", []),
        4: ("", [(0, 4)]),
    }


@pytest.mark.parametrize("size", [1, 3])
def test_matches_brute_force_on_random_long_skewed_and_edge_case_texts(spark, size):
    rng = random.Random(size)
    random_texts = [
        "\n".join(rng.choices([*"abcdefgh", "", " a "], k=rng.randrange(14)))
        for _ in range(120)
    ]
    long_text = "\n".join(str(i % 30_000) for i in range(40_000))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                long_text,
                *(f"{n}\nhome\nabout\ncontact" for n in range(600)),
            ]
        )
    )
    deduped_df = remove_repeated_lines(
        documents(spark, with_edge_case_ids(texts)), window_lines=size
    )
    assert by_id(deduped_df, "text", "n_lines", "n_removed") == brute_force(texts, size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
