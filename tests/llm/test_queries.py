"""Tests for the built-in corpus jobs on the sample tables, against SQL, reference implementations or held-out data."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from skytill.llm import queries
from skytill.llm.sql import plain_sql
from tests.compare import assert_rows, connect_with_views
from tests.llm.corpora import words_of
from tests.llm.test_bpe import library_encoder
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_line_dedup import brute_force as without_repeated_lines
from tests.llm.test_simhash import connected_components, fingerprint

JOBS = (
    queries.top_k_search,
    queries.simhash_near_dedup,
    queries.quality_classifier,
    queries.lm_scoring,
    queries.line_dedup,
    queries.substring_dedup,
    queries.exact_dedup,
    queries.byte_bpe,
    queries.source_mixing,
    queries.url_filter,
)


@pytest.fixture(scope="module")
def result(spark, small_inputs):
    """Run the jobs concurrently, since each spends most of its time waiting on query planning."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(lambda job_fn: job_fn(spark, small_inputs).collect(), job)
            for job in JOBS
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def column(small_inputs):
    def read_column_by_id(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{small_inputs}/{table_name}.parquet")
        return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "job", [queries.top_k_search, queries.exact_dedup, queries.substring_dedup]
)
def test_job_matches_reference_sql(result, small_inputs, job):
    expected = connect_with_views(small_inputs).sql(plain_sql(job.__name__))
    assert_rows(
        [[row[name] for name in expected.columns] for row in result(job)],
        expected.fetchall(),
    )


def test_simhash_near_dedup_matches_reference(result, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in connected_components(fingerprints).items()
    ]
    assert_rows(result(queries.simhash_near_dedup), expected)


def test_quality_classifier_predicts_held_out_labels(result, texts, column):
    rows = result(queries.quality_classifier)
    labels = column("labels", "quality")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in texts
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_lm_scoring_matches_reference(result, texts):
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2], order=3
    )
    rows = result(queries.lm_scoring)
    assert {row.train_tokens for row in rows} == {reference.words.total()}
    actual = [
        (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in rows
    ]
    assert_rows(
        actual,
        [
            (doc_id, assign_fold(doc_id, 7) == 2, *reference.score(text))
            for doc_id, text in texts.items()
        ],
    )


def test_line_dedup_matches_reference(result, texts):
    assert {
        row.doc_id: row[1:4] for row in result(queries.line_dedup)
    } == without_repeated_lines(texts)


def test_byte_bpe_matches_tiktoken_and_round_trips(result, texts):
    token_ids = dict(
        zip(
            texts,
            map(library_encoder(queries.load_standard_vocabulary()), texts.values()),
        )
    )
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(" ".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_rows(result(queries.byte_bpe), expected)


def test_source_mixing_targets_150_percent_of_corpus_words(result, texts):
    rows = result(queries.source_mixing)
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for (source, target), word_count in sampled_words.items():
        assert (
            abs(word_count - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_url_filter_assigns_verdict_to_every_url(result, column):
    rows = result(queries.url_filter)
    urls = column("pages", "url")
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in rows)
    assert {row.verdict for row in rows} == {"allow", "block"}
