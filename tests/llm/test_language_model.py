"""Tests for the n-gram model against a dictionary-based implementation of absolute discounting."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from skytill.llm.elias_fano import SEQUENCE_TYPE, EliasFano, encode_ascending
from skytill.llm.language_model import NgramModel, train_and_score
from skytill.llm.ngram_trie import PROBABILITIES, Trie, quantise, write_trie
from skytill.llm.parcels import Route
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    random_text,
    words_of,
)

END = " "


class ReferenceModel:
    """Textbook interpolated absolute discounting, with stored values quantised to match the trie."""

    def __init__(self, texts, order: int, discount: float = 0.9):
        self.order = order
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self._steps(text):
                for length in range(len(history) + 1):
                    self.after[history[len(history) - length :]][token] += 1
        self.words = self.after[()]
        self.totals = {
            context: next_counts.total() for context, next_counts in self.after.items()
        }

    def probability(self, history: tuple, token: str) -> float:
        if not history:
            return (self.words[token] + 1) / (self.totals[()] + len(self.words) + 1)
        lower_order_prob = self.probability(history[1:], token)
        if history not in self.after:
            return lower_order_prob
        next_counts = self.after[history]
        total = self.totals[history]
        discounted_prob = (
            self._rounded((next_counts[token] - self.discount) / total)
            if next_counts[token]
            else 0
        )
        backoff = self.discount * len(next_counts) / total
        return (
            discounted_prob
            + (backoff if len(history) == 1 else self._rounded(backoff))
            * lower_order_prob
        )

    def score(self, text: str | None) -> tuple:
        ngrams = list(self._steps(text))
        unigram_score = sum(
            math.log10(self.probability((), token)) for _, token in ngrams
        )
        ngram_score = sum(
            math.log10(min(self.probability(*ngram), 1)) for ngram in ngrams
        )
        return (
            len(ngrams),
            sum(token in self.words for _, token in ngrams),
            unigram_score,
            ngram_score,
        )

    def _steps(self, text: str | None):
        tokens = [END, *words_of(ascii_lower(text)), END]
        return (
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        )

    @staticmethod
    def _rounded(probability: float) -> float:
        return float(PROBABILITIES[quantise(np.float64(probability))])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**50))),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano(pa.scalar(encode_ascending(values), SEQUENCE_TYPE))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successors(targets).tolist() == values.searchsorted(targets).tolist()
    )


def test_probability_quantisation_error_is_bounded():
    exact = np.logspace(-9, 0, 1000)
    assert np.abs(np.log10(PROBABILITIES[quantise(exact)] / exact)).max() < 0.05


def test_trie_is_compact_and_memory_mapped(tmp_path):
    ngrams = np.random.default_rng(0).integers(1, 200, (3, 200_000))
    trie_path = tmp_path / "trie.arrow"
    write_trie(
        trie_path.as_uri(),
        ngrams,
        np.ones(200_000, np.int64),
        np.bincount(ngrams[0])[ngrams[0]],
        0.9,
    )
    assert trie_path.stat().st_size < 3 * 200_000
    allocated_before = pa.total_allocated_bytes()
    trie = Trie(trie_path.as_uri())
    assert pa.total_allocated_bytes() - allocated_before < 10_000
    assert (
        PROBABILITIES[trie.look_up(ngrams)[0]].all()
        and not PROBABILITIES[trie.look_up(ngrams + 200)[0]].any()
    )


@pytest.mark.parametrize(
    "order, shard_tokens, block_bytes",
    [(2, 1 << 20, 1 << 20), (3, 1500, 5000), (4, 9000, 500)],
)
def test_scores_match_reference_on_long_skewed_and_edge_case_texts(
    spark, order, shard_tokens, block_bytes
):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(random_text(rng, rng.randrange(40), 300) for _ in range(200)),
        "SO so " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (1000, random_text(rng, 20_000)),
        (20, texts[20]),
        (None, "no id"),
    ]
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    options = {"order": order, "shard_tokens": shard_tokens, "block_bytes": block_bytes}
    model, scores_df = train_and_score(
        documents(spark, rows), col("doc_id") % 3 != 0, **options
    )
    assert model.shape.train_tokens == reference.words.total()
    assert_rows(scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows])
    history = ("ne", "ne", "ne")[: order - 1]
    assert sum(
        reference.probability(history, word) for word in [*reference.words, "unseen"]
    ) == pytest.approx(1, abs=0.02)


def test_routes_through_relays_when_shards_exceed_fan_out(spark, monkeypatch):
    for module in ("ngram_tasks", "word_tables"):
        monkeypatch.setattr(f"skytill.llm.{module}.Route", partial(Route, fan_out=3))
    rng = random.Random(0)
    rows = [(doc_id, random_text(rng, rng.randrange(40), 300)) for doc_id in range(150)]
    model, scores_df = train_and_score(
        documents(spark, rows),
        col("doc_id") % 3 != 0,
        shard_tokens=100,
        block_bytes=800,
    )
    assert model.shape.shards > 9 and model.shape.word_parts > 3
    reference = ReferenceModel([text for doc_id, text in rows if doc_id % 3], 3)
    assert_rows(scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows])


def test_saved_model_scores_new_texts_and_prefers_training_word_order(spark, tmp_path):
    train_texts = ["the cat sat on the mat"] * 5
    model_dir = str(tmp_path / "a model")
    train_and_score(
        documents(spark, enumerate(train_texts)),
        lit(True),
        folder=model_dir,
        shard_tokens=2,
    )
    eval_texts = [
        "The cat sat on the mat",
        "mat the on sat cat the",
        "wholly new words",
        None,
    ]
    scores = sorted(
        NgramModel(spark, model_dir)
        .score(documents(spark, enumerate(eval_texts)))
        .collect()
    )
    assert_rows(
        scores,
        [
            (doc_id, *ReferenceModel(train_texts, 3).score(text))
            for doc_id, text in enumerate(eval_texts)
        ],
    )
    assert scores[0].score > scores[0].base_score > scores[1].score


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b")]], ids=["no documents", "no training text"]
)
def test_handles_empty_training_set(spark, rows):
    assert_rows(
        train_and_score(documents(spark, rows), lit(False))[1],
        [(1, 3, 0, 0.0, 0.0)] * len(rows),
    )
